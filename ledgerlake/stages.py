"""Registry of named pipeline stages that can be run individually against an environment."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.book import StoredTableProvider
from ledgerlake.daily_run import load_all_payments, load_currencies
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.loans import all_sources as all_loans
from ledgerlake.loans import pipeline as loans
from ledgerlake.marts import pipeline as marts
from ledgerlake.marts.data_quality import STANDARD_RULES
from ledgerlake.ml import pipeline as models
from ledgerlake.payments import pipeline as payments
from ledgerlake.rates import inferred
from ledgerlake.rates import pipeline as rates
from ledgerlake.servicing import journal
from ledgerlake.servicing import pipeline as servicing
from ledgerlake.sources.feeds import read_feed, stream_feed
from ledgerlake.streaming.balances import track_balances
from ledgerlake.streaming.channel_health import track_channel_health
from ledgerlake.streaming.daily_rates import track_daily_ranges
from ledgerlake.streaming.deduplication import track_payment_reports
from ledgerlake.streaming.first_payment import track_first_payments
from ledgerlake.streaming.pending import track_pending
from ledgerlake.streaming.retry_sessions import track_sessions


@dataclass(frozen=True)
class StageContext:
    """The lakehouse, source location and run parameters passed to each stage."""

    lake: Lakehouse
    source: str
    as_of: date
    all_sources: bool = False

    @property
    def book(self) -> StoredTableProvider:
        """The provider of the environment's cleaned tables."""
        return StoredTableProvider(self.lake, self.all_sources)

    def feed(self, name: str) -> DataFrame:
        """Read a raw feed in full as a batch DataFrame."""
        return read_feed(self.lake.spark, self.source, name)

    def stream(self, name: str) -> DataFrame:
        """Read a raw feed as a streaming DataFrame."""
        return stream_feed(self.lake.spark, self.source, name)


def _load_all_loans(run: StageContext) -> None:
    loans.archive_uploads(run.lake, run.stream("loan_uploads"))
    all_loans.build_silver(run.lake)
    all_loans.build_fact(run.lake)


STAGES: dict[str, Callable[[StageContext], object]] = {
    "rates-land": lambda run: rates.land_stream(run.lake, run.stream("fx_responses")),
    "rates-bronze": lambda run: rates.load_bronze(run.lake),
    "rates-silver": lambda run: rates.load_silver(run.lake),
    "rates-gold": lambda run: rates.build_gold(run.lake),
    "rates-schema": lambda run: rates.evolve_schema(run.lake),
    "rates-inferred": lambda run: inferred.load(
        run.lake, run_number=int(f"{run.as_of:%Y%m%d}")
    ),
    "loans-bronze": lambda run: loans.load_bronze(run.lake, run.stream("loan_records")),
    "loans-silver": lambda run: loans.load_silver(run.lake),
    "loans-rebuild": lambda run: loans.SILVER_LOAD.rebuild(run.lake),
    "loans-archive": lambda run: loans.land(run.lake, run.stream("loan_records")),
    "loans-uploads": lambda run: loans.load_branch_loans(
        run.lake, run.feed("loan_uploads")
    ),
    "loans-all-sources": _load_all_loans,
    "loans-export": lambda run: loans.export(run.lake, run.book.loans),
    "payments-bronze": lambda run: payments.load_bronze(
        run.lake, run.stream("payment_records")
    ),
    "payments-silver": lambda run: payments.load_silver(run.lake),
    "payments-rebuild": lambda run: payments.SILVER_LOAD.rebuild(run.lake),
    "payments-archive": lambda run: payments.land(
        run.lake, run.stream("payment_records")
    ),
    "payments-uploads": lambda run: payments.load_branch_payments(
        run.lake, run.feed("payment_uploads")
    ),
    "payments-all-sources": lambda run: load_all_payments(run.lake, run.source),
    "payments-backfill": lambda run: payments.backfill_new_uploads(
        run.lake, run.stream("payment_uploads"), run.feed("payment_uploads")
    ),
    "payments-export": lambda run: payments.export(run.lake, run.book.payments),
    "currencies": lambda run: load_currencies(run.lake, run.source),
    "marts": lambda run: marts.build_marts(run.book, run.as_of),
    "quality": lambda run: marts.report_quality(run.lake, run.book, STANDARD_RULES),
    "core-bronze": lambda run: servicing.load_bronze(
        run.lake, run.stream("trial_balances")
    ),
    "core-history": lambda run: servicing.update_core_history(run.lake),
    "core-late": lambda run: servicing.update_core_history(
        run.lake, run.stream("late_snapshots")
    ),
    "core-reconcile": lambda run: servicing.reconcile(
        run.lake,
        run.book.loans,
        run.book.payments,
        run.lake.read(tables.TRIAL_BALANCE_BRONZE),
    ),
    "journal": lambda run: run.lake.follow(
        run.stream("payment_records"),
        run.lake.table(tables.CREDIT_JOURNAL),
        partial(journal.post, run.lake, loans=run.book.loans),
    ),
    "models-train": lambda run: models.train(
        run.lake, run.book, run.as_of, test_from=run.as_of + timedelta(days=1)
    ),
    "models-score": lambda run: models.score_new_records(
        run.lake,
        run.stream("loan_records"),
        run.stream("payment_records"),
        run.book.loans,
    ),
    "track-rates": lambda run: track_daily_ranges(run.lake, run.stream("fx_responses")),
    "track-reports": lambda run: track_payment_reports(
        run.lake, run.stream("payment_records")
    ),
    "track-channels": lambda run: track_channel_health(
        run.lake, run.stream("payment_records")
    ),
    "track-pending": lambda run: track_pending(run.lake, run.stream("payment_records")),
    "track-sessions": lambda run: track_sessions(
        run.lake, run.stream("payment_records")
    ),
    "track-balances": lambda run: track_balances(
        run.lake, run.stream("payment_records"), run.book.loans
    ),
    "track-first-payments": lambda run: track_first_payments(
        run.lake, run.stream("loan_records"), run.stream("payment_records")
    ),
}
