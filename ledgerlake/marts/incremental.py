"""Incremental maintenance of the loan marts from the rows changed by merges.

A loan correction arrives as a retraction of the old row and an insert of the new one. This removes
its contribution to its previous borrower, due dates and currency without reading any other loan.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlake.book import StoredTableProvider
from ledgerlake.concurrency import run_concurrently
from ledgerlake.lakehouse import tables
from ledgerlake.lakehouse.changes import WEIGHT, added
from ledgerlake.lakehouse.upkeep import StepContext, upkeep
from ledgerlake.marts import borrower_upkeep
from ledgerlake.marts.collections import aggregate_instalments_by_day
from ledgerlake.marts.originations import build_new_loans_fact
from ledgerlake.operators.timeseries import filter_by_days
from ledgerlake.schemas import LINE_KEY, MONEY_TOTAL
from ledgerlake.servicing import accounts

_TABLES = (
    tables.FCT_NEW_LOANS,
    tables.DAILY_TOTALS,
    *borrower_upkeep.TABLES,
    *accounts.TABLES,
)


def refresh_incrementally(
    book: StoredTableProvider, as_of: date, rate_versions: Mapping[date, int]
) -> None:
    """Refresh originations, borrowers, daily totals, loan states and histories through ``as_of``.

    ``rate_versions`` maps each day to a version that changes with that day's FX rates. The tables
    are fully rebuilt on the first run, when ``as_of`` precedes the previous run's date, and after
    a silver table is overwritten.
    """
    timers = book.lake.table(tables.LOAN_TIMERS)
    versions_by_day = {
        day.isoformat(): version for day, version in rate_versions.items()
    }

    def can_resume(previous_state: dict) -> bool:
        has_timers = timers.exists() and not timers.is_incomplete()
        return has_timers and date.fromisoformat(previous_state["as_of"]) <= as_of

    with upkeep(book.lake, "marts", book.specs, _TABLES, can_resume) as step:
        step.notes.update(as_of=as_of.isoformat(), rates=versions_by_day)

        def update_accounts() -> None:
            since = step.earlier and date.fromisoformat(step.earlier["as_of"])
            step.add(
                tables.DAILY_TOTALS,
                _compute_daily_deltas(step, accounts.advance(step, since, as_of)),
            )

        changes = book.with_retained_keys(step.changes["loans"].drop(*LINE_KEY))
        update_loans = partial(_update_originations, step, book, changes)
        update_borrowers = partial(
            borrower_upkeep.revise_borrowers, step, book, changes
        )
        run_concurrently(
            book.lake.spark, [update_loans, update_borrowers, update_accounts]
        )


def _update_originations(
    step: StepContext, book: StoredTableProvider, changes: DataFrame
) -> None:
    """Update the fact rows of changed loans and of loans whose origination-day FX rates changed."""
    loans = added(changes)
    affected_keys = changes.select("loan_id")
    if not step.is_fresh:
        changed_versions = step.notes["rates"].items() ^ step.earlier["rates"].items()
        stale_days = {date.fromisoformat(day) for day, _ in changed_versions}
        revalued_loans = book.loans_of_days(stale_days)
        loans = filter_by_days(
            loans, col("origination_date"), stale_days, keep=False
        ).unionByName(revalued_loans)
        affected_keys = affected_keys.union(revalued_loans.select("loan_id"))
    step.revise(
        tables.FCT_NEW_LOANS, affected_keys, build_new_loans_fact(loans, book.rates)
    )


def _compute_daily_deltas(step: StepContext, account_changes: DataFrame) -> DataFrame:
    """Compute the deltas to apply to the totals per day and currency.

    ``events`` counts originations and payments, so that every date in use has a row.
    """
    loans = step.changes["loans"]
    payments = step.changes["payments"]
    weight = col(WEIGHT)
    events = weight.cast("long").alias("events")
    deltas = [
        aggregate_instalments_by_day(loans, weight).withColumnRenamed(
            "due_date", "collection_date"
        ),
        accounts.extract_subtotals(account_changes, WEIGHT).select(
            col("payment_date").alias("collection_date"),
            "currency",
            (col("amount") * weight).cast(MONEY_TOTAL).alias("collected_amount"),
            weight.cast("long").alias("paying_loans"),
        ),
        loans.select(
            col("origination_date").alias("collection_date"), "currency", events
        ),
        payments.select(
            col("payment_date").alias("collection_date"), "currency", events
        ),
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), deltas)
