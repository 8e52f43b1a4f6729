"""Daily pipeline that processes every feed from raw input to the gold marts."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgerlake.book import StoredTableProvider
from ledgerlake.concurrency import run_concurrently
from ledgerlake.lakehouse import Lakehouse, TableSpec, tables
from ledgerlake.loans import all_sources as all_loans
from ledgerlake.loans import pipeline as loans
from ledgerlake.marts import pipeline as marts
from ledgerlake.marts.markets import build_standard_currencies
from ledgerlake.payments import all_sources as all_payments
from ledgerlake.payments import pipeline as payments
from ledgerlake.rates import pipeline as rates
from ledgerlake.rates.summaries import upsert_daily_summaries
from ledgerlake.sources.feeds import read_feed, stream_feed
from ledgerlake.sources.storage import Folder

_UPSTREAM_TABLES = (
    tables.FX_BRONZE,
    tables.LOANS_BRONZE,
    tables.PAYMENTS_BRONZE,
    tables.FX_SILVER,
)
_CENTRAL_LOADS = (loans.SILVER_LOAD, payments.SILVER_LOAD)


def load_rates(lake: Lakehouse, source: str) -> None:
    """Load new FX rate responses through landing and bronze into silver."""
    rates.land_stream(lake, stream_feed(lake.spark, source, "fx_responses"))
    rates.load_bronze(lake)
    rates.load_silver(lake)


def load_loans(lake: Lakehouse, source: str) -> None:
    """Load new loan records through bronze into silver."""
    loans.load_bronze(lake, stream_feed(lake.spark, source, "loan_records"))
    loans.load_silver(lake)


def load_payments(lake: Lakehouse, source: str) -> None:
    """Load new payment records through bronze into silver."""
    payments.load_bronze(lake, stream_feed(lake.spark, source, "payment_records"))
    payments.load_silver(lake)


def load_all_loans(lake: Lakehouse, source: str) -> None:
    """Load new loan records and branch uploads through bronze into the combined table."""
    loans.load_bronze(lake, stream_feed(lake.spark, source, "loan_records"))
    loans.archive_uploads(lake, stream_feed(lake.spark, source, "loan_uploads"))
    all_loans.build_silver(lake, tables.LOANS_BRONZE)


def load_all_payments(lake: Lakehouse, source: str) -> None:
    """Load new payment records and branch uploads through bronze into the combined table."""
    load_payments(lake, source)
    bronze_table = lake.table(tables.PAYMENT_UPLOADS_BRONZE)
    uploads_stream = stream_feed(lake.spark, source, "payment_uploads")
    lake.follow(uploads_stream, bronze_table, partial(payments.archive_uploads, lake))
    all_payments.refresh(lake)


def load_currencies(lake: Lakehouse, source: str) -> None:
    """Replace the currency list with the source's CSV file, else its feed, else the standard."""
    file_names = Folder(lake.spark, source).names()
    if "currency_lookup.csv" in file_names:
        marts.load_currency_file(lake, f"{source}/currency_lookup.csv")
    elif "currency_lookup.parquet" in file_names:
        marts.load_currencies(lake, read_feed(lake.spark, source, "currency_lookup"))
    else:
        marts.load_currencies(lake, build_standard_currencies(lake.spark))


def run(lake: Lakehouse, source: str, as_of: date, all_sources: bool = False) -> None:
    """Incrementally load all feeds, then refresh the daily rates and the marts.

    With ``all_sources``, the marts also include branch loans and payments, so cash paid at a branch
    reduces balances. Feeds load concurrently. If one fails, the others finish but no mart is
    updated; a rerun resumes each feed where it stopped without duplicating data.
    """
    lending_loaders = (
        (load_all_loans, load_all_payments)
        if all_sources
        else (load_loans, load_payments)
    )
    loaders = (load_rates, *lending_loaders, load_currencies)
    run_concurrently(lake.spark, [partial(loader, lake, source) for loader in loaders])
    provider = StoredTableProvider(lake, all_sources)
    quotes_df = upsert_daily_summaries(lake)
    builds = [
        partial(rates.build_gold, lake, quotes_df),
        partial(marts.build_marts, provider, as_of),
    ]
    run_concurrently(lake.spark, builds)


def get_row_counts(lake: Lakehouse, all_sources: bool = False) -> DataFrame:
    """Return the row count of each pipeline table, with rejected row counts for silver tables."""
    quarantine_pairs = [(load.silver, load.quarantine) for load in _CENTRAL_LOADS]
    if all_sources:
        quarantine_pairs = [
            (tables.ALL_LOANS, tables.ALL_LOANS_QUARANTINE),
            (tables.ALL_PAYMENTS, tables.PAYMENTS_QUARANTINE),
            (tables.ALL_PAYMENTS, tables.BRANCH_REPORTS_QUARANTINE),
        ]
    silver_specs = StoredTableProvider(lake, all_sources).specs.values()

    def count_rows(
        label_spec: TableSpec, source_spec: TableSpec, count_col: str
    ) -> DataFrame:
        return lake.read(source_spec).agg(
            lit(label_spec.name).alias("table_name"),
            lit(label_spec.layer).alias("layer"),
            count("*").alias(count_col),
        )

    count_dfs = [
        count_rows(spec, spec, "row_count")
        for spec in (*_UPSTREAM_TABLES, *silver_specs, *marts.MARTS)
    ]
    quarantine_counts_df = reduce(
        DataFrame.union, [count_rows(*pair, "rows") for pair in quarantine_pairs]
    )
    rejected_counts_df = quarantine_counts_df.groupBy("table_name", "layer").agg(
        F.sum("rows").alias("rejected_rows")
    )
    return reduce(DataFrame.union, count_dfs).join(
        rejected_counts_df, ["table_name", "layer"], "left"
    )
