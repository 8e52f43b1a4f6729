"""Pipeline stages that build the gold marts from an environment's stored silver tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, when, xxhash64

from ledgerlake.book import TableProvider, StoredTableProvider
from ledgerlake.concurrency import run_concurrently
from ledgerlake.functions.money import register_sql_functions
from ledgerlake.functions.text import blank_to_null
from ledgerlake.lakehouse import Lakehouse, TableSpec, tables
from ledgerlake.loans.borrowers import build_borrower_dimension
from ledgerlake.marts.collections import build_daily_collections, with_collection_rates
from ledgerlake.marts.dimensions import (
    build_calendar,
    currency_dimension,
    build_date_dimension,
)
from ledgerlake.marts.incremental import refresh_incrementally
from ledgerlake.marts.originations import build_new_loans_fact
from ledgerlake.marts.settlements import settlement_totals, settlements
from ledgerlake.operators.quality import Rule, build_quality_report, require_primary_key
from ledgerlake.payments.pipeline import SILVER_LOAD
from ledgerlake.rates.conversion import payments_in_usd
from ledgerlake.rates.summaries import upsert_daily_summaries
from ledgerlake.schemas import CURRENCY, LINE_KEY
from ledgerlake.servicing.state import compute_loan_state, build_status_history
from ledgerlake.sources.files import load_seed
from ledgerlake.sources.storage import scratch_space

# Maps each gold table to a function that builds it from the cleaned tables and the reporting date.
MARTS: dict[TableSpec, Callable[[TableProvider, date], DataFrame]] = {
    tables.PAYMENTS_CURRENCY_ADJUSTED: lambda book, _: payments_in_usd(
        book.payments, book.rates
    ),
    tables.DIM_CURRENCY: lambda book, _: currency_dimension(
        book.currencies, book.quotes
    ),
    tables.DIM_DATE: lambda book, _: build_date_dimension(book.loans, book.payments),
    tables.DIM_BORROWER: lambda book, _: build_borrower_dimension(book.loans),
    tables.FCT_NEW_LOANS: lambda book, _: build_new_loans_fact(book.loans, book.rates),
    tables.FCT_COLLECTIONS_DAILY: (
        lambda book, as_of: build_daily_collections(
            book.loans, book.payments, book.rates, as_of
        )
    ),
    tables.FCT_SETTLEMENTS: lambda book, _: settlements(book.payments, book.rates),
    tables.LOAN_STATE: lambda book, as_of: compute_loan_state(
        book.loans, book.payments, as_of
    ),
    tables.LOAN_STATUS_HISTORY: (
        lambda book, as_of: build_status_history(book.loans, book.payments, as_of)
    ),
}
# Marts where each day's rows depend only on that day's payments and exchange rates.
_DAILY_MART_BUILDERS = {
    tables.PAYMENTS_CURRENCY_ADJUSTED: payments_in_usd,
    tables.FCT_SETTLEMENTS: settlements,
}


def load_currency_file(lake: Lakehouse, path: str) -> DataFrame:
    """Replace the currency list with the content of a CSV file."""
    return load_currencies(lake, load_seed(lake.spark, path, CURRENCY))


def load_currencies(lake: Lakehouse, currencies: DataFrame) -> DataFrame:
    """Replace the currency list, unless the new one has a missing or repeated currency."""
    code = when(blank_to_null("currency").isNotNull(), col("currency"))
    require_primary_key(
        currencies.select(code.alias("currency")), ["currency"], "the currency list"
    )
    return lake.store(tables.CURRENCY_LOOKUP, currencies)


def publish_staging_views(
    book: StoredTableProvider, bare_names: bool = False
) -> dict[str, DataFrame]:
    """Create a staging view over each silver table for SQL models, and return the views by name.

    The views are created in the gold namespace. With ``bare_names``, they are also registered as
    unqualified temporary views in this session. They omit only the source file and line columns,
    which merges use to rank versions of a record.
    """
    lake, views = book.lake, {}
    register_sql_functions(lake.spark)
    source_specs = {
        "stg_exchange_rates": tables.FX_SILVER,
        "stg_loan_collections": book.specs["loans"],
        "stg_payments": book.specs["payments"],
    }
    for name, spec in source_specs.items():
        table = lake.table(spec)
        columns = ", ".join(table.read().drop(*LINE_KEY).columns)
        view = f"{lake.ensure_layer('gold')}.{name}"
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {table.name}"
        )
        views[name] = lake.spark.table(view)
        if bare_names:
            lake.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {view}"
            )
    return views


def publish(
    lake: Lakehouse,
    spec: TableSpec,
    rows: DataFrame,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Validate the primary key of ``rows``, then overwrite a gold table or only the given days.

    Tables with ``arrives_dated`` set are derived row by row, so their keys are cheap to recompute.
    Their rows are staged only for a full overwrite of an existing table, which would otherwise be
    removed before the new rows are computed.
    """
    needs_staging = not spec.arrives_dated or (
        days is None and lake.table(spec).exists()
    )
    with scratch_space(lake.spark) as scratch:
        staged = scratch.keep(rows) if needs_staging else rows
        require_primary_key(staged, spec.key, spec.name)
        if days is None:
            return lake.store(spec, staged)
        lake.open_for_update(spec).replace_days(days, staged)
        return lake.read(spec)


def build_marts(book: StoredTableProvider, as_of: date) -> None:
    """Incrementally refresh every gold mart from an environment's stored silver tables.

    The results match a full rebuild with ``MARTS``, but only changed data is recomputed: days whose
    payments or rates changed, and loans that were updated or reached a state transition date. A
    mart is left unchanged if its new rows have a null or duplicate key.
    """
    lake = book.lake
    publish_staging_views(book, bare_names=not lake.is_trial)
    quotes = upsert_daily_summaries(lake)
    book.store_rates(quotes)
    checksum = bit_xor(xxhash64(*book.rates.columns))
    rate_versions = dict(book.rates.groupBy("calendar_date").agg(checksum).collect())

    def refresh_daily_mart(spec: TableSpec) -> None:
        transform = partial(_DAILY_MART_BUILDERS[spec], calendar=book.rates)
        _refresh_changed_days(
            lake, book.specs["payments"], spec, transform, rate_versions
        )

    def refresh_loan_marts() -> None:
        refresh_incrementally(book, as_of, rate_versions)
        totals = lake.read(tables.DAILY_TOTALS).drop("events")
        day = col("collection_date")
        is_reported = (day <= as_of) & (
            col("instalments_due") + col("paying_loans") > 0
        )
        collections = with_collection_rates(totals.filter(is_reported), book.rates)
        publish_tasks = [
            partial(publish, lake, tables.FCT_COLLECTIONS_DAILY, collections),
            partial(publish, lake, tables.DIM_DATE, build_calendar(totals.select(day))),
        ]
        run_concurrently(lake.spark, publish_tasks)

    def refresh_currency_dim() -> None:
        publish(lake, tables.DIM_CURRENCY, currency_dimension(book.currencies, quotes))

    run_concurrently(
        lake.spark,
        [
            refresh_loan_marts,
            refresh_currency_dim,
            *(partial(refresh_daily_mart, s) for s in _DAILY_MART_BUILDERS),
        ],
    )


def report_quality(
    lake: Lakehouse, book: TableProvider, rules: Sequence[Rule]
) -> DataFrame:
    """Check ``loans``, ``payments``, ``quotes`` and ``currencies``; write and return the report."""
    datasets = {
        name: getattr(book, name)
        for name in ("loans", "payments", "quotes", "currencies")
    }
    return lake.store(tables.DATA_QUALITY_REPORT, build_quality_report(datasets, rules))


def refresh_settlements(lake: Lakehouse, records: DataFrame) -> DataFrame:
    """Merge raw payment records into silver, recompute the affected days and return the totals."""
    SILVER_LOAD.merge(lake, records)
    _refresh_changed_days(
        lake, tables.PAYMENTS_SILVER, tables.SETTLEMENT_TOTALS, settlement_totals, {}
    )
    return lake.read(tables.SETTLEMENT_TOTALS)


def _refresh_changed_days(
    lake: Lakehouse,
    payments_spec: TableSpec,
    spec: TableSpec,
    transform: Callable[[DataFrame], DataFrame],
    dependency_versions: Mapping[date, object],
) -> None:
    """Recompute a table from silver payments for the days whose payments or other inputs changed.

    This includes the previous date of a corrected payment, and days left by an interrupted run.
    """
    silver = lake.table(payments_spec)
    versions = {
        day: f"{version} {dependency_versions.get(day)}"
        for day, version in silver.versions().items()
    }
    with lake.open_for_update(spec).catching_up(versions) as days:
        if days is None:
            publish(lake, spec, transform(silver.read()))
        elif days:
            publish(lake, spec, transform(silver.read_days(days)), days)
