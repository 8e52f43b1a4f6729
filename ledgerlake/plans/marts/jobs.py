"""Jobs that build dimensions, facts and portfolio reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerlake import daily_run, end_of_day
from ledgerlake.book import (
    TableProvider,
    TableSource,
    RawFeedTableProvider,
    StoredTableProvider,
    get_table_provider,
)
from ledgerlake.concurrency import run_concurrently
from ledgerlake.lakehouse import DEFAULT_ENVIRONMENT, Lakehouse, TableSpec, tables
from ledgerlake.lakehouse.silver import SilverLoad
from ledgerlake.loans.pipeline import SILVER_LOAD as LOAN_LOAD
from ledgerlake.marts import (
    branches,
    collections,
    comparison,
    credit_risk,
    dashboard,
    data_quality,
    originations,
    pipeline,
    portfolio,
)
from ledgerlake.operators.history import label_changes
from ledgerlake.operators.quality import Rule, profile_columns
from ledgerlake.operators.ranking import resolving_repeats
from ledgerlake.operators.timeseries import split_at_date
from ledgerlake.payments.pipeline import SILVER_LOAD as PAYMENT_LOAD
from ledgerlake.plans import REPORTING_DATE
from ledgerlake.rates.conversion import payments_in_usd
from ledgerlake.schemas import LINE_KEY
from ledgerlake.sources.feeds import ARRIVAL_TIME_COLUMNS, read_feed
from ledgerlake.sources.storage import materialize

_SILVER_TABLE_ATTRS = {
    tables.FX_SILVER: "quotes",
    tables.LOANS_SILVER: "loans",
    tables.PAYMENTS_SILVER: "payments",
}
# Cutoff time for the previous day's end-of-day close.
_CLOSING_TIME = time(6, tzinfo=UTC)


def lakehouse_daily_run(
    spark: SparkSession,
    source: str,
    environment: str = DEFAULT_ENVIRONMENT,
    as_of: date = REPORTING_DATE,
    root: str | None = None,
) -> DataFrame:
    """Process rates, loans and payments from raw to gold, and return each table's row count."""
    lake = Lakehouse(spark, root, environment)
    daily_run.run(lake, source, as_of)
    return daily_run.get_row_counts(lake)


def all_sources_gold_run(
    spark: SparkSession,
    source: str,
    environment: str = DEFAULT_ENVIRONMENT,
    as_of: date = REPORTING_DATE,
    root: str | None = None,
) -> DataFrame:
    """Build the gold marts from central and branch data, and report the effect of branch cash."""
    lake = Lakehouse(spark, root, environment)
    daily_run.run(lake, source, as_of, all_sources=True)
    return branches.branch_cash_effect(lake, as_of)


def environment_diff(
    spark: SparkSession,
    source: str,
    cutoff: date = date(2024, 7, 1),
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Compare gold tables built from data received before ``cutoff`` with those from all data.

    Tables are written once and read in full, so date partitioning and its shuffle are skipped.
    Use :func:`ledgerlake.marts.comparison.compare_environments` to compare two real environments.
    """

    def build_environment(environment: str, arrived_before: date | None) -> Lakehouse:
        raw_provider = RawFeedTableProvider(spark, source, arrived_before)
        lake = Lakehouse(spark, None, environment)
        stored_provider = StoredTableProvider(lake)

        def store_silver(silver_load: SilverLoad, feed_name: str) -> None:
            valid_records = silver_load.check(raw_provider.feed(feed_name)).valid
            with resolving_repeats(
                valid_records, silver_load.silver.key, silver_load.resolve
            ) as deduplicated:
                lake.store(
                    replace(silver_load.silver, dated_by=None),
                    deduplicated.drop(*LINE_KEY),
                )

        def store_mart(spec: TableSpec) -> None:
            lake.store(
                replace(spec, dated_by=None),
                pipeline.MARTS[spec](stored_provider, as_of),
            )

        silver_tasks = [
            partial(store_silver, LOAN_LOAD, "loan_records"),
            partial(store_silver, PAYMENT_LOAD, "payment_records"),
            partial(lake.store, tables.FX_SILVER, raw_provider.quotes),
        ]
        run_concurrently(spark, silver_tasks)
        pipeline.load_currencies(lake, raw_provider.currencies)
        stored_provider.store_rates()
        run_concurrently(spark, [partial(store_mart, spec) for spec in pipeline.MARTS])
        return lake

    build_tasks = [
        partial(build_environment, "baseline", cutoff),
        partial(build_environment, "candidate", None),
    ]
    return comparison.compare_environments(*run_concurrently(spark, build_tasks))


def end_of_day_close(
    spark: SparkSession, source: str, as_of: date = date(2024, 7, 31)
) -> DataFrame:
    """Run the end-of-day close for two consecutive days, and return the control log for both.

    The day before ``as_of`` is closed with the data received by the next morning, then ``as_of`` is
    closed with all data. Use :func:`ledgerlake.end_of_day.close` to close a real environment's day.
    """
    lake = Lakehouse(spark)
    staging_path = (lake.folder / "arrived").path
    read_feed(spark, source, "currency_lookup").write.parquet(
        f"{staging_path}/currency_lookup.parquet"
    )
    for day in (as_of - timedelta(days=1), as_of):
        for feed_name, arrival_col in ARRIVAL_TIME_COLUMNS.items():
            is_before_close = col(arrival_col) < lit(
                datetime.combine(as_of, _CLOSING_TIME)
            )
            new_records = read_feed(spark, source, feed_name).filter(
                is_before_close if day < as_of else ~is_before_close
            )
            new_records.write.parquet(
                f"{staging_path}/{feed_name}.parquet", mode="append"
            )
        end_of_day.close(lake, staging_path, day)
    return lake.read(tables.CONTROL_LOG)


def gold_dashboard_report(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Store four gold tables, then build the monthly report per market from those tables only."""
    lake = Lakehouse(spark)
    _store_marts(lake, get_table_provider(spark, source), dashboard.INPUT_TABLES, as_of)
    return dashboard.REPORTS["dashboard"](lake, as_of)


def staging_views(spark: SparkSession, source: TableSource) -> DataFrame:
    """Publish SQL views over the three silver tables, and return row and null counts per column."""
    provider = StoredTableProvider(
        _store_silver_tables(Lakehouse(spark), source, *_SILVER_TABLE_ATTRS)
    )
    profiles = [
        profile_columns(view).select(lit(name).alias("view_name"), "*")
        for name, view in pipeline.publish_staging_views(provider).items()
    ]
    return reduce(DataFrame.union, profiles)


def int_payments_currency_adjusted(
    spark: SparkSession, source: TableSource
) -> DataFrame:
    """Store every payment with its applicable exchange rate and its amount in US dollars."""
    provider = get_table_provider(spark, source)
    # Unlike stored payments, payments cleaned on the fly are not already partitioned by date.
    spec = tables.PAYMENTS_CURRENCY_ADJUSTED.written_once()
    spec = replace(spec, arrives_dated=isinstance(provider, StoredTableProvider))
    return Lakehouse(spark).store(
        spec, payments_in_usd(provider.payments, provider.rates)
    )


def dim_currency(spark: SparkSession, source: TableSource) -> DataFrame:
    """Store the currency dimension, from the currency list and the quotes seen."""
    return _build_mart(spark, source, tables.DIM_CURRENCY)


def dim_date(spark: SparkSession, source: TableSource) -> DataFrame:
    """Store a date dimension that covers every origination, instalment and payment."""
    return _build_mart(spark, source, tables.DIM_DATE)


def dim_borrower(spark: SparkSession, source: TableSource) -> DataFrame:
    """Store the borrower dimension, derived from loans, which have no borrower id."""
    return _build_mart(spark, source, tables.DIM_BORROWER)


def fct_new_loans(spark: SparkSession, source: TableSource) -> DataFrame:
    """Store each loan with its dimension keys, terms, risk and US dollar principal."""
    return _build_fact(spark, source, tables.FCT_NEW_LOANS, [tables.LOANS_SILVER])


def fct_collections_daily(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Store the instalments due and the cash collected for each day and currency."""
    inputs = [tables.LOANS_SILVER, tables.PAYMENTS_SILVER]
    return _build_fact(spark, source, tables.FCT_COLLECTIONS_DAILY, inputs, as_of)


def fct_settlements(spark: SparkSession, source: TableSource) -> DataFrame:
    """Store the settled, failed and pending payments for each day, channel and currency."""
    return _build_fact(spark, source, tables.FCT_SETTLEMENTS, [tables.PAYMENTS_SILVER])


def settlements_incremental_refresh(
    spark: SparkSession, source: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Incrementally refresh settlement totals for only the days affected by later deliveries."""
    lake = Lakehouse(spark)
    initial_records, new_records = split_at_date(
        read_feed(spark, source, "payment_records"), "landed_at", cutoff
    )
    snapshot = materialize(pipeline.refresh_settlements(lake, initial_records))
    refreshed = pipeline.refresh_settlements(lake, new_records)
    return label_changes(snapshot, refreshed, tables.SETTLEMENT_TOTALS.key).drop(
        "previous"
    )


def data_quality_report(
    spark: SparkSession,
    source: TableSource,
    rules: Sequence[Rule] = data_quality.STANDARD_RULES,
) -> DataFrame:
    """Validate the clean tables against the quality rules, and store the violations per rule."""
    return pipeline.report_quality(
        Lakehouse(spark), get_table_provider(spark, source), rules
    )


def delivery_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit the daily loan and payment feeds for missing files, duplicates and late records."""
    return data_quality.delivery_audit(
        read_feed(spark, source, "loan_records"),
        read_feed(spark, source, "payment_records"),
    )


def originations_by_market(spark: SparkSession, source: TableSource) -> DataFrame:
    """Roll up loan originations by market, currency and month, in US dollars."""
    provider = get_table_provider(spark, source)
    return originations.rollup_by_market(
        originations.build_new_loans_fact(provider.loans, provider.rates),
        provider.currencies,
    )


def delinquency_aging(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Group loans into past-due buckets, with each bucket's share of its currency's balance."""
    provider = get_table_provider(spark, source)
    return portfolio.build_aging_report(
        provider.loans, provider.payments, provider.rates, as_of
    )


def cash_flow_projection(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Project remaining scheduled cash flows by month and currency, net of prepayments."""
    provider = get_table_provider(spark, source)
    return portfolio.project_cash_flows(provider.loans, provider.payments, as_of)


def fx_revaluation(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Revalue open balances at the current rate, with the US dollar gain since origination."""
    provider = get_table_provider(spark, source)
    return portfolio.revalue_balances(
        provider.loans, provider.payments, provider.rates, as_of
    )


def top_overdue_loans(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the top 100 loans by arrears in each currency, with contact details."""
    provider = get_table_provider(spark, source)
    return collections.get_top_overdue_loans(provider.loans, provider.payments, as_of)


def roll_rates(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute transition rates between past-due buckets from one month end to the next."""
    provider = get_table_provider(spark, source)
    return credit_risk.roll_rates(provider.loans, provider.payments, as_of)


def vintage_curves(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute cumulative default and payoff curves for each monthly loan cohort by age."""
    provider = get_table_provider(spark, source)
    return credit_risk.vintage_curves(provider.loans, provider.payments, as_of)


def lifetime_default_probability(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the probability of default before payoff for each past-due bucket and risk tier."""
    provider = get_table_provider(spark, source)
    return credit_risk.compute_lifetime_default_probability(
        provider.loans, provider.payments, as_of
    )


def expected_credit_loss(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute expected loss per currency, risk tier and bucket from lifetime default probability."""
    provider = get_table_provider(spark, source)
    return credit_risk.compute_expected_loss(provider.loans, provider.payments, as_of)


def _build_mart(spark: SparkSession, source: TableSource, spec: TableSpec) -> DataFrame:
    mart_df = pipeline.MARTS[spec](get_table_provider(spark, source), REPORTING_DATE)
    return Lakehouse(spark).store(spec.written_once(), mart_df)


def _build_fact(
    spark: SparkSession,
    source: TableSource,
    spec: TableSpec,
    inputs: Sequence[TableSpec],
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build a fact table from stored silver tables and stored exchange rates."""
    provider = StoredTableProvider(
        _store_silver_tables(Lakehouse(spark), source, tables.FX_SILVER, *inputs)
    )
    provider.store_rates()
    return provider.lake.store(
        spec.written_once(), pipeline.MARTS[spec](provider, as_of)
    )


def _store_silver_tables(
    lake: Lakehouse, source: TableSource, *specs: TableSpec
) -> Lakehouse:
    provider = get_table_provider(lake.spark, source)

    def store_table(spec: TableSpec) -> None:
        lake.store(spec.written_once(), getattr(provider, _SILVER_TABLE_ATTRS[spec]))

    run_concurrently(lake.spark, [partial(store_table, spec) for spec in specs])
    return lake


def _store_marts(
    lake: Lakehouse, provider: TableProvider, specs: Iterable[TableSpec], as_of: date
) -> None:
    def store_mart(spec: TableSpec) -> None:
        lake.store(spec, pipeline.MARTS[spec](provider, as_of))

    run_concurrently(lake.spark, [partial(store_mart, spec) for spec in specs])
