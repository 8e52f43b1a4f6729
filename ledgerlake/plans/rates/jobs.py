"""Jobs on exchange rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgerlake import daily_run
from ledgerlake.book import TableSource, get_table_provider
from ledgerlake.functions.dates import from_epoch_seconds, utc_date
from ledgerlake.functions.money import register_sql_functions
from ledgerlake.lakehouse import DEFAULT_ENVIRONMENT, Lakehouse, tables
from ledgerlake.loans.cleaning import HOME_CURRENCY
from ledgerlake.operators.history import label_changes
from ledgerlake.operators.timeseries import split_at_date
from ledgerlake.rates import conversion, daily, inferred, monitoring, payloads, pipeline
from ledgerlake.sources.feeds import read_feed
from ledgerlake.sources.storage import materialize

_NEW_YEAR = date(2024, 1, 1)


def fx_land_responses(spark: SparkSession, source: str) -> DataFrame:
    """Land responses as dated JSON files, quarantine failed fetches and return each outcome."""
    lake = Lakehouse(spark)
    pipeline.land(lake, _read_responses(spark, source))
    return pipeline.read_fetch_outcomes(lake)


def fx_bronze(spark: SparkSession, source: str) -> DataFrame:
    """Stream landed payloads into the append-only bronze table and return their metadata."""
    lake = Lakehouse(spark)
    pipeline.land(lake, _read_responses(spark, source))
    return pipeline.load_bronze(lake).drop("rates", "payload")


def fx_silver(spark: SparkSession, source: str) -> DataFrame:
    """Stream the bronze table into silver: one typed quote per payload and target currency."""
    lake = Lakehouse(spark)
    lake.store(tables.FX_BRONZE, _build_bronze_rows(spark, source))
    return pipeline.load_silver(lake)


def fx_gold(spark: SparkSession, source: TableSource) -> DataFrame:
    """Rebuild each currency pair's daily rate and its change from the previous quoted day."""
    lake = Lakehouse(spark)
    lake.store(tables.FX_SILVER, get_table_provider(spark, source).quotes)
    return daily.order_rates(pipeline.build_gold(lake))


def fx_end_to_end(
    spark: SparkSession,
    source: str,
    environment: str = DEFAULT_ENVIRONMENT,
    root: str | None = None,
) -> DataFrame:
    """Run responses through landing, bronze, silver and gold, and add daily quote counts."""
    lake = Lakehouse(spark, root, environment)
    daily_run.load_rates(lake, source)
    gold_df = pipeline.build_gold(lake)
    quote_counts_df = (
        lake.read(tables.FX_SILVER)
        .groupBy(
            utc_date("exchange_rate_timestamp").alias("exchange_date"),
            *daily.CURRENCY_PAIR_KEY,
        )
        .agg(count("*").alias("quotes"))
    )
    joined_df = gold_df.join(quote_counts_df, list(tables.FX_GOLD.key))
    return joined_df.select(lit(environment).alias("environment"), "*")


def fx_resume_after_stop(
    spark: SparkSession, source: str, cutoff: date = _NEW_YEAR
) -> DataFrame:
    """Stop and restart the rate streams, and report the rows that each run adds to each layer.

    The first run lands the fetches before ``cutoff``, the second lands nothing and the third
    lands the rest. The row counts show that every landed file is loaded exactly once.
    """
    lake = Lakehouse(spark)
    initial_df, incremental_df = split_at_date(
        _read_responses(spark, source), "fetched_at", cutoff
    )
    loaders = {"bronze": pipeline.load_bronze, "silver": pipeline.load_silver}
    row_counts = dict.fromkeys(loaders, 0)
    report_rows = []
    for run_number, batch_df in enumerate((initial_df, None, incremental_df), start=1):
        if batch_df is not None:
            pipeline.land(lake, batch_df)
        for layer, load_layer in loaders.items():
            row_count = load_layer(lake).count()
            report_rows.append(
                (run_number, layer, row_count - row_counts[layer], row_count)
            )
            row_counts[layer] = row_count
    return spark.createDataFrame(
        report_rows,
        "run_number int, layer string, rows_added bigint, rows_total bigint",
    )


def fx_late_quote_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Build daily rates from on-time quotes, add late-arriving quotes and label the changes."""
    lake = Lakehouse(spark)
    bronze_df = _build_bronze_rows(spark, source)
    quote_date = utc_date(from_epoch_seconds(col("time_last_update_unix")))
    is_late = (quote_date < col("landing_date")).eqNullSafe(True)

    silver_table = lake.table(tables.FX_SILVER)
    silver_table.append(payloads.to_silver_rows(bronze_df.filter(~is_late)))
    snapshot_df = materialize(pipeline.build_gold(lake))
    silver_table.append(payloads.to_silver_rows(bronze_df.filter(is_late)))
    return label_changes(
        snapshot_df, pipeline.build_gold(lake), tables.FX_GOLD.key
    ).drop("previous")


def fx_schema_evolution(
    spark: SparkSession, source: str, cutoff: date = _NEW_YEAR
) -> DataFrame:
    """Infer the payload schema from fetches before ``cutoff``, then evolve it with later ones."""
    lake = Lakehouse(spark)
    initial_df, incremental_df = split_at_date(
        _read_responses(spark, source), "fetched_at", cutoff
    )
    key_columns = list(tables.FX_PAYLOAD_SCHEMA.key)

    pipeline.land(lake, initial_df)
    first_run_df = pipeline.evolve_schema(lake).select(
        *key_columns, col("data_type").alias("first_run_type")
    )
    first_run_df = materialize(first_run_df)
    pipeline.land(lake, incremental_df)
    joined_df = pipeline.evolve_schema(lake).join(first_run_df, key_columns, "left")
    return joined_df.select(
        *key_columns, "first_run_type", "data_type", "first_landing_date"
    )


def fx_inferred_schema_load(
    spark: SparkSession, source: str, cutoff: date = _NEW_YEAR
) -> DataFrame:
    """Load payloads in two runs with the inferred schema, and unpivot the ``rates`` struct."""
    lake = _run_inferred_load_twice(spark, source, cutoff)
    return lake.read(tables.FX_INFERRED_SILVER).drop("landing_date")


def fx_archive_field_coverage(
    spark: SparkSession, source: str, cutoff: date = _NEW_YEAR
) -> DataFrame:
    """Report monthly field and currency coverage from the schema-evolved bronze data."""
    return inferred.compute_field_coverage(
        inferred.read_bronze(_run_inferred_load_twice(spark, source, cutoff))
    )


def fx_rate_calendar(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each currency's valid USD rate per date, forward-filled over short gaps."""
    return daily.rate_calendar(get_table_provider(spark, source).quotes)


def fx_volatility(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute each currency's rolling 30-day volatility against USD."""
    return daily.compute_volatility(get_table_provider(spark, source).quotes)


def fx_fetch_health(spark: SparkSession, source: str) -> DataFrame:
    """Report daily rate API calls by outcome, and the age of the latest quote."""
    return monitoring.compute_fetch_health(_read_responses(spark, source))


def fx_rate_spikes(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find daily USD rates that are outliers relative to the surrounding days."""
    return monitoring.detect_rate_spikes(get_table_provider(spark, source).quotes)


def fx_cross_rate_check(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compare quoted cross rates with those implied by the USD rates."""
    provider = get_table_provider(spark, source)
    return monitoring.compute_cross_rate_gaps(provider.quotes, provider.rates)


def convert_currency(
    spark: SparkSession, source: TableSource, target: str = HOME_CURRENCY
) -> DataFrame:
    """Convert every payment to ``target``, and register the conversion as a SQL function."""
    register_sql_functions(spark)
    provider = get_table_provider(spark, source)
    return conversion.convert_payments(provider.payments, provider.rates, target)


def _run_inferred_load_twice(
    spark: SparkSession, source: str, cutoff: date
) -> Lakehouse:
    lake = Lakehouse(spark)
    batches = split_at_date(_read_responses(spark, source), "fetched_at", cutoff)
    for run_number, batch_df in enumerate(batches, start=1):
        pipeline.land(lake, batch_df)
        inferred.load(lake, run_number)
    return lake


def _read_responses(spark: SparkSession, source: str) -> DataFrame:
    return read_feed(spark, source, "fx_responses")


def _build_bronze_rows(spark: SparkSession, source: str) -> DataFrame:
    return payloads.to_bronze_rows(
        payloads.extract_valid_payloads(_read_responses(spark, source))
    )
