"""Exchange rate pipeline stages. Each reads only the persisted output of the previous stage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerlake.functions.dates import utc_date
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.operators.timeseries import collect_distinct_days, filter_by_days
from ledgerlake.rates import daily, payload_schema, payloads
from ledgerlake.schemas import LANDED_PAYLOAD
from ledgerlake.session import get_shuffle_partitions
from ledgerlake.sources.files import configure_append, read_json_stream, read_ndjson
from ledgerlake.sources.storage import cached

_FEED = "exchange_rates"


def land(lake: Lakehouse, responses: DataFrame) -> None:
    """Write new payloads as JSON partitioned by ``landing_date`` and record new failed fetches."""
    failed_fetches_table = lake.table(tables.FX_FAILED_FETCHES)
    if failed_fetches_table.exists():
        responses = responses.join(failed_fetches_table.read(), "fetch_id", "left_anti")
    dated_responses = responses.withColumn("landing_date", utc_date("fetched_at"))
    if lake.landing(_FEED).has_data():
        landing_dates = collect_distinct_days(dated_responses, col("landing_date"))
        existing_payloads = filter_by_days(
            read_landed_payloads(lake), col("landing_date"), landing_dates
        )
        dated_responses = dated_responses.join(
            existing_payloads, "fetch_id", "left_anti"
        )

    with cached(payloads.classify_responses(dated_responses)) as classified:
        # Range partitioning keeps a low-volume day in one file and splits a large one across tasks.
        repartitioned = payloads.extract_classified_payloads(
            classified
        ).repartitionByRange(
            get_shuffle_partitions(lake.spark), "landing_date", "fetch_id"
        )
        configure_append(repartitioned.write.partitionBy("landing_date")).json(
            lake.landing(_FEED).path
        )
        failed_fetches_table.append(
            classified.filter(col("outcome") != payloads.LANDED)
        )


def land_stream(lake: Lakehouse, responses: DataFrame) -> None:
    """Land a stream of responses incrementally, so each run reads only new files."""
    lake.follow(responses, lake.table(tables.FX_FAILED_FETCHES), partial(land, lake))


def read_landed_payloads(lake: Lakehouse) -> DataFrame:
    """Read all payloads in the landing directory."""
    return read_ndjson(lake.spark, lake.landing(_FEED).path, LANDED_PAYLOAD)


def read_fetch_outcomes(lake: Lakehouse) -> DataFrame:
    """Read each fetch's outcome from the landing directory and the failed fetches table."""
    landed = read_landed_payloads(lake).withColumn("outcome", lit(payloads.LANDED))
    all_fetches = landed.unionByName(
        lake.read(tables.FX_FAILED_FETCHES), allowMissingColumns=True
    )
    return all_fetches.select("fetch_id", "landing_date", "outcome", "payload")


def load_bronze(lake: Lakehouse) -> DataFrame:
    """Append newly landed payloads to the bronze table, and return the table."""
    return lake.append_stream(
        tables.FX_BRONZE, payloads.to_bronze_rows(stream_landed_payloads(lake))
    )


def load_silver(lake: Lakehouse) -> DataFrame:
    """Append the quotes from new bronze rows to the silver table, and return the table."""
    bronze = lake.table(tables.FX_BRONZE).read_stream()
    return lake.append_stream(tables.FX_SILVER, payloads.to_silver_rows(bronze))


def build_gold(lake: Lakehouse, deciding: DataFrame | None = None) -> DataFrame:
    """Rebuild the daily rates, including late-arriving quotes.

    Uses the daily summary quotes in ``deciding`` if given, otherwise the full silver table.
    """
    quotes = lake.read(tables.FX_SILVER) if deciding is None else deciding
    return lake.store(tables.FX_GOLD, daily.daily_rate_changes(quotes))


def extend_schema(lake: Lakehouse, landed: DataFrame) -> DataFrame:
    """Merge these payloads' fields and types into the stored payload schema, and return it."""
    schema_table = lake.open_for_update(tables.FX_PAYLOAD_SCHEMA)
    schema_table.merge(payload_schema.infer_field_types(landed), payload_schema.widen)
    return schema_table.read()


def evolve_schema(lake: Lakehouse) -> DataFrame:
    """Update the stored payload schema from newly landed files only, and return it."""
    schema_table = lake.table(tables.FX_PAYLOAD_SCHEMA)
    return lake.follow(
        stream_landed_payloads(lake), schema_table, partial(extend_schema, lake)
    )


def stream_landed_payloads(lake: Lakehouse) -> DataFrame:
    """Read the landing directory as a stream."""
    return read_json_stream(lake.spark, lake.landing(_FEED).path, LANDED_PAYLOAD)
