"""Transform rate API responses into individual quotes. Every step also supports streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    current_timestamp,
    greatest,
    map_keys,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from ledgerlake.functions.dates import from_epoch_seconds, utc_date
from ledgerlake.functions.json_text import (
    is_json_object,
    parse_numeric_map,
    to_single_line,
    parse_json,
)
from ledgerlake.operators.conform import (
    explode_map,
    project_rename,
    struct_to_map,
    with_audit_time,
    with_columns_once,
)

LANDED = "landed"

_SILVER_COLUMN_NAMES = {
    "base_code": "source_currency",
    "quoted_at": "exchange_rate_timestamp",
    "currency": "target_currency",
    "rate": "exchange_rate",
    "ingestion_timestamp": "bronze_ingestion_timestamp",
    "processed_at": "silver_processing_timestamp",
}


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each fetch's ``landing_date`` and ``outcome``: landed, http_error or bad_body."""
    outcome = (
        when(~col("status_code").eqNullSafe(200), "http_error")
        .when(is_json_object(col("body")), LANDED)
        .otherwise("bad_body")
    )
    dated_responses = responses.withColumn("landing_date", utc_date("fetched_at"))
    return with_columns_once(dated_responses, {"outcome": outcome})


def extract_valid_payloads(responses: DataFrame) -> DataFrame:
    """Return the HTTP 200 response bodies that are JSON objects, each as single-line JSON."""
    return extract_classified_payloads(classify_responses(responses))


def extract_classified_payloads(classified_responses: DataFrame) -> DataFrame:
    """Like :func:`extract_valid_payloads`, for responses that are already classified."""
    valid_responses = classified_responses.filter(col("outcome") == LANDED)
    return valid_responses.select(
        "fetch_id", to_single_line("body").alias("payload"), "landing_date"
    )


def parse_payload_metadata(payload_col: str) -> Column:
    """Parse a payload's ``base_code`` and ``time_last_update_unix`` into a struct."""
    return parse_json(payload_col, "base_code string, time_last_update_unix bigint")


def to_bronze_rows(payloads: DataFrame) -> DataFrame:
    """Return each raw payload with its parsed fields and ingestion timestamp.

    ``rates`` is a map, so a new currency needs no schema change. It keeps every key of the
    payload's ``rates`` object, with null for any value that is not a finite JSON number.
    """
    rates = transform_values(
        parse_numeric_map("payload", "rates"), lambda _, rate: _finite_or_null(rate)
    )
    parsed = with_columns_once(
        payloads, {"head": parse_payload_metadata("payload"), "rates": rates}
    ).select(
        "fetch_id",
        "landing_date",
        "head.*",
        array_size(map_keys("rates")).alias("rate_entries"),
        "rates",
        "payload",
    )
    return with_audit_time(parsed, "ingestion_timestamp")


def to_silver_rows(bronze: DataFrame) -> DataFrame:
    """Return one typed quote per payload and target currency, without deduplicating.

    ``rates`` may be a map or, as with an inferred schema, a struct with a field per currency.
    """
    if isinstance(bronze.schema["rates"].dataType, StructType):
        bronze = struct_to_map(bronze, "rates")
    timestamped = bronze.withColumns(
        {
            "quoted_at": from_epoch_seconds(
                col("time_last_update_unix").try_cast("bigint")
            ),
            # Guard against clock skew: bronze and silver may be loaded from different machines.
            "processed_at": greatest(current_timestamp(), col("ingestion_timestamp")),
        }
    )
    quotes = explode_map(timestamped, "rates", "currency", "rate").filter(
        col("rate").isNotNull()
    )
    return project_rename(quotes, _SILVER_COLUMN_NAMES)


def extract_quotes(responses: DataFrame) -> DataFrame:
    """Transform responses into silver rows without persisting the intermediate layers."""
    return to_silver_rows(to_bronze_rows(extract_valid_payloads(responses)))


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), value)
