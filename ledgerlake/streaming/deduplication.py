"""Streaming deduplication of redelivered records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, xxhash64

from ledgerlake.functions.text import fingerprint
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.schemas import PAYMENT

DEFAULT_RETENTION = "90 days"


def deduplicate_stream(
    file_stream: DataFrame, columns: Sequence[str], retention: str
) -> DataFrame:
    """Deduplicate a file stream on the given string columns, keeping the first occurrence.

    Retention is measured in processing time, so it bounds the state without dropping late events.
    The state stores hashes instead of raw values. To limit skew, rows are first deduplicated within
    each file split, so a hot key reaches its final task only once per split.
    """
    hashed = file_stream.select(
        *columns,
        fingerprint(*columns).alias("_digest"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("_split"),
        current_timestamp().alias("_loaded_at"),
    )
    return (
        hashed.withWatermark("_loaded_at", retention)
        .dropDuplicatesWithinWatermark(["_digest", "_split"])
        .dropDuplicatesWithinWatermark(["_digest"])
        .select(*columns)
    )


def track_payment_reports(
    lake: Lakehouse, records: DataFrame, retention: str = DEFAULT_RETENTION
) -> DataFrame:
    """Append deduplicated payment reports and return the table."""
    reports = deduplicate_stream(records, PAYMENT.fieldNames(), retention)
    return lake.append_stream(tables.PAYMENT_REPORTS, reports)
