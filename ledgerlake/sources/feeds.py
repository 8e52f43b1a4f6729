"""The lender's raw input feeds, stored as Parquet tables in one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schemas
from ledgerlake.sources.files import read_parquet_stream
from ledgerlake.sources.storage import Folder

FEED_SCHEMAS = {
    "fx_responses": schemas.FX_RESPONSE,
    "loan_records": schemas.LOAN_RECORD,
    "payment_records": schemas.PAYMENT_RECORD,
    "trial_balances": schemas.TRIAL_BALANCE,
    "late_snapshots": schemas.LATE_SNAPSHOT,
    "loan_uploads": schemas.UPLOAD,
    "payment_uploads": schemas.UPLOAD,
    "currency_lookup": schemas.CURRENCY,
}

# The arrival timestamp column of each incremental feed.
ARRIVAL_TIME_COLUMNS = {
    "fx_responses": "fetched_at",
    "loan_records": "landed_at",
    "payment_records": "landed_at",
    "trial_balances": "exported_at",
}


def read_feed(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def stream_feed(
    spark: SparkSession, source: str, name: str, **options: str
) -> DataFrame:
    """Read a feed as a stream that picks up new files."""
    relative_path = f"{name}.parquet"
    if Folder(spark, source).has_file(relative_path):
        # A file stream source requires a folder or a glob, so wrap a single file in a glob.
        relative_path = f"{{{relative_path}}}"
    return read_parquet_stream(
        spark, f"{source}/{relative_path}", FEED_SCHEMAS[name], **options
    )
