"""JSON, CSV and Parquet readers and writers, configured for lossless round trips."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ledgerlake.session import get_shuffle_partitions

# Session config key for the maximum input bytes per micro-batch.
BATCH_BYTES_SETTING = "spark.ledgerlake.maxBytesPerBatch"
_BATCH_BYTES_PER_PARTITION = 64 << 20

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# RFC 4180: a quote is escaped by doubling it, and a backslash is an ordinary character.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# IDs and amounts stored as strings compress much better with Zstandard than with Snappy.
TABLE_WRITE_OPTIONS = {"compression": "zstd"}
JSON_WRITE_OPTIONS = {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
CSV_WRITE_OPTIONS = {**_TIMESTAMP_OPTIONS, **_CSV_DIALECT}
# With a null marker that no file contains, an unquoted empty field is null and "" an empty string.
CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "nullValue": secrets.token_hex(16),
}


def read_ndjson(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read line-delimited JSON files with a possibly nested schema."""
    return spark.read.schema(schema).json(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files with a header. Quoted fields may span lines."""
    return (
        spark.read.schema(schema).options(**{**CSV_READ_OPTIONS, **options}).csv(path)
    )


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a manually maintained CSV file, failing if its header or a row violates the schema."""
    return read_csv(spark, path, schema, enforceSchema="false", mode="FAILFAST")


def build_stream_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Build a stream reader that processes every new file in size-limited micro-batches.

    By default, Spark skips files over a week old and processes a whole backlog in one batch. This
    reader commits a backlog incrementally, so a failure reprocesses only the last batch. Unless the
    session overrides it, the limit is 64 MB per shuffle partition. A file that exceeds the limit
    gets its own batch.
    """
    if "maxFilesPerTrigger" not in options:
        default_max_bytes = get_shuffle_partitions(spark) * _BATCH_BYTES_PER_PARTITION
        options.setdefault(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(default_max_bytes)),
        )
    return spark.readStream.option("maxFileAge", "36500d").options(**options)


def read_json_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream new line-delimited JSON files from a folder."""
    return build_stream_reader(spark, **options).schema(schema).json(path)


def read_csv_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream new CSV files from a folder. Fields are mapped to the schema by position."""
    return (
        build_stream_reader(spark, **{**CSV_READ_OPTIONS, **options})
        .schema(schema)
        .csv(path)
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream new Parquet files from a folder."""
    return build_stream_reader(spark, **options).schema(schema).parquet(path)


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to append, committing only the files written by its own job.

    Hadoop commits all finished task output under a job's attempt ID, including output left by an
    earlier job that was killed. A random attempt ID keeps a rerun from committing those files too.
    """
    attempt_id = secrets.randbits(31)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def write_ndjson(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per line, including null fields."""
    df.write.mode(mode).options(**JSON_WRITE_OPTIONS).json(path)


def write_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    mode: str = "errorifexists",
    **options: str,
) -> None:
    """Write CSV files that each start with a header, with the columns in the given order."""
    df.select(*columns).write.mode(mode).options(
        **{**CSV_WRITE_OPTIONS, **options}
    ).csv(path)
