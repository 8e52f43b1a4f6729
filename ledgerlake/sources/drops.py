"""Ingestion of upstream file drops into the raw feeds of a source folder.

The files carry no delivery metadata, so lineage comes from the file system: the file name, the
record's position in the file, and the file's modification time. A file that is replaced under the
same name is ingested again, as ``<name>@2``, ``<name>@3`` and so on.

Malformed records are written verbatim, with a reason, to ``<feed>_rejects.parquet``. The feed gets
a placeholder record with null values, so the line also appears in the silver quarantine.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    trim,
    when,
    xxhash64,
)

from ledgerlake.functions.json_text import is_json_object, parse_json
from ledgerlake.operators.conform import with_columns_once
from ledgerlake.operators.running import with_running_totals
from ledgerlake.schemas import FX_RESPONSE, LINEAGE, LOAN, PAYMENT
from ledgerlake.sources.csv_records import read_csv_records
from ledgerlake.sources.files import configure_append
from ledgerlake.sources.storage import Folder, WorkFolder, scratch_space

_FILE_SCHEMA = "file_name string, landed_at timestamp, length long"


def collect_rate_drops(spark: SparkSession, drops: str, source: str) -> None:
    """Ingest each new or replaced JSON file under ``drops`` as one row of the FX responses."""
    feed_path = (Folder(spark, source) / "fx_responses.parquet").create().path
    fetch_id = xxhash64("path", "modificationTime", "length").alias("fetch_id")
    files = _list_files(spark, drops, "*.json", recursiveFileLookup=True).select(
        "path", fetch_id
    )
    existing_responses = spark.read.schema(FX_RESPONSE).parquet(feed_path)
    if paths := _collect_paths(files.join(existing_responses, "fetch_id", "left_anti")):
        responses = (
            spark.read.format("binaryFile")
            .load(paths)
            .select(
                fetch_id, "modificationTime", lit(200), col("content").cast("string")
            )
        )
        configure_append(responses.toDF(*FX_RESPONSE.fieldNames()).write).parquet(
            feed_path
        )


def collect_loan_drops(spark: SparkSession, drops: str, source: str) -> None:
    """Ingest each new or replaced NDJSON extract in ``drops`` into the loan records."""
    _ingest_files(
        _list_files(spark, drops, "*.json"), source, "loan_records", _read_loan_lines
    )


def collect_payment_drops(spark: SparkSession, drops: str, source: str) -> None:
    """Ingest each new or replaced CSV file in ``drops`` into the payment records.

    Large files are read in parallel, even if quoted fields contain line breaks. After a malformed
    record, such as one with an unclosed quote, parsing resumes at the next line.
    """
    _ingest_files(
        _list_files(spark, drops, "*.csv"),
        source,
        "payment_records",
        _read_payment_lines,
    )


def read_payment_drop(spark: SparkSession, path: str, scratch: WorkFolder) -> DataFrame:
    """Read one payment CSV file, with the lineage and position of each record.

    Each row has either a parsed ``record`` or a rejection ``reason`` and the raw ``text``.
    """
    files = _list_files(spark, _escape_glob(path), "*")
    file_metadata = files.select(
        "_metadata.file_name", col("modificationTime").alias("landed_at")
    )
    lines = _read_payment_lines([_escape_glob(path)], scratch)
    with_lineage = lines.join(scratch.keep(file_metadata), "file_name")
    return with_lineage.withColumnRenamed("file_name", "source_file")


def read_rejected_lines(spark: SparkSession, source: str, feed: str) -> DataFrame:
    """Read a feed's distinct rejected lines, with their lineage and ``reason``."""
    return spark.read.parquet(f"{source}/{feed}_rejects.parquet").distinct()


def _list_files(
    spark: SparkSession, drops: str, pattern: str, **options: bool
) -> DataFrame:
    # The binaryFile source reads file contents only if the content column is selected.
    return spark.read.format("binaryFile").load(
        drops, pathGlobFilter=pattern, **options
    )


def _collect_paths(files: DataFrame) -> list[str]:
    return [_escape_glob(file.path) for file in files.select("path").collect()]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _ingest_files(
    files: DataFrame,
    source: str,
    feed: str,
    read_lines: Callable[[list[str], WorkFolder], DataFrame],
) -> None:
    """Append the lines of new files to a feed. A retry may add duplicates, which silver ignores."""
    spark = files.sparkSession
    progress_path = (
        (Folder(spark, source) / "_progress" / f"{feed}_files").create().path
    )
    processed_files = spark.read.schema(_FILE_SCHEMA).parquet(progress_path)
    file_metadata = files.select(
        "_metadata.file_name", "modificationTime", "length", "path"
    )
    versioned_name = concat_ws("@", "file_name", col("count") + 1).alias("source_file")
    with scratch_space(spark) as scratch:
        new_files = scratch.keep(
            file_metadata.toDF(*processed_files.columns, "path")
            .join(processed_files, processed_files.columns, "left_anti")
            .join(processed_files.groupBy("file_name").count(), "file_name", "left")
            .select(*processed_files.columns, "path", versioned_name)
        )
        feed_path = (Folder(spark, source) / f"{feed}.parquet").create().path
        if paths := _collect_paths(new_files):
            lines = scratch.keep(
                read_lines(paths, scratch).join(new_files.drop("path"), "file_name")
            )
            configure_append(
                lines.select("record.*", *LINEAGE.fieldNames()).write
            ).parquet(feed_path)
            rejects = lines.dropna(subset="reason").select(
                *LINEAGE.fieldNames(), "reason", "text"
            )
            configure_append(rejects.write).parquet(f"{source}/{feed}_rejects.parquet")
            configure_append(new_files.select(processed_files.columns).write).parquet(
                progress_path
            )


def _read_loan_lines(paths: list[str], scratch: WorkFolder) -> DataFrame:
    """Parse each non-blank line into a ``record``, or a rejection ``reason`` and raw ``text``."""
    raw_lines = scratch.spark.read.text(paths).select(
        "value",
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
    )
    order_by = ["file_block_start", "position"]
    increments = {"line_number": lit(1)}
    numbered_lines = with_running_totals(
        raw_lines, ["file_name"], order_by, increments, scratch.keep
    )
    line = col("value")
    is_record = col("is_record")
    flagged_lines = with_columns_once(
        numbered_lines.filter(trim(line) != ""), {"is_record": is_json_object(line)}
    )
    return flagged_lines.select(
        "file_name",
        "line_number",
        when(is_record, parse_json(line, LOAN)).alias("record"),
        when(~is_record, "corrupt").alias("reason"),
        when(~is_record, line).alias("text"),
    )


def _read_payment_lines(paths: list[str], scratch: WorkFolder) -> DataFrame:
    records = read_csv_records(paths, PAYMENT.fieldNames(), scratch)
    return records.withColumnRenamed("number", "line_number")
