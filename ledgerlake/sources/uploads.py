"""Transformations for uploaded files, which are stored as one row per upload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, desc, posexplode

from ledgerlake.functions.text import split_lines
from ledgerlake.operators.ranking import deduplicate

FILE_KEY = ("landing_date", "file_name")
LINE_ORIGIN_COLUMNS = (*FILE_KEY, "uploaded_at", "upload_id", "line_number")


def explode_lines(uploads: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per line, with a 1-based ``line_number`` and ``text``."""
    lines = uploads.select(
        "*", posexplode(split_lines("content")).alias("line_number", "text")
    )
    return lines.withColumn("line_number", col("line_number") + 1).drop("content")


def get_first_uploads(uploads: DataFrame) -> DataFrame:
    """Return the earliest upload of each file."""
    return deduplicate(uploads, FILE_KEY, ["uploaded_at", "upload_id"])


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload of each file."""
    return deduplicate(uploads, FILE_KEY, [desc("uploaded_at"), desc("upload_id")])


def filter_latest_upload_lines(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Keep only the lines from the latest upload of each file."""
    return lines.join(get_latest_uploads(uploads), "upload_id", "left_semi")


def find_reuploaded_files(uploads: DataFrame) -> DataFrame:
    """Return the keys of files that were uploaded more than once."""
    return uploads.groupBy(*FILE_KEY).count().filter(col("count") > 1).drop("count")


def with_lineage(lines: DataFrame) -> DataFrame:
    """Add the lineage columns of feed records to uploaded lines, so both share cleaning logic."""
    return lines.withColumns(
        {
            "source_file": concat_ws(
                "/", col("landing_date").cast("string"), "file_name"
            ),
            "line_number": col("line_number").cast("long"),
            "landed_at": col("uploaded_at"),
        }
    )
