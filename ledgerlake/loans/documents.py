"""Parse JSON Lines loan uploads, and restore the nested schema of cleaned loans for export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, trim, when
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlake.functions.json_text import (
    is_json_object,
    parse_json,
    with_strings_emptied,
)
from ledgerlake.schemas import LINEAGE, LOAN
from ledgerlake.sources.uploads import (
    LINE_ORIGIN_COLUMNS,
    filter_latest_upload_lines,
    explode_lines,
    with_lineage,
)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads into one row per non-blank line, with a nested ``loan`` struct.

    A line that is not exactly one JSON object is flagged ``corrupt`` and keeps its raw ``text``
    instead.
    """
    is_corrupt = col("corrupt")
    return (
        explode_lines(uploads)
        .filter(trim("text") != "")
        .withColumn("corrupt", ~is_json_object(col("text")))
        .select(
            *LINE_ORIGIN_COLUMNS,
            is_corrupt,
            when(~is_corrupt, parse_json("text", LOAN)).alias("loan"),
            when(is_corrupt, col("text")).alias("text"),
        )
    )


def get_current_records(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the non-corrupt lines from the latest version of each file as raw loan records."""
    valid_lines = filter_latest_upload_lines(lines, uploads).filter(~col("corrupt"))
    return with_lineage(valid_lines).select("loan.*", *LINEAGE.fieldNames())


def nest_loans(loans: DataFrame) -> DataFrame:
    """Convert cleaned loans to the nested origination schema; NaN and infinity become null."""
    return loans.select(*map(_build_nested_column, LOAN.fields))


def describe_lines(lines: DataFrame) -> DataFrame:
    """Return each exported text line with its loan id and its count of JSON nulls."""
    return lines.select(
        parse_json("value", "loan_id string")["loan_id"].alias("loan_id"),
        regexp_count(with_strings_emptied("value"), lit(r":\s*null")).alias(
            "null_values"
        ),
        col("value").alias("json_line"),
    )


def _build_nested_column(field: StructField) -> Column:
    if isinstance(field.dataType, DoubleType):
        # JSON has no NaN or infinity, and Spark would write them as strings.
        return when(F.abs(field.name) < float("inf"), col(field.name)).alias(field.name)
    if not isinstance(field.dataType, StructType):
        return col(field.name)
    children = [_build_nested_column(child) for child in field.dataType.fields]
    struct_col = struct(*children)
    if field.name == "gps_coordinates":
        struct_col = when(coalesce(*children).isNotNull(), struct_col)
    return struct_col.alias(field.name)
