"""Parse the payment CSV files uploaded by branches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lit, posexplode, split, transform, when

from ledgerlake.functions.csv_text import split_csv_line, unquote
from ledgerlake.functions.text import empty_to_null, first_line, snake_case
from ledgerlake.operators.conform import with_columns_once
from ledgerlake.schemas import PAYMENT, PAYMENT_RECORD
from ledgerlake.sources.uploads import (
    LINE_ORIGIN_COLUMNS,
    filter_latest_upload_lines,
    explode_lines,
    with_lineage,
)

OK = "ok"


def normalize_header_names(uploads: DataFrame) -> DataFrame:
    """Convert each upload's column names to snake_case and flag any resulting collisions."""
    name_count = count("*").over(Window.partitionBy("upload_id", "snake_name"))
    return (
        uploads.select(
            "upload_id", posexplode(_header_columns()).alias("position", "raw_name")
        )
        .select(
            "upload_id",
            (col("position") + 1).alias("column_number"),
            "raw_name",
            snake_case("raw_name").alias("snake_name"),
        )
        .withColumn("clash", name_count > 1)
    )


def parse_lines(uploads: DataFrame, keep_text: bool = False) -> DataFrame:
    """Return one row per non-empty line after the header, with its parse ``outcome``.

    Valid lines (``ok``) have the payment fields as strings. Lines with an unexpected header
    (``bad_header``) or malformed fields (``bad_shape``) keep their raw ``text`` instead. Set
    ``keep_text`` to retain the raw text of every line.
    """
    field_names = PAYMENT.fieldNames()
    is_valid_header = transform(_header_columns(), snake_case) == lit(field_names)
    flagged_uploads = uploads.withColumn("good_header", is_valid_header)
    lines = explode_lines(flagged_uploads).filter(
        (col("line_number") > 1) & (col("text") != "")
    )
    split_expr = when(col("good_header"), split_csv_line(col("text"), len(field_names)))
    fields = col("fields")
    outcome = (
        when(fields.isNotNull(), OK)
        .when(col("good_header"), "bad_shape")
        .otherwise("bad_header")
    )
    return with_columns_once(lines, {"fields": split_expr}).select(
        *LINE_ORIGIN_COLUMNS,
        outcome.alias("outcome"),
        *(unquote(fields[index]).alias(name) for index, name in enumerate(field_names)),
        when(fields.isNull() | keep_text, col("text")).alias("text"),
    )


def parse_valid_records(uploads: DataFrame) -> DataFrame:
    """Parse the uploads and return only the well-formed payment records."""
    return parse_lines(uploads).filter(col("outcome") == OK).drop("outcome", "text")


def get_latest_upload_records(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the well-formed lines of each file's latest version as raw payment records."""
    records = filter_latest_upload_lines(lines, uploads).filter(col("outcome") == OK)
    return with_lineage(records).select(*PAYMENT_RECORD.fieldNames())


def _header_columns() -> Column:
    return split(empty_to_null(first_line("content")), ",")
