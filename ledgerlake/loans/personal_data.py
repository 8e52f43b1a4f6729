"""Redact the PII of specified loans from records, uploaded lines and uploaded files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructField, StructType

from ledgerlake.functions.json_text import is_json_object, parse_json
from ledgerlake.operators.conform import leaf_paths
from ledgerlake.operators.joins import lookup_join
from ledgerlake.schemas import LOAN
from ledgerlake.sources.storage import WorkFolder
from ledgerlake.sources.uploads import explode_lines

PERSONAL_FIELDS = (
    "first_name",
    "last_name",
    "psn",
    "dob",
    "email",
    "phone",
    "ip_address",
    "lat",
    "lon",
)
# Placeholder for a redacted corrupt line. It is not valid JSON, so the line stays quarantined.
ERASED_LINE = "erased"

_LOAN_ID_PATTERN = r'"loan_id"\s*+:\s*+"([^"]*+)"'
_UPLOAD_LINE_KEY = ["upload_id", "line_number"]


def count_pii_values(df: DataFrame) -> Column:
    """Count the non-null PII fields in each row, including nested fields."""
    return sum(
        col(".".join(path)).isNotNull().cast("int") for path in _find_pii_paths(df)
    )


def redact_records(
    records: DataFrame, loan_ids: DataFrame, id_field: str = "loan_id"
) -> DataFrame:
    """Set the PII fields of the given loans to null, leaving all other values unchanged."""
    target_ids = loan_ids.select(
        col("loan_id").alias("_id"), lit(True).alias("_listed")
    )
    flagged = lookup_join(
        records.withColumn("_id", trim(id_field)), target_ids, ["_id"], "left"
    )

    def redact_field(value: Column, field: StructField) -> Column:
        if isinstance(field.dataType, StructType):
            children = (
                redact_field(value[child.name], child) for child in field.dataType
            )
            value = when(value.isNotNull(), struct(*children))
        elif field.name.lower() in PERSONAL_FIELDS:
            value = when(col("_listed").isNull(), value)
        return value.alias(field.name)

    # Re-alias only PII columns: each alias doubles the optimizer's constraints on the join salt.
    pii_columns = {path[0] for path in _find_pii_paths(records)}
    redacted_columns = {
        name: redact_field(col(name), records.schema[name]) for name in pii_columns
    }
    return flagged.withColumns(redacted_columns).select(records.columns)


def redact_lines(lines: DataFrame, loan_ids: DataFrame) -> DataFrame:
    """Redact the ``text`` of each uploaded line that references one of the given loans.

    JSON records are re-serialized with only their known non-PII fields, since unknown fields may
    contain PII. Corrupt lines are replaced entirely. A line with no extractable loan id cannot be
    attributed to a borrower and is left unchanged.
    """
    text_lines = lines.filter(col("text").isNotNull())
    joined = text_lines.join(
        _build_redacted_lines(text_lines, loan_ids), _UPLOAD_LINE_KEY, "left"
    )
    redacted = joined.withColumn("text", coalesce("_erased", "text")).select(
        lines.columns
    )
    return redacted.union(lines.filter(col("text").isNull()))


def redact_uploads(
    uploads: DataFrame, loan_ids: DataFrame, scratch: WorkFolder
) -> DataFrame:
    """Apply the redaction rules of :func:`redact_lines` to the ``content`` of each uploaded file.

    Line numbers are preserved. Only files that reference one of the given loans are modified, and
    their line endings are normalized to LF.
    """
    lines = explode_lines(uploads.select("upload_id", "content"))
    redacted_lines = scratch.keep(_build_redacted_lines(lines, loan_ids))
    line = struct("line_number", coalesce("_erased", "text").alias("text"))
    # Group size is bounded: each group holds the lines of one file, which already fit in one row.
    redacted_files = (
        lines.join(redacted_lines, "upload_id", "left_semi")
        .join(redacted_lines, _UPLOAD_LINE_KEY, "left")
        .groupBy("upload_id")
        .agg(array_join(sort_array(collect_set(line))["text"], "\n").alias("_content"))
    )
    joined = uploads.join(redacted_files, "upload_id", "left")
    return joined.withColumn("content", coalesce("_content", "content")).select(
        uploads.columns
    )


def _build_redacted_lines(lines: DataFrame, loan_ids: DataFrame) -> DataFrame:
    """Return the key and ``_erased`` text of each line that references one of the given loans."""
    text = col("text")
    is_record = col("is_record")
    referenced_ids = when(
        is_record, array(parse_json(text, "loan_id string")["loan_id"])
    ).otherwise(regexp_extract_all(text, lit(_LOAN_ID_PATTERN)))
    # A corrupt line may reference many loans, so drop its text before explode duplicates it.
    loan_refs = (
        lines.withColumn("is_record", is_json_object(text))
        .select(
            *_UPLOAD_LINE_KEY,
            when(is_record, text).alias("text"),
            referenced_ids.alias("named"),
        )
        .select(
            *_UPLOAD_LINE_KEY,
            "text",
            explode(transform("named", lambda loan_id: trim(loan_id))),
        )
        .toDF(*_UPLOAD_LINE_KEY, "text", "loan_id")
    )
    matched = lookup_join(
        loan_refs,
        loan_ids.select("loan_id"),
        ["loan_id"],
        "left_semi",
        _UPLOAD_LINE_KEY,
    )
    redacted_text = coalesce(
        to_json(parse_json(text, _drop_pii_fields(LOAN))), lit(ERASED_LINE)
    )
    return matched.select(*_UPLOAD_LINE_KEY, redacted_text.alias("_erased")).distinct()


def _drop_pii_fields(schema: StructType) -> StructType:
    """Return the schema without PII fields, dropping any structs that become empty."""
    pruned_schema = StructType()
    for field in schema:
        data_type = field.dataType
        if isinstance(data_type, StructType):
            data_type = _drop_pii_fields(data_type)
        if field.name not in PERSONAL_FIELDS and data_type != StructType():
            pruned_schema.add(field.name, data_type)
    return pruned_schema


def _find_pii_paths(df: DataFrame) -> list[tuple[str, ...]]:
    return [
        path for path in leaf_paths(df.schema) if path[-1].lower() in PERSONAL_FIELDS
    ]
