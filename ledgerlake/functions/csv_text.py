"""Strict CSV parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from ledgerlake.functions.text import empty_to_null

# A field is either double-quoted with inner quotes doubled, or contains no commas or quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_SINGLE_LINE_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'


def split_csv_line(line: Column, width: int) -> Column:
    """Split a line into fields, keeping quotes; null unless it has exactly ``width`` valid ones."""
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{width - 1}}}\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field; null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return empty_to_null(when(field.startswith('"'), unescaped).otherwise(field))


def count_separators(text: Column) -> Column:
    """Count the commas that delimit fields; null if any field is malformed."""
    is_well_formed = text.rlike(
        rf"\A{_SINGLE_LINE_FIELD_PATTERN}(?:,{_SINGLE_LINE_FIELD_PATTERN})*+\z"
    )
    outside_quotes = regexp_replace(text, '"[^"]*+"', "")
    return when(is_well_formed, regexp_count(outside_quotes, lit(",")))
