"""Strict parsing of JSON that may be malformed or not match the expected schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

# Spark accepts single quotes, NaN and Infinity by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")'
)


def parse_json(text: Column | str, schema: DataType | str) -> Column:
    """Parse standard JSON with a schema; a type mismatch nulls only the affected field."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_numeric_map(text: Column | str, field_name: str) -> Column:
    """Parse the top-level object ``field_name`` as a map; values other than JSON numbers are null.

    A single type mismatch makes Spark discard the whole map, so those records are reparsed with
    string values. Well-formed records, the vast majority, are parsed only once.
    """
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_mistyped"}
    typed_result = from_json(
        text, f"{field_name} map<string, double>, _mistyped string", options
    )
    string_map = parse_json(
        with_strings_emptied(text), f"{field_name} map<string, string>"
    )[field_name]
    fallback_map = transform_values(
        string_map, lambda _, value: value.try_cast("double")
    )

    def select_map(parsed: Column) -> Column:
        return when(parsed["_mistyped"].isNull(), parsed[field_name]).otherwise(
            fallback_map
        )

    # Bind the parsed struct to a lambda variable so that reading both fields parses only once.
    return transform(array(typed_result), select_map)[0]


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one standard JSON object. Never null.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore
    wrapped in an array, followed by a marker containing the text's own hash: the marker is parsed
    as the second element only if the text was one complete value.
    """
    marker = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"marker":"'), marker, lit('"}]'))
    second_element = get(parse_json(wrapped, "array<struct<marker: string>>"), 1)
    return coalesce(
        text.rlike(r"\A\s*+\{") & (second_element["marker"] == marker), lit(False)
    )


def to_single_line(text: Column | str) -> Column:
    """Replace line breaks with spaces; safe because valid JSON only allows them as whitespace."""
    return replace(replace(text, lit("\n"), lit(" ")), lit("\r"), lit(" "))


def with_strings_emptied(text: Column | str) -> Column:
    """Replace every string value in valid JSON with ``""``, leaving keys unchanged.

    When parsed as a ``map<string, string>``, the result distinguishes the number 5 from the string
    "5", both of which Spark would otherwise return as ``5``.
    """
    return regexp_replace(text, _KEY_OR_STRING_PATTERN, "$1$2$3")


def infer_value_type(value: Column) -> Column:
    """Infer the Spark type name of a value read as a string from :func:`with_strings_emptied`."""
    return (
        when(value.isNull(), "void")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(
            value.rlike(r"\A-?\d+\z") & value.try_cast("bigint").isNotNull(), "bigint"
        )
        .otherwise("double")
    )
