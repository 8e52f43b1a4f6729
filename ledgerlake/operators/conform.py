"""Transforms that flatten, rename and type raw data. All of them support streaming DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce
from math import inf
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType

from ledgerlake.functions.text import snake_case_name

_EVALUATED_COLUMN = "_evaluated"
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


class ValidationResult(NamedTuple):
    """Valid and rejected rows. Every input row ends up in exactly one of the two."""

    valid: DataFrame
    rejected: DataFrame


def with_audit_time(df: DataFrame, name: str, now: datetime | None = None) -> DataFrame:
    """Add a load timestamp column, which is constant within a batch."""
    return df.withColumn(name, current_timestamp() if now is None else lit(now))


def with_source_file(df: DataFrame, name: str = "source_path") -> DataFrame:
    """Add each row's source file path. Requires a file-based source."""
    return df.withColumn(name, col("_metadata.file_path"))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once.

    Use this for expensive expressions that are filtered on later. The optimizer would otherwise
    inline the expression into every filter that references its column.
    """
    results = {name: col(_EVALUATED_COLUMN)[name] for name in columns}
    return _evaluate_once(df, columns).withColumns(results).drop(_EVALUATED_COLUMN)


def project_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns or nested fields in ``column_mapping`` (old to new name)."""
    return df.select(*(col(old).alias(new) for old, new in column_mapping.items()))


def struct_to_map(df: DataFrame, column: str) -> DataFrame:
    """Convert a wide struct column to a map of field name to double.

    Only finite numbers are kept, including strings in JSON number format.
    """

    def to_double(field: StructField) -> Column:
        value = col(column)[field.name]
        if not isinstance(field.dataType, NumericType):
            value = regexp_extract(value.cast("string"), _JSON_NUMBER_PATTERN, 0)
        return value.try_cast("double")

    fields = df.schema[column].dataType
    entries = map_from_arrays(lit(fields.names), array(*map(to_double, fields)))
    finite = map_filter(
        entries.cast("map<string, double>"), lambda _, value: F.abs(value) < inf
    )
    return df.withColumn(column, finite)


def explode_map(df: DataFrame, column: str, key_col: str, value_col: str) -> DataFrame:
    """Explode a map column into one row per entry, dropping rows with a null or empty map."""
    return df.select("*", explode(column).alias(key_col, value_col)).drop(column)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten structs to one column per leaf field, named by its full path if names collide."""
    paths = list(leaf_paths(df.schema))
    name_counts = Counter(path[-1].lower() for path in paths)
    names = [
        path[-1] if name_counts[path[-1].lower()] == 1 else "_".join(path)
        for path in paths
    ]
    _require_unique_names(names)
    return df.select(
        *(_path_to_column(path).alias(name) for path, name in zip(paths, names))
    )


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case. Raises ``ValueError`` if the new names collide."""
    names = [snake_case_name(name) for name in df.columns]
    _require_unique_names(names)
    return df.toDF(*names)


def conform(
    df: DataFrame, parsers: Mapping[str, Column], nullable_fields: Sequence[str] = ()
) -> ValidationResult:
    """Parse columns and split the rows into valid and rejected.

    A parser is an expression that returns null for invalid input. Null input is allowed for
    ``nullable_fields``. Valid rows hold the parsed values in columns named by the ``parsers`` keys.
    Rejected rows keep their raw values and gain ``reason`` (the first field that failed) and
    ``failed_fields`` (the number of fields that failed).
    """
    parsed_df = _evaluate_once(df, parsers)
    values = {name: col(_EVALUATED_COLUMN)[name] for name in parsers}
    failures = {
        name: (
            value.isNull() & _path_to_column([name]).isNotNull()
            if name in nullable_fields
            else value.isNull()
        )
        for name, value in values.items()
    }
    any_failed = reduce(or_, failures.values())
    error_columns = {
        "reason": coalesce(*(when(failed, name) for name, failed in failures.items())),
        "failed_fields": sum(failed.cast("int") for failed in failures.values()),
    }
    return ValidationResult(
        valid=parsed_df.filter(~any_failed).withColumns(values).drop(_EVALUATED_COLUMN),
        rejected=parsed_df.filter(any_failed)
        .withColumns(error_columns)
        .drop(_EVALUATED_COLUMN),
    )


def conform_schema(df: DataFrame, schema: StructType) -> ValidationResult:
    """Cast to ``schema``, rejecting rows with failed casts or nulls in non-nullable fields."""
    parsers = {
        field.name: _path_to_column([field.name]).try_cast(field.dataType)
        for field in schema
    }
    valid_df, rejected_df = conform(
        df, parsers, [field.name for field in schema if field.nullable]
    )
    return ValidationResult(
        valid_df.select(*(_path_to_column([name]) for name in parsers)), rejected_df
    )


def _evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    # Explode a single-element array, because a generator blocks predicate pushdown.
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.withColumn(_EVALUATED_COLUMN, explode(array(values)))


def leaf_paths(
    schema: StructType, parent: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    """Yield the path of each non-struct field as a tuple of field names."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaf_paths(field.dataType, (*parent, field.name))
        else:
            yield (*parent, field.name)


def _path_to_column(path: Sequence[str]) -> Column:
    return col(".".join("`" + name.replace("`", "``") + "`" for name in path))


def _require_unique_names(names: Sequence[str]) -> None:
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise ValueError(
            f"several columns would be named {', '.join(map(repr, duplicates))}"
        )
