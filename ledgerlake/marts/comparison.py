"""Diff the gold tables of two environments before promoting the candidate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from ledgerlake.lakehouse import Lakehouse, TableSpec, tables
from ledgerlake.marts.dashboard import load_gold_tables
from ledgerlake.marts.pipeline import MARTS

ONLY_BASELINE = "only_baseline"
ONLY_CANDIDATE = "only_candidate"
CHANGED = "changed"
# Relative tolerance for doubles, since floating-point sums depend on summation order.
TOLERANCE = 1e-9


class ColumnMismatch(LookupError):
    """Raised when a column is missing from one environment's table or has a different type."""


def diff_rows(
    baseline: DataFrame, candidate: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the JSON ``row_key`` and the ``outcome`` of each unmatched or changed row.

    ``differences`` lists the changed columns with both values as strings. Comparison is null-safe
    and exact, except that doubles may differ by the relative ``TOLERANCE``.
    """
    old, new = col("old"), col("new")

    def diff_column(field: StructField) -> Column:
        before, after = old[field.name], new[field.name]
        is_equal = before.eqNullSafe(after)
        if isinstance(field.dataType, DoubleType):
            abs_diff = F.abs(before - after)
            magnitude = greatest(F.abs(before), F.abs(after))
            is_equal |= (
                (abs_diff <= TOLERANCE * magnitude) & (abs_diff < inf)
            ).eqNullSafe(True)
        values = (
            before.cast("string").alias("baseline"),
            after.cast("string").alias("candidate"),
        )
        return when(~is_equal, struct(lit(field.name).alias("column_name"), *values))

    left, right = (
        df.select(*key, struct(*baseline.drop(*key).columns).alias(name))
        for name, df in (("old", baseline), ("new", candidate))
    )
    column_diffs = [
        diff_column(field) for field in baseline.schema if field.name not in key
    ]
    outcome = when(new.isNull(), ONLY_BASELINE).when(old.isNull(), ONLY_CANDIDATE)
    joined = left.join(right, list(key), "full").select(
        to_json(struct(*key)).alias("row_key"),
        outcome.otherwise(CHANGED).alias("outcome"),
        when(outcome.isNull(), array_compact(array(*column_diffs))).alias(
            "differences"
        ),
    )
    return joined.filter(~array_size("differences").eqNullSafe(0))


def compare_environments(
    baseline: Lakehouse, candidate: Lakehouse, specs: Sequence[TableSpec] = tuple(MARTS)
) -> DataFrame:
    """Count the unmatched rows, changed rows and changed values per table and non-key column.

    The row-level diffs overwrite the candidate's audit table; gold tables are not modified. A
    missing table or schema mismatch raises before any rows are read.
    """
    table_pairs = list(
        zip(
            specs,
            load_gold_tables(baseline, *specs),
            load_gold_tables(candidate, *specs),
        )
    )
    for spec, old, new in table_pairs:
        if mismatched := sorted(
            {name for name, _ in set(old.dtypes) ^ set(new.dtypes)}
        ):
            raise ColumnMismatch(
                f"{spec.name} differs in the columns {', '.join(mismatched)}"
            )
    table_diffs = [
        diff_rows(old, new, spec.key).select(lit(spec.name).alias("table_name"), "*")
        for spec, old, new in table_pairs
    ]
    stored_diffs = candidate.store(
        tables.GOLD_DIFFERENCES, reduce(DataFrame.union, table_diffs)
    )

    column_row_counts = [
        new.agg(count("*").alias("rows")).select(
            lit(spec.name).alias("table_name"),
            explode(lit(new.drop(*spec.key).columns)).alias("column_name"),
            "rows",
        )
        for spec, _, new in table_pairs
    ]
    outcomes = [ONLY_BASELINE, ONLY_CANDIDATE, CHANGED]
    outcome_counts = (
        stored_diffs.groupBy("table_name").pivot("outcome", outcomes).count()
    )
    value_diffs = stored_diffs.select(
        "table_name", explode("differences.column_name").alias("column_name")
    )
    return (
        reduce(DataFrame.union, column_row_counts)
        .join(outcome_counts, "table_name", "left")
        .join(
            value_diffs.groupBy(value_diffs.columns).count(),
            value_diffs.columns,
            "left",
        )
        .fillna(0)
        .select(
            *value_diffs.columns,
            ONLY_BASELINE,
            ONLY_CANDIDATE,
            (col("rows") - col(ONLY_CANDIDATE)).alias("paired_rows"),
            col(CHANGED).alias("changed_rows"),
            col("count").alias("changed_values"),
        )
    )
