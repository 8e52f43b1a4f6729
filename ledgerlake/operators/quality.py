"""Declarative data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerlake.operators.bloom import key_hash

_ROW_TESTS = {
    "not_null": lambda value, _: value.isNull(),
    "accepted_values": lambda value, accepted: value.isNotNull()
    & ~value.isin(list(accepted)),
    "positive": lambda value, _: value <= 0,
    "range": lambda value, bounds: ~value.between(*bounds),
}
_KEY_TESTS = ("unique", "references")


class KeyViolation(ValueError):
    """Raised when a primary key is null or duplicated."""


@dataclass(frozen=True)
class Rule:
    """A data quality test on a single column. Nulls violate only ``not_null``.

    ``argument`` holds the allowed values for ``accepted_values``, the inclusive bounds for
    ``range``, and the referenced table and column for ``references``. Other tests take none.
    """

    name: str
    table: str
    column: str
    test: str
    argument: Sequence = ()

    def __post_init__(self) -> None:
        if self.test not in (*_ROW_TESTS, *_KEY_TESTS):
            raise ValueError(f"rule {self.name} has the unknown test {self.test!r}")
        if self.test in ("range", "references") and len(self.argument) != 2:
            raise ValueError(
                f"rule {self.name} needs two values for its {self.test} test"
            )

    @property
    def compares_rows(self) -> bool:
        """Whether checking a row against this rule requires other rows."""
        return self.test in _KEY_TESTS


def build_quality_report(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with ``checked_rows``, ``violations`` and ``passed``.

    All row-level rules for a table are evaluated in a single scan.
    """
    if not rules:
        raise ValueError("a quality report needs at least one rule")
    row_rules: dict[str, list[Rule]] = {}
    for rule in rules:
        if not rule.compares_rows:
            row_rules.setdefault(rule.table, []).append(rule)
    results = [
        evaluate_row_rules(tables[name], group, lit(1))
        for name, group in row_rules.items()
    ]
    results += [
        _evaluate_key_rule(tables, rule) for rule in rules if rule.compares_rows
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("violations") == 0
    )


def _has_null_key(keys: Sequence[str]) -> Column:
    return greatest(lit(False), *(col(name).isNull() for name in keys))


def may_violate_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key is null or any key hash is duplicated. Only hashes are shuffled."""
    counts_df = df.groupBy(
        when(~_has_null_key(keys), key_hash(keys)).alias("hash")
    ).count()
    return not counts_df.filter(isnull("hash") | (col("count") > 1)).isEmpty()


def require_primary_key(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise :class:`KeyViolation` unless the key is unique and its columns are non-null."""
    if not may_violate_key(df, keys):
        return
    counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    invalid_key = (
        counts_df.filter((col("_rows") > 1) | _has_null_key(keys)).drop("_rows").first()
    )
    if invalid_key is not None:
        raise KeyViolation(
            f"{table_name} has a missing or repeated key: {invalid_key.asDict()}"
        )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's ``row_count`` and the column's ``null_count``."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
        )
        for name in df.columns
    ]
    return _aggregate_to_rows(df, column_stats)


def evaluate_row_rules(
    df: DataFrame, rules: Sequence[Rule], weight: Column
) -> DataFrame:
    """Return weighted counts of checked rows and row-level violations for each rule."""
    outcomes = []
    for rule in rules:
        is_violation = lit(False)
        if not rule.compares_rows:
            is_violation = _ROW_TESTS[rule.test](col(rule.column), rule.argument)
        sums = (
            zeroifnull(F.sum(expr)) for expr in (weight, when(is_violation, weight))
        )
        outcomes.append(_outcome_struct(rule, *sums))
    return _aggregate_to_rows(df, outcomes)


def _evaluate_key_rule(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    # Pre-aggregate by value so that a hot key cannot skew the join below.
    counts_df = tables[rule.table].groupBy(col(rule.column).alias("value")).count()
    is_violation = col("count") > 1
    if rule.test == "references":
        ref_table, ref_column = rule.argument
        ref_keys_df = (
            tables[ref_table].select(col(ref_column).alias("known")).distinct()
        )
        counts_df = counts_df.join(ref_keys_df, col("value") == col("known"), "left")
        is_violation = col("known").isNull()
    violations = when(is_violation & col("value").isNotNull(), col("count"))
    outcome = _outcome_struct(
        rule, zeroifnull(F.sum("count")), zeroifnull(F.sum(violations))
    )
    return _aggregate_to_rows(counts_df, [outcome])


def _outcome_struct(rule: Rule, checked_rows: Column, violations: Column) -> Column:
    return struct(
        lit(rule.name).alias("rule_name"),
        checked_rows.alias("checked_rows"),
        violations.alias("violations"),
    )


def _aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    return df.agg(array(*agg_structs).alias("entries")).select(inline("entries"))
