"""SCD Type 2 history and change detection between two table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct, when


def build_scd2_history(
    observations: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    last_observed: str | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and run of consecutive equal values.

    Expects one observation per key and day. Values are compared null-safely. ``valid_to`` is
    exclusive and null on the current row. If ``last_observed`` is given, a column of that name
    holds the key's last observation date on the current row.
    """
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy(date_col)
    is_unchanged = (
        lag(struct(value_col)).over(ordered_window).eqNullSafe(struct(value_col))
    )
    versions_df = (
        observations.withColumns(
            {"_unchanged": is_unchanged, "_last": F.max(date_col).over(key_window)}
        )
        .filter(~col("_unchanged"))
        .select(
            *keys,
            row_number().over(ordered_window).alias("version"),
            value_col,
            col(date_col).alias("valid_from"),
            lead(date_col).over(ordered_window).alias("valid_to"),
            "_last",
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
    if last_observed:
        versions_df = versions_df.withColumn(
            last_observed, when(col("is_current"), col("_last"))
        )
    return versions_df.drop("_last")


def label_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    label: str = "change_type",
    same: str = "unchanged",
) -> DataFrame:
    """Label each row of ``after_df`` as inserted, updated or, if unchanged, with ``same``.

    Rows are compared null-safely on the non-key columns of ``before_df``. The ``previous`` struct
    holds the old values of those columns.
    """
    compare_cols = [name for name in before_df.columns if name not in keys]
    previous_df = before_df.select(*keys, struct(*compare_cols).alias("previous"))
    change_type = (
        when(col("previous").isNull(), "inserted")
        .when(col("previous").eqNullSafe(struct(*compare_cols)), same)
        .otherwise("updated")
    )
    joined_df = after_df.join(previous_df, list(keys), "left")
    return joined_df.select(*after_df.columns, "previous", change_type.alias(label))


def find_deleted_rows(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    label: str = "change_type",
) -> DataFrame:
    """Return the rows of ``before_df`` with no matching key in ``after_df``, labelled deleted."""
    return before_df.join(after_df, list(keys), "left_anti").withColumn(
        label, lit("deleted")
    )
