"""Running totals that scale to large or skewed groups."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    spark_partition_id,
    struct,
    when,
)

from ledgerlake.operators.ranking import SortOrder
from ledgerlake.sources.storage import materialize

_SLICE_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    totals: Mapping[str, Column],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add an inclusive running total per group for each non-null expression in ``totals``.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned by
    key and sort order into evenly sized slices, so a large group spans many slices regardless of
    its value distribution. Each slice is summed independently and then offset by the group's total
    in the preceding slices.
    """
    # Range boundaries are sampled, so materialize the slices: both uses must see the same ones.
    sliced_df = materialize_fn(
        df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    slice_window = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    needs_offset = struct(*keys).eqNullSafe(col("_group"))
    running_totals = {
        name: F.sum(value).over(slice_window)
        + when(needs_offset, col("_offset")[name]).otherwise(0)
        for name, value in totals.items()
    }
    # Only a slice's first group can start in an earlier slice, so the broadcast holds at most one
    # row per shuffle partition.
    offsets_df = broadcast(_compute_slice_offsets(sliced_df, keys, totals))
    return (
        sliced_df.join(offsets_df, _SLICE_COLUMN, "left")
        .withColumns(running_totals)
        .select(*df.columns, *totals)
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Return the group key and its preceding totals for each slice that continues a group."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            _SLICE_COLUMN,
            struct(*keys).alias("_group"),
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in totals)
            ).alias("_offset"),
            count(_SLICE_COLUMN).over(preceding_window).alias("_earlier_slices"),
        )
        .filter(col("_earlier_slices") > 0)
        .drop("_earlier_slices")
    )
