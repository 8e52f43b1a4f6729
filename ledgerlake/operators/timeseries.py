"""Daily time series operators. Windows run over one row per key and day, so they stay small."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
)
from pyspark.sql.types import DateType

from ledgerlake.functions.dates import END_OF_TIME, date_range, utc_date, utc_midnight
from ledgerlake.operators.ranking import SortOrder, deduplicate


def first_per_day(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: SortOrder,
    date_col: str,
) -> DataFrame:
    """Return the earliest row per key and UTC date, adding that date as ``date_col``."""
    return deduplicate(
        df.withColumn(date_col, utc_date(time_col)),
        [date_col, *keys],
        [time_col, *tie_break],
    )


def with_previous_and_change(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add ``previous``, the value in the key's preceding row, and ``change``, the difference."""
    previous = lag(value_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return daily_df.withColumn("previous", previous).withColumn(
        "change", col(value_col) - col("previous")
    )


def forward_fill(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    max_age_days: int,
    as_of_col: str,
) -> DataFrame:
    """Forward-fill each row daily until the key's next row, for at most ``max_age_days``.

    This turns an as-of join (latest row on or before a date) into an equi-join on ``as_of_col``.
    """
    next_day = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    last_day = least(date_sub(next_day, 1), date_add(date_col, max_age_days))
    return (
        daily_df.withColumn("_last_day", last_day)
        .withColumn(as_of_col, explode(date_range(col(date_col), col("_last_day"))))
        .drop("_last_day")
    )


def split_at_date(
    df: DataFrame, column: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before the UTC date ``cutoff`` and all other rows, including nulls."""
    boundary = lit(cutoff)
    if not isinstance(df.schema[column].dataType, DateType):
        boundary = utc_midnight(boundary)
    value = col(column)
    return df.filter(value < boundary), df.filter((value >= boundary) | value.isNull())


def filter_by_days(
    df: DataFrame, day: Column, days: Iterable[date], keep: bool = True
) -> DataFrame:
    """Return the rows whose ``day`` is in ``days``, or all other rows if ``keep`` is false."""
    # Build a SQL string so hundreds of dates reach the JVM in one Py4J call instead of one each.
    date_literals = ", ".join(f"DATE '{value.isoformat()}'" for value in days)
    is_match = expr(f"_on_day IN ({date_literals})" if date_literals else "false")
    predicate = is_match if keep else ~is_match.eqNullSafe(True)
    return df.withColumn("_on_day", day).filter(predicate).drop("_on_day")


def explode_date_span(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Build a date spine with one row per key and date, from the key's first date to its last."""
    dates = date_range(F.min(date_col), F.max(date_col))
    return (
        df.groupBy(*keys)
        .agg(dates.alias(date_col))
        .withColumn(date_col, explode(date_col))
    )


def get_earliest_day(df: DataFrame, time_col: Column | str) -> date:
    """Return the UTC date of the earliest timestamp, or ``END_OF_TIME`` if there is none."""
    return df.agg(utc_date(F.min(time_col))).first()[0] or END_OF_TIME


def collect_distinct_days(
    df: DataFrame, start: Column, end: Column | None = None
) -> list[date]:
    """Collect the sorted distinct ``start`` dates or, given ``end``, all dates in those ranges.

    The result has at most one entry per calendar day, regardless of the row count.
    """
    days_df = df.select(start.alias("day"))
    if end is not None:
        ranges_df = df.groupBy(start.alias("day")).agg(F.max(end).alias("last"))
        days_df = ranges_df.select(
            explode(date_range(col("day"), col("last"))).alias("day")
        )
    return sorted(row.day for row in days_df.dropna().distinct().collect())


def pad_days(days: Iterable[date], before: int = 0, after: int = 0) -> list[date]:
    """Return the dates plus the ``before`` preceding and ``after`` following days of each."""
    offsets = [timedelta(days=offset) for offset in range(-before, after + 1)]
    return sorted({day + offset for day in days for offset in offsets})
