"""Sessionization and event gap detection. Hot keys are split across tasks by time bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from ledgerlake.functions.dates import time_bucket
from ledgerlake.operators.joins import lookup_join

_MICROS_PER_SECOND = 1_000_000
# Period length as a multiple N of the maximum gap. About 1 in N rows is copied to the next period.
_GAPS_PER_PERIOD = 6


def with_close_predecessor(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    max_gap_seconds: int,
) -> DataFrame:
    """Return the events that occur within ``max_gap_seconds`` of their key's previous event.

    Events are ordered by time and then id; the ``previous`` struct holds both for the prior event.
    Each key is sorted one period at a time, with an overlap from the end of the preceding period.
    """
    period_seconds = _GAPS_PER_PERIOD * max(max_gap_seconds, 1)
    event_period = time_bucket(time_col, period_seconds)
    last_period = floor((unix_seconds(time_col) + max_gap_seconds) / period_seconds)
    period_window = Window.partitionBy(*keys, "_period").orderBy(time_col, id_col)
    gap_micros = unix_micros(time_col) - unix_micros(col("previous")[time_col])
    return (
        events.withColumn("_period", explode(sequence(event_period, last_period)))
        .withColumn("previous", lag(struct(id_col, time_col)).over(period_window))
        .filter(
            (col("_period") == event_period)
            & (gap_micros <= max_gap_seconds * _MICROS_PER_SECOND)
        )
        .drop("_period")
    )


def with_session_start(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap_seconds: int
) -> DataFrame:
    """Add ``session_start``, starting a new session per key after a gap over ``max_gap_seconds``.

    A key's events within one time bucket of that length always share a session, so sessions are
    computed on one aggregated row per key and bucket and then joined back to the events.
    """
    bucketed_df = events.withColumn("_slot", time_bucket(time_col, max_gap_seconds))
    window = Window.partitionBy(*keys).orderBy("_slot")
    gap_micros = unix_micros("_first") - unix_micros(lag("_last").over(window))
    is_new_session = coalesce(
        gap_micros > max_gap_seconds * _MICROS_PER_SECOND, lit(True)
    )
    session_starts_df = (
        bucketed_df.groupBy(*keys, "_slot")
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .withColumn("_opening", when(is_new_session, col("_first")))
        .select(*keys, "_slot", F.max("_opening").over(window).alias("session_start"))
    )
    return lookup_join(bucketed_df, session_starts_df, [*keys, "_slot"]).drop("_slot")
