"""Track whether pending payments resolve within a timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, timestamp_micros, unix_micros, when

from ledgerlake.functions.dates import END_OF_TIME
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.lakehouse.updates import IS_CHANGED
from ledgerlake.payments.cleaning import PAYMENT_KEY, PENDING, check_payments
from ledgerlake.sources.storage import scratch_space

DEFAULT_PENDING_TIMEOUT = timedelta(hours=72)
WAITING = "waiting"


def extract_status_events(records: DataFrame) -> DataFrame:
    """Convert each valid report to a pending or resolved event, timestamped by its landing time."""
    landed_at = col("landed_at")
    is_pending = col("status") == PENDING
    return check_payments(records).valid.select(
        *PAYMENT_KEY,
        when(is_pending, landed_at).alias("pending_at"),
        when(~is_pending, landed_at).alias("resolved_at"),
        landed_at.alias("last_landed_at"),
    )


def progress(seen: DataFrame) -> DataFrame:
    """Aggregate status events to one row per payment. Order and duplicates have no effect."""
    return seen.groupBy(*PAYMENT_KEY).agg(
        F.min("pending_at").alias("pending_at"),
        F.min("resolved_at").alias("resolved_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def classify_pending_payments(
    payments: DataFrame, now: Column, patience: timedelta
) -> DataFrame:
    """Classify payments that were ever pending as on_time, late, stuck or waiting.

    ``patience`` is the timeout, measured from ``pending_at``. ``decided_at`` is when the outcome
    took effect, and is null while a payment is waiting.
    """
    deadline = timestamp_micros(
        unix_micros("pending_at") + patience // timedelta(microseconds=1)
    )
    outcome = (
        when(col("resolved_at") <= deadline, "on_time")
        .when(col("resolved_at") > deadline, "late")
        .when(now > deadline, "stuck")
        .otherwise(WAITING)
    )
    decided_at = coalesce("resolved_at", when(now > deadline, deadline)).alias(
        "decided_at"
    )
    return payments.filter(col("pending_at").isNotNull()).select(
        *PAYMENT_KEY, "pending_at", "resolved_at", outcome.alias("outcome"), decided_at
    )


def track_pending(
    lake: Lakehouse, records: DataFrame, patience: timedelta = DEFAULT_PENDING_TIMEOUT
) -> DataFrame:
    """Upsert pending payment outcomes from a payment stream and return the table.

    Timeouts use the latest landing time rather than the wall clock, so a backfill gives the same
    result. State is retained for all payments because a stale PENDING report can arrive long after
    the outcome. Each batch reads the date partitions of its own payments and the partition that
    holds waiting payments.
    """
    progress_table = lake.open_for_update(tables.PAYMENT_PROGRESS)
    pending_table = lake.open_for_update(tables.PENDING_PAYMENTS)

    def process_batch(batch: DataFrame) -> None:
        with progress_table.merging(
            extract_status_events(batch), progress
        ) as merged, scratch_space(lake.spark) as scratch:
            landing_times = merged.select("last_landed_at")
            if days := [
                day for day in progress_table.partitions() if day < END_OF_TIME
            ]:
                landing_times = landing_times.union(
                    progress_table.read_days(days[-1:]).select("last_landed_at")
                )
            now = landing_times.agg(F.max("last_landed_at")).scalar()
            updates = classify_pending_payments(
                merged.filter(IS_CHANGED), now, patience
            )
            if pending_table.exists():
                waiting = pending_table.read_days([END_OF_TIME])
                expired = classify_pending_payments(waiting, now, patience).filter(
                    col("outcome") != WAITING
                )
                updates = updates.union(
                    expired.join(updates, list(PAYMENT_KEY), "left_anti")
                )
            pending_table.upsert(scratch.keep(updates))

    return lake.follow(records, pending_table, process_batch).drop("decided_at")
