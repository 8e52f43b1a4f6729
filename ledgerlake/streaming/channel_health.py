"""Failure rates per payment channel in sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ledgerlake.functions.dates import utc_date
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.operators.timeseries import (
    collect_distinct_days,
    filter_by_days,
    pad_days,
)
from ledgerlake.payments.cleaning import FAILED, PAYMENT_KEY, PENDING, check_payments
from ledgerlake.sources.storage import cached

ALERT_MIN_OUTCOMES = 5
ALERT_FAILURE_RATE = 0.5


def extract_payment_outcomes(records: DataFrame) -> DataFrame:
    """Return the valid reports of settled or failed payments."""
    resolved_reports = check_payments(records).valid.filter(col("status") != PENDING)
    return resolved_reports.select(
        *PAYMENT_KEY, "status", "payment_channel", "transaction_timestamp"
    )


def compute_health_windows(outcomes: DataFrame) -> DataFrame:
    """Count distinct outcomes and failures per channel in 24-hour windows sliding every 6 hours."""
    window = F.window("transaction_timestamp", "24 hours", "6 hours")
    failure_rate = col("failures") / col("outcomes")
    should_alert = (col("outcomes") >= ALERT_MIN_OUTCOMES) & (
        failure_rate >= ALERT_FAILURE_RATE
    )
    return (
        outcomes.distinct()
        .groupBy(window["start"].alias("window_start"), "payment_channel")
        .agg(
            count("*").alias("outcomes"),
            count_if(col("status") == FAILED).alias("failures"),
        )
        .withColumns({"failure_rate": failure_rate, "alert": should_alert})
    )


def track_channel_health(lake: Lakehouse, records: DataFrame) -> DataFrame:
    """Recompute the windows affected by a payment stream and return the channel health table."""
    outcomes_table = lake.table(tables.CHANNEL_OUTCOMES)
    health_table = lake.open_for_update(tables.CHANNEL_HEALTH)

    def process_batch(batch: DataFrame) -> None:
        with cached(extract_payment_outcomes(batch)) as outcomes:
            outcomes_table.append(outcomes)
            affected_days = collect_distinct_days(
                outcomes, utc_date("transaction_timestamp")
            )
        # Any window containing an outcome starts on the same day or the day before.
        start_days = pad_days(affected_days, before=1)
        windows = compute_health_windows(
            outcomes_table.read_days(pad_days(start_days, after=1))
        )
        health_table.replace_days(
            start_days, filter_by_days(windows, utc_date("window_start"), start_days)
        )

    return lake.follow(records, health_table, process_batch)
