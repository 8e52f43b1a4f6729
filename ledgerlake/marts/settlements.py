"""Payment settlement aggregates per day, channel and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from ledgerlake.functions.money import money_sum
from ledgerlake.payments.cleaning import STATUSES
from ledgerlake.rates.conversion import attach_rate, to_usd


def settlement_totals(payments: DataFrame) -> DataFrame:
    """Count and sum the payments in each status, per day, channel and currency."""
    status_filters = {status.lower(): col("status") == status for status in STATUSES}
    counts = [
        count_if(condition).alias(f"{name}_count")
        for name, condition in status_filters.items()
    ]
    amounts = [
        money_sum(when(condition, col("amount"))).alias(f"{name}_amount")
        for name, condition in status_filters.items()
    ]
    return payments.groupBy("payment_date", "payment_channel", "currency").agg(
        *counts, *amounts
    )


def settlements(payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return settlement totals with the settled USD amount and the share of payments settled."""
    totals = settlement_totals(payments)
    attempt_count = sum(col(f"{status.lower()}_count") for status in STATUSES)
    return attach_rate(totals, calendar, col("payment_date")).select(
        *totals.columns,
        to_usd("settled_amount").alias("settled_usd"),
        (col("settled_count") / attempt_count).alias("settled_share"),
    )
