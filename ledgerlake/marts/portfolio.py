"""Point-in-time loan portfolio reports: aging, projected cash flows and FX revaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from ledgerlake.functions.money import money_sum, ratio
from ledgerlake.rates.conversion import attach_rate, to_usd
from ledgerlake.schemas import MONEY_TOTAL
from ledgerlake.servicing.schedule import cumulative_amount_due, explode_instalments
from ledgerlake.servicing.state import (
    DEFAULT,
    PAID_OFF,
    snapshot_loans,
    oldest_unpaid_instalment,
)

PAID_OFF_BUCKET = "paid_off"
DEFAULT_BUCKET = "default"
# Aging buckets for open loans, mapped to their maximum days past due (inclusive).
OPEN_BUCKETS = {"current": 0, "dpd_1_29": 29, "dpd_30_59": 59, "dpd_60_89": 89}


def past_due_bucket() -> Column:
    """Return a loan's aging bucket based on ``loan_status`` and ``days_past_due``."""
    bucket = when(col("loan_status") == PAID_OFF, PAID_OFF_BUCKET)
    for name, max_days in OPEN_BUCKETS.items():
        bucket = bucket.when(col("days_past_due") <= max_days, name)
    return bucket.otherwise(DEFAULT_BUCKET)


def build_aging_report(
    loans: DataFrame, payments: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Return the loan count, outstanding balance and balance share per currency and aging bucket."""
    buckets = (
        snapshot_loans(loans, payments, as_of)
        .groupBy("currency", past_due_bucket().alias("bucket"))
        .agg(count("*").alias("loans"), money_sum("outstanding").alias("outstanding"))
    )
    currency_total = F.sum("outstanding").over(Window.partitionBy("currency"))
    return attach_rate(buckets, calendar, lit(as_of)).select(
        *buckets.columns,
        ratio(col("outstanding"), currency_total).alias("outstanding_share"),
        to_usd("outstanding").alias("outstanding_usd"),
    )


def project_cash_flows(loans: DataFrame, payments: DataFrame, as_of: date) -> DataFrame:
    """Sum unpaid instalments per currency and due month, grouping past-due ones as ``overdue``."""
    instalment_number = col("instalment_number")
    unpaid = least(
        cumulative_amount_due(instalment_number) - col("paid"), col("monthly_emi")
    )
    month = col("due_date").cast("string").substr(1, 7)
    period = when(col("due_date") < lit(as_of), "overdue").otherwise(month)
    return (
        explode_instalments(
            snapshot_loans(loans, payments, as_of), first=oldest_unpaid_instalment()
        )
        .groupBy("currency", period.alias("due_period"))
        .agg(
            count("*").alias("instalments"),
            money_sum(unpaid).alias("amount"),
            money_sum(when(col("loan_status") == DEFAULT, unpaid)).alias(
                "defaulted_amount"
            ),
        )
    )


def revalue_balances(
    loans: DataFrame, payments: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Convert open balances to USD at both the origination and ``as_of`` rates, per currency.

    The amounts include only loans for which both rates are available.
    """
    balances = (
        snapshot_loans(loans, payments, as_of)
        .filter(col("outstanding") > 0)
        .groupBy("currency", "origination_date")
        .agg(count("*").alias("loans"), F.sum("outstanding").alias("balance"))
    )
    with_booked_rate = attach_rate(
        balances, calendar, col("origination_date"), name="booked_rate"
    )
    with_rates = attach_rate(
        with_booked_rate, calendar, lit(as_of), name="current_rate"
    )
    has_both_rates = col("booked_rate").isNotNull() & col("current_rate").isNotNull()
    booked_usd = to_usd("balance", "booked_rate")
    current_usd = to_usd("balance", "current_rate")
    return (
        with_rates.withColumn("balance", when(has_both_rates, col("balance")))
        .groupBy("currency")
        .agg(
            F.sum("loans").alias("open_loans"),
            F.sum(when(has_both_rates, col("loans")).otherwise(0)).alias(
                "priced_loans"
            ),
            F.sum("balance").cast(MONEY_TOTAL).alias("outstanding"),
            F.sum(booked_usd).alias("booked_usd"),
            F.sum(current_usd).alias("current_usd"),
            F.sum(current_usd - booked_usd).alias("fx_gain_usd"),
        )
    )
