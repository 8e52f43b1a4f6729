"""Collections marts: expected versus collected amounts, and the overdue loan worklist."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, zeroifnull

from ledgerlake.functions.money import money_sum, ratio
from ledgerlake.operators.ranking import top_per_group
from ledgerlake.payments.cleaning import settled
from ledgerlake.rates.conversion import attach_rate, to_usd
from ledgerlake.schemas import MONEY, MONEY_TOTAL
from ledgerlake.servicing.schedule import (
    cumulative_amount_due,
    instalments_due_before,
    explode_instalments,
)
from ledgerlake.servicing.state import snapshot_loans


def aggregate_instalments_by_day(
    loans: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Count and sum the instalments due per ``due_date`` and currency.

    Loans with the same schedule are pre-aggregated before being exploded into instalments. A loan
    with a ``weight`` of -1 is subtracted.
    """
    schedules = loans.groupBy("currency", "origination_date", "term_months").agg(
        F.sum(lit(weight)).alias("loans"),
        F.sum(col("monthly_emi") * weight).alias("amount"),
    )
    return (
        explode_instalments(schedules)
        .groupBy("due_date", "currency")
        .agg(
            F.sum("loans").alias("instalments_due"),
            money_sum("amount").alias("expected_amount"),
        )
    )


def build_daily_collections(
    loans: DataFrame, payments: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate instalments due and cash collected per day and currency through ``as_of``."""
    day = col("collection_date")
    expected = aggregate_instalments_by_day(loans).withColumnRenamed(
        "due_date", "collection_date"
    )
    collected = (
        settled(payments)
        .groupBy(col("payment_date").alias("collection_date"), "currency")
        .agg(
            F.sum("amount").alias("collected_amount"),
            count_distinct("loan_reference_id").alias("paying_loans"),
        )
    )
    expected, collected = (df.filter(day <= lit(as_of)) for df in (expected, collected))
    totals = expected.join(collected, ["collection_date", "currency"], "full").select(
        day,
        "currency",
        zeroifnull("instalments_due").alias("instalments_due"),
        zeroifnull("expected_amount").cast(MONEY_TOTAL).alias("expected_amount"),
        zeroifnull("collected_amount").cast(MONEY_TOTAL).alias("collected_amount"),
        zeroifnull("paying_loans").alias("paying_loans"),
    )
    return with_collection_rates(totals, calendar)


def with_collection_rates(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each day's collected amount in USD and as a share of the expected amount."""
    return attach_rate(totals, calendar, col("collection_date")).select(
        *totals.columns,
        to_usd("collected_amount").alias("collected_usd"),
        ratio(col("collected_amount"), col("expected_amount")).alias("collection_rate"),
    )


def get_top_overdue_loans(
    loans: DataFrame, payments: DataFrame, as_of: date, per_currency: int = 100
) -> DataFrame:
    """Return the loans with the largest arrears in each currency, with contact details."""
    arrears = cumulative_amount_due(instalments_due_before(lit(as_of))) - col("paid")
    overdue = (
        snapshot_loans(loans, payments, as_of)
        .filter(arrears > 0)
        .withColumn("arrears", arrears.cast(MONEY))
    )
    order_by = [desc("arrears"), desc("days_past_due"), "loan_id"]
    return top_per_group(
        overdue, ["currency"], order_by, per_currency, "work_rank"
    ).select(
        "currency",
        "work_rank",
        "loan_id",
        "arrears",
        "days_past_due",
        "loan_status",
        "email",
        "phone",
    )
