"""Month-end accounting views of the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last_day, lit, when, zeroifnull

from ledgerlake.functions.money import money_sum
from ledgerlake.schemas import MONEY_TOTAL
from ledgerlake.servicing.ledger import ACCOUNT_KEY, select_settled_payments
from ledgerlake.servicing.schedule import total_due
from ledgerlake.servicing.state import snapshot_loans_at_month_ends


def compute_unapplied_cash(
    loans: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return the suspense account: cash received by ``as_of`` that must be traced or refunded."""
    payment_totals = (
        select_settled_payments(payments)
        .filter(col("payment_date") <= lit(as_of))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            money_sum("amount").alias("received"),
            F.max("payment_date").alias("last_paid_on"),
        )
    )
    amounts_owed = loans.select(
        "loan_id", col("currency").alias("lent_in"), total_due().alias("owed")
    )
    is_credit = col("currency") == col("lent_in")
    reason = (
        when(is_credit, "overpaid")
        .when(~is_credit, "wrong_currency")
        .otherwise("unknown_loan")
    )
    unapplied = col("received") - when(is_credit, col("owed")).otherwise(0)
    return (
        payment_totals.join(amounts_owed, "loan_id", "left")
        .filter(unapplied > 0)
        .select(
            col("loan_id").alias("loan_reference_id"),
            "currency",
            reason.alias("reason"),
            unapplied.cast(MONEY_TOTAL).alias("unapplied"),
            "last_paid_on",
        )
    )


def compute_roll_forward(
    loans: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Roll balances forward per currency and month end: opening + originated - repaid = closing.

    Balances come from the loan states, so ``repaid`` excludes overpayments.
    """
    is_origination_month = last_day("origination_date") == col("day")
    opening_balance = zeroifnull(
        lag("closing").over(Window.partitionBy("currency").orderBy("day"))
    )
    return (
        snapshot_loans_at_month_ends(loans, payments, as_of)
        .groupBy("currency", "day")
        .agg(
            money_sum(when(is_origination_month, col("total_due"))).alias("originated"),
            money_sum("outstanding").alias("closing"),
        )
        .select(
            "currency",
            col("day").alias("month_end"),
            opening_balance.cast(MONEY_TOTAL).alias("opening"),
            "originated",
            (opening_balance + col("originated") - col("closing"))
            .cast(MONEY_TOTAL)
            .alias("repaid"),
            "closing",
        )
    )
