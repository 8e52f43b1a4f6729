"""The event ledger. A credit is a settled payment with the id and currency of a known loan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from ledgerlake.functions.dates import utc_midnight
from ledgerlake.functions.money import CENT, floor_divide
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.running import with_running_totals
from ledgerlake.payments.cleaning import settled
from ledgerlake.schemas import MONEY, MONEY_TOTAL
from ledgerlake.servicing.schedule import due_date, cumulative_amount_due, total_due

# Join key that matches a settled payment to the loan it credits.
ACCOUNT_KEY = ["loan_id", "currency"]
TERM_COLUMNS = ("origination_date", "monthly_emi", "term_months")

ORIGINATION = "origination"
PAYMENT = "payment"


def select_settled_payments(payments: DataFrame) -> DataFrame:
    """Return settled payments, ready to be joined to loans on ``ACCOUNT_KEY``."""
    return settled(payments).withColumnRenamed("loan_reference_id", "loan_id")


def join_credits_to_loans(
    loans: DataFrame, payments: DataFrame, references: DataFrame | None = None
) -> DataFrame:
    """Join each credit to its loan's terms. ``references`` is used to detect skewed loan ids."""
    settled_payments = select_settled_payments(payments).select(
        *ACCOUNT_KEY,
        "transaction_id",
        "transaction_timestamp",
        "payment_date",
        "amount",
    )
    terms = loans.select(*ACCOUNT_KEY, *TERM_COLUMNS)
    hot_key_candidates = None if references is None else references.toDF("loan_id")
    return lookup_join(
        settled_payments,
        terms,
        ACCOUNT_KEY,
        "inner",
        ["transaction_id"],
        hot_key_candidates,
    )


def build_loan_ledger(
    loans: DataFrame, payments: DataFrame, references: DataFrame | None = None
) -> DataFrame:
    """Build one signed event per origination (positive total due) and credit (negative amount)."""
    originations = loans.select(
        "loan_id",
        lit(ORIGINATION).alias("event_type"),
        col("loan_id").alias("event_id"),
        utc_midnight("origination_date").alias("event_time"),
        "currency",
        total_due().alias("amount"),
    )
    repayments = join_credits_to_loans(loans, payments, references).select(
        *ACCOUNT_KEY,
        lit(PAYMENT).alias("event_type"),
        col("transaction_id").alias("event_id"),
        col("transaction_timestamp").alias("event_time"),
        (-col("amount")).alias("amount"),
    )
    return originations.unionByName(repayments)


def running_balance(ledger: DataFrame) -> DataFrame:
    """Number each loan's events in order and add the running balance, which may be negative."""
    events = ledger.select("loan_id", "event_type", "event_id", "event_time", "amount")
    # On timestamp ties the origination comes first, because "origination" sorts before "payment".
    order_by = ["event_time", "event_type", "event_id"]
    totals = {"event_number": lit(1), "balance": col("amount")}
    return with_running_totals(events, ["loan_id"], order_by, totals).select(
        "loan_id",
        "event_number",
        "event_type",
        "event_id",
        "event_time",
        "amount",
        col("balance").cast(MONEY_TOTAL),
    )


def allocate_payments(
    loans: DataFrame, payments: DataFrame, references: DataFrame | None = None
) -> DataFrame:
    """Allocate each credit to instalments, oldest first; any overpayment goes to instalment 0.

    Each credit and each instalment covers an interval of the loan's cumulative amount paid.
    Overlaps are computed by division, which avoids joining credits to the schedule.
    """
    order_by = ["transaction_timestamp", "transaction_id"]
    totals = {"paid": col("amount")}
    credits_with_totals = with_running_totals(
        join_credits_to_loans(loans, payments, references),
        ACCOUNT_KEY,
        order_by,
        totals,
    )

    paid_after = col("paid").cast(MONEY_TOTAL)
    paid_before = paid_after - col("amount")
    first_instalment, last_instalment = (
        (floor_divide(least(paid, total_due()), col("monthly_emi")) + 1).cast("int")
        for paid in (paid_before, paid_after - lit(CENT))
    )
    instalment = col("number")
    scheduled_instalment = when(instalment <= col("term_months"), instalment)
    allocated = least(
        paid_after, cumulative_amount_due(scheduled_instalment)
    ) - greatest(paid_before, cumulative_amount_due(instalment - 1))
    return credits_with_totals.withColumn(
        "number", explode(sequence(first_instalment, last_instalment))
    ).select(
        "loan_id",
        "transaction_id",
        zeroifnull(scheduled_instalment).alias("instalment_number"),
        allocated.cast(MONEY).alias("allocated"),
        due_date(scheduled_instalment).alias("due_date"),
        datediff("payment_date", due_date(scheduled_instalment)).alias("days_late"),
    )
