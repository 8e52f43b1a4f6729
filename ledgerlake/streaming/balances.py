"""Incrementally maintain loan balances from the payment stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    sort_array,
    struct,
)

from ledgerlake.functions.money import money_sum
from ledgerlake.lakehouse import Lakehouse, RevisedTable, UpdatableTable, tables
from ledgerlake.lakehouse.updates import IS_CHANGED, STORED_DAY
from ledgerlake.operators.timeseries import collect_distinct_days, filter_by_days
from ledgerlake.payments.cleaning import PAYMENT_KEY, check_payments, winning_reports
from ledgerlake.servicing.ledger import ACCOUNT_KEY, select_settled_payments
from ledgerlake.servicing.state import outstanding
from ledgerlake.sources.storage import scratch_space

_SUBTOTAL_COLUMNS = ("currency", "payment_date", "credits", "paid", "last_paid_at")


def compute_daily_subtotals(payments: DataFrame) -> DataFrame:
    """Return the count, sum and latest timestamp of settled payments per loan, currency and day."""
    return (
        select_settled_payments(payments)
        .groupBy(*ACCOUNT_KEY, "payment_date")
        .agg(
            count("*").alias("credits"),
            money_sum("amount").alias("paid"),
            F.max("transaction_timestamp").alias("last_paid_at"),
        )
    )


def compute_balances(loans: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Return the credits and outstanding balance of each loan with a subtotal in its currency."""
    totals = subtotals.groupBy(*ACCOUNT_KEY).agg(
        F.sum("credits").alias("credits"),
        money_sum("paid").alias("paid"),
        F.max("last_paid_at").alias("last_paid_at"),
    )
    return totals.join(loans, ACCOUNT_KEY).select(
        *ACCOUNT_KEY,
        "credits",
        "paid",
        outstanding().alias("outstanding"),
        "last_paid_at",
    )


def track_balances(lake: Lakehouse, records: DataFrame, loans: DataFrame) -> DataFrame:
    """Update the balances of loans affected by a payment stream and return the balances table.

    A later report can amend or reverse a credit, so totals are recomputed rather than incremented.
    The job stores one deduplicated report per payment and each loan's daily subtotals. Each batch
    re-aggregates only the affected days and appends only the changed balances. ``loans`` is read
    in every batch and should be a stored table. Load it first: a loan missing from it gets no
    balance until its next payment report.
    """
    reports_table = lake.open_for_update(tables.PAYMENT_WINNERS)
    subtotals_table = lake.table(tables.LOAN_SUBTOTALS)
    balances_table = lake.table(tables.LOAN_BALANCES)

    def process_batch(batch: DataFrame) -> None:
        subtotals_table.settle()
        balances_table.settle()
        reports = check_payments(batch).valid.drop(
            "customer_location", "payment_channel"
        )
        with reports_table.merging(reports, winning_reports) as merged, scratch_space(
            lake.spark
        ) as scratch:
            changed_reports = merged.filter(IS_CHANGED).drop(IS_CHANGED)
            affected_loans = changed_reports.select(
                col("loan_reference_id").alias("loan_id")
            ).distinct()
            # The array is bounded: one subtotal per day and currency, regardless of payment count.
            subtotals_by_loan = scratch.keep(
                _recompute_subtotals(
                    changed_reports, affected_loans, reports_table, subtotals_table
                )
                .groupBy("loan_id")
                .agg(
                    sort_array(collect_list(struct(*_SUBTOTAL_COLUMNS))).alias(
                        "subtotals"
                    )
                )
            )
            subtotals_table.revise(affected_loans, subtotals_by_loan)
            subtotals = subtotals_by_loan.select("loan_id", inline("subtotals"))
            balances_table.revise(affected_loans, compute_balances(loans, subtotals))

    return lake.follow(records, balances_table, process_batch)


def _recompute_subtotals(
    changed_reports: DataFrame,
    affected_loans: DataFrame,
    reports_table: UpdatableTable,
    subtotals_table: RevisedTable,
) -> DataFrame:
    """Return all subtotals of the affected loans after applying the changed reports."""
    reports = changed_reports.drop(STORED_DAY)
    if not reports_table.exists():
        return compute_daily_subtotals(reports)
    affected_days = collect_distinct_days(
        changed_reports, explode(array("payment_date", STORED_DAY))
    )
    unchanged_reports = reports_table.read_days(affected_days).join(
        reports, list(PAYMENT_KEY), "left_anti"
    )
    new_subtotals = compute_daily_subtotals(unchanged_reports.unionByName(reports))
    existing_subtotals = subtotals_table.read_matching(affected_loans).select(
        "loan_id", inline("subtotals")
    )
    unchanged_subtotals = filter_by_days(
        existing_subtotals, col("payment_date"), affected_days, keep=False
    )
    return new_subtotals.join(affected_loans, "loan_id", "left_semi").unionByName(
        unchanged_subtotals
    )
