"""Reconciliation tests: reports must agree with each other on edge-case data."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from ledgerlake.book import RawFeedTableProvider
from ledgerlake.marts import portfolio
from ledgerlake.payments import pipeline as payments
from ledgerlake.payments.cleaning import settled
from ledgerlake.plans import REPORTING_DATE
from ledgerlake.servicing import accounting, ledger, state
from ledgerlake.sources.feeds import read_feed
from ledgerlake.sources.storage import materialize
from tests.compare import rows

FAR_FUTURE_DATE = REPORTING_DATE.replace(year=2030)


@pytest.fixture(scope="module")
def clean(spark, awkward_source):
    """Return the cleaned loans and payments as materialized DataFrames."""
    provider = RawFeedTableProvider(spark, awkward_source)
    return materialize(provider.loans), materialize(provider.payments)


def sum_by_group(df, group_cols, amount_col):
    return rows(df.groupBy(*group_cols).agg(F.sum(amount_col)))


@pytest.mark.parametrize("feed, load", [("payment_records", payments.SILVER_LOAD)])
def test_row_counts_reconcile_and_deduplication_is_order_independent(
    spark, awkward_source, feed, load
):
    raw_df = read_feed(spark, awkward_source, feed)
    valid_df, rejected_df = load.check(raw_df)
    assert valid_df.count() + rejected_df.count() == raw_df.count()
    shuffled_df = load.resolve(valid_df).union(valid_df).repartition(7)
    assert rows(load.resolve(shuffled_df)) == rows(load.resolve(valid_df))


def test_final_running_balance_equals_total_due_minus_paid(clean):
    balances_df = ledger.running_balance(ledger.build_loan_ledger(*clean))
    final_balance_df = balances_df.groupBy("loan_id").agg(
        max_by("balance", "event_number")
    )
    final_state_df = state.compute_loan_state(*clean, FAR_FUTURE_DATE)
    assert rows(final_balance_df) == rows(
        final_state_df.selectExpr("loan_id", "total_due - paid")
    )


def test_allocations_sum_to_each_credit_amount(clean):
    credit_key = ["loan_id", "transaction_id"]
    allocated = sum_by_group(ledger.allocate_payments(*clean), credit_key, "allocated")
    assert allocated == sum_by_group(
        ledger.join_credits_to_loans(*clean), credit_key, "amount"
    )


def test_all_settled_cash_is_either_applied_or_in_suspense(clean):
    applied_df = state.compute_loan_state(*clean, FAR_FUTURE_DATE).selectExpr(
        "currency", "total_due - outstanding AS amount"
    )
    suspense_df = accounting.compute_unapplied_cash(*clean, FAR_FUTURE_DATE).select(
        "currency", "unapplied"
    )
    received = sum_by_group(settled(clean[1]), ["currency"], "amount")
    assert (
        sum_by_group(applied_df.union(suspense_df), ["currency"], "amount") == received
    )


def test_projected_cash_flows_sum_to_outstanding_balance(clean):
    projected = sum_by_group(
        portfolio.project_cash_flows(*clean, REPORTING_DATE), ["currency"], "amount"
    )
    loan_state_df = state.compute_loan_state(*clean, REPORTING_DATE)
    assert projected == sum_by_group(loan_state_df, ["currency"], "outstanding")


@pytest.mark.parametrize("default_days", [1, 90])
def test_status_history_has_no_gaps_and_ends_in_current_state(clean, default_days):
    history_df = state.build_status_history(*clean, REPORTING_DATE, default_days)
    loan_state_df = state.compute_loan_state(*clean, REPORTING_DATE, default_days)
    status_cols = ("loan_id", "loan_status")
    assert rows(history_df.filter("is_current"), *status_cols) == rows(
        loan_state_df, *status_cols
    )
    for earlier, later in pairwise(history_df.orderBy("loan_id", "version").collect()):
        if not earlier.is_current:
            assert (earlier.loan_id, earlier.valid_to) == (
                later.loan_id,
                later.valid_from,
            )
            assert earlier.loan_status != later.loan_status
