"""Test the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from ledgerlake.book import RawFeedTableProvider
from ledgerlake.lakehouse import tables
from ledgerlake.marts.pipeline import MARTS
from ledgerlake.plans import REPORTING_DATE
from ledgerlake.plans.registry import JOBS
from ledgerlake.servicing.billing import due_loans

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)
REPORTS = (
    "borrower_fuzzy_match",
    "convert_currency",
    "delinquency_aging",
    "due_pool_counts",
    "duplicate_charges",
    "fx_revaluation",
    "loan_stacking",
    "payment_allocation",
    "roll_rates",
    "running_balance",
    "vintage_curves",
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def book(spark, sample_source):
    return RawFeedTableProvider(spark, sample_source("sf0.001"))


@pytest.mark.usefixtures("as_if_large")
def test_plans_avoid_cross_joins_and_python_udfs(spark, book, plan_of):
    results = {spec.name: build(book, REPORTING_DATE) for spec, build in MARTS.items()}
    results |= {name: JOBS[name](spark, book) for name in REPORTS}
    plans = {name: plan_of(df) for name, df in results.items()}
    assert [
        name for name, plan in plans.items() if UNSCALABLE_OPERATORS.search(plan)
    ] == []
    # Only the calendar's min/max date aggregation runs in a single partition.
    assert [name for name, plan in plans.items() if "SinglePartition" in plan] == [
        "dim_date"
    ]


def test_payments_are_partially_deduplicated_before_single_shuffle(book, plan_of):
    plan = plan_of(book.payments)
    assert "row_number(), 1, Partial" in plan
    assert plan.count("hashpartitioning") == 1


def test_stored_rates_are_broadcast_joined_without_extra_shuffle(book, lake, plan_of):
    book.rates = lake.store(tables.FX_RATE_CALENDAR, book.rates)
    plan = plan_of(MARTS[tables.PAYMENTS_CURRENCY_ADJUSTED](book, REPORTING_DATE))
    assert "BroadcastHashJoin" in plan
    assert plan.count("hashpartitioning") == 1


def test_report_prunes_unused_nested_fields(book, plan_of):
    (schema,) = re.findall(
        r"ReadSchema: .*", plan_of(due_loans(book.loans, REPORTING_DATE))
    )
    assert "monthly_emi" in schema
    assert "apr_pct" not in schema and "borrower_details" not in schema


def test_read_days_prunes_partitions(book, lake, plan_of):
    lake.store(tables.PAYMENTS_SILVER, book.payments)
    plan = plan_of(lake.table(tables.PAYMENTS_SILVER).read_days([REPORTING_DATE]))
    assert re.search(r"PartitionFilters: .*2024-07-28", plan)


@pytest.mark.usefixtures("as_if_large")
def test_hot_loan_key_detection_scans_single_raw_column(book, plan_of):
    assert "ReadSchema: struct<loan_reference_id:string>" in plan_of(book.references)
    assert (
        plan_of(JOBS["enrich_payments"](book.spark, book)).count("payment_records") == 1
    )
