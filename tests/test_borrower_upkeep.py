"""Tests that the borrower dimension updates incrementally, reading old loans only when needed."""

from __future__ import annotations

import random
from datetime import date

import pytest

from ledgerlake.book import StoredTableProvider
from ledgerlake.lakehouse import tables
from ledgerlake.lakehouse.upkeep import upkeep
from ledgerlake.loans.borrowers import build_borrower_dimension
from ledgerlake.loans.cleaning import validate_loans, latest_versions
from ledgerlake.marts.borrower_upkeep import (
    TABLES,
    get_borrower_totals,
    revise_borrowers,
)
from ledgerlake.schemas import LINE_KEY
from tests.builders import make_feed_df, make_loan
from tests.compare import assert_tables_equal, rows

SOURCES = {"loans": tables.LOANS_SILVER}


class LoanPartitionReadSpy(StoredTableProvider):
    """Records which date partitions of the silver loans table are read."""

    days_read = frozenset()

    def loans_of_days(self, days):
        self.days_read |= set(days)
        return super().loans_of_days(days)


def lent(loan_id, day, psn, tier="A"):
    """Build a January loan with its ID in the email, so borrower details can be traced to it."""
    return make_loan(
        loan_id,
        f"2024-01-{day}",
        psn=psn,
        email=f"{loan_id}@example.org",
        risk_tier=tier,
    )


def merge(lake, records):
    valid_df = validate_loans(make_feed_df(lake.spark, "loan_records", records)).valid
    lake.open_for_update(tables.LOANS_SILVER).merge(valid_df, latest_versions)


def follow(lake, records):
    """Apply the records incrementally, compare with a full rebuild, and return the dates read."""
    merge(lake, records)
    provider = LoanPartitionReadSpy(lake)
    with upkeep(lake, "borrowers", SOURCES, TABLES, lambda _: True) as step:
        revise_borrowers(step, provider, step.changes["loans"].drop(*LINE_KEY))
    assert_tables_equal(
        lake.read(tables.DIM_BORROWER),
        build_borrower_dimension(provider.loans).toArrow(),
    )
    return provider.days_read


def test_reads_old_partitions_only_when_latest_loan_is_ambiguous(lake):
    borrowers = ("returns", "amended", "early", "left", "twin")
    first_loans = [
        lent(f"{psn}1", day, psn) for day, psn in enumerate(borrowers, start=1)
    ]
    latest_loans = [
        lent(f"{psn}2", day, psn) for day, psn in enumerate(borrowers, start=11)
    ]
    follow(lake, [*first_loans, *latest_loans, lent("only", 20, "gone")])
    changes = [
        lent("returns3", 30, "returns"),
        lent("amended2", 12, "amended", tier="C"),
        lent("early1", 3, "new"),
        lent("only", 20, "new"),
        # The latest loan of "left" is reassigned; "twin" gets a new loan tied on date with its latest.
        lent("left2", 14, "new"),
        lent("twin0", 15, "twin"),
    ]
    assert follow(lake, changes) == {date(2024, 1, 4), date(2024, 1, 15)}
    assert rows(lake.read(tables.DIM_BORROWER), "email", "risk_tier", "loan_count") == [
        ("amended2@example.org", "C", 2),
        ("early2@example.org", "A", 1),
        ("left1@example.org", "A", 1),
        ("only@example.org", "A", 3),
        ("returns3@example.org", "A", 3),
        ("twin2@example.org", "A", 3),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_random_corrections_with_skewed_borrower_do_not_shuffle_stored_counts(lake):
    rng = random.Random(0)
    borrowers = ["hot"] * 30 + [None] + [f"p{n}" for n in range(60)]
    for batch_size in (180, 60, 20):
        loan_numbers = rng.sample(range(200), batch_size)
        follow(
            lake,
            [
                lent(f"l{n}", rng.randint(1, 6), rng.choice(borrowers))
                for n in loan_numbers
            ],
        )
    totals_df = get_borrower_totals(
        lake, lake.spark.createDataFrame([("x",)], "borrower_key string")
    )
    # The only exchange repartitions the requested borrower keys to match the buckets.
    assert (
        totals_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_adding_output_table_triggers_full_rebuild(lake):
    merge(lake, [lent("old", 1, "someone")])
    with upkeep(lake, "borrowers", SOURCES, (), lambda _: True):
        pass
    follow(lake, [lent("new", 2, "someone")])
    assert rows(lake.read(tables.DIM_BORROWER), "loan_count") == [(2,)]
