"""Test billing, loan state and credit risk against hand-calculated cases."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerlake.functions.dates import yesterday
from ledgerlake.marts import credit_risk
from ledgerlake.marts.portfolio import OPEN_BUCKETS
from ledgerlake.servicing import billing, core_books, ledger, pipeline, stacking, state
from ledgerlake.sources.feeds import read_feed, stream_feed
from tests.builders import (
    make_balance,
    write_feed_file,
    make_feed_df,
    make_loan,
    make_clean_loans_df,
    make_payment,
    make_clean_payments_df,
    utc,
)
from tests.compare import rows

BUCKETS = [*OPEN_BUCKETS, "default", "paid_off"]


def test_billing_pool_assignment_at_boundary_dates(spark):
    cases = [
        ("2026-07-28", "2026-06-25", "due"),
        ("2026-07-28", "2026-06-24", "off_cycle"),
        ("2026-07-28", "2026-07-01", "due"),
        ("2026-07-28", "2026-07-02", "off_cycle"),
        ("2026-03-01", "2026-02-04", "off_cycle"),
        ("2026-03-01", "2026-02-03", "due"),
        ("2026-02-26", "2026-01-01", "off_cycle"),
    ]
    cases_df = spark.createDataFrame(
        cases, "day string, origination_date string, expected string"
    )
    result_df = billing.with_pool(cases_df, col("day"))
    assert rows(result_df, "day", "origination_date", "pool") == sorted(cases)


def test_billing_date_defaults_to_yesterday(spark):
    loans_df = make_clean_loans_df(
        spark, make_loan("L1", str(yesterday() - timedelta(days=10)))
    )
    assert billing.due_loans(loans_df).first().age_days == 10


def test_find_missed_payments_supports_lookback_and_settled_only(spark):
    loans_df = make_clean_loans_df(
        spark, make_loan("early", "2024-01-28"), make_loan("failed", "2024-01-28")
    )
    payments_df = make_clean_payments_df(
        spark,
        make_payment(at="2024-02-26 10:00:00", loan_reference_id="early"),
        make_payment(
            at="2024-02-28 10:00:00", loan_reference_id="failed", status="FAILED"
        ),
    )
    as_of = date(2024, 2, 28)
    assert rows(
        billing.find_missed_payments(loans_df, payments_df, as_of), "loan_id"
    ) == [("early",)]
    missed_df = billing.find_missed_payments(
        loans_df, payments_df, as_of, lookback_days=2, settled_only=True
    )
    assert rows(missed_df, "loan_id") == [("failed",)]


def test_loan_state_at_default_threshold(spark):
    start_dates = {
        "repaid": "2026-01-31",
        "short": "2026-01-31",
        "90": "2026-03-29",
        "89": "2026-03-30",
    }
    loans_df = make_clean_loans_df(
        spark, *(make_loan(loan_id, start) for loan_id, start in start_dates.items())
    )
    paid_at = "2026-03-01 10:00:00"
    payments_df = make_clean_payments_df(
        spark,
        make_payment("800", paid_at, loan_reference_id="repaid"),
        make_payment("480", paid_at, loan_reference_id="repaid"),
        make_payment("200", paid_at, loan_reference_id="short"),
        make_payment("400", paid_at, loan_reference_id="short", status="FAILED"),
        make_payment("400", paid_at, loan_reference_id="short", currency="USD"),
        make_payment("400", "2026-07-29 00:00:00", loan_reference_id="short"),
    )
    state_df = state.compute_loan_state(loans_df, payments_df, date(2026, 7, 28))
    assert rows(state_df, "loan_id", "outstanding", "days_past_due", "loan_status") == [
        ("89", 1200, 89, "Active"),
        ("90", 1200, 90, "Default"),
        ("repaid", 0, 0, "Paid Off"),
        ("short", 1000, 150, "Default"),
    ]
    lenient_state_df = state.compute_loan_state(
        loans_df, payments_df, date(2026, 7, 28), default_days=120
    )
    assert rows(lenient_state_df.filter("loan_status = 'Default'"), "loan_id") == [
        ("short",)
    ]


def test_status_history_tracks_default_cure_and_redefault(spark):
    payments_df = make_clean_payments_df(
        spark,
        make_payment("400", "2024-06-10 10:00:00"),
        make_payment("800", "2024-08-01 10:00:00"),
    )
    history_df = state.build_status_history(
        make_clean_loans_df(spark, make_loan()), payments_df, date(2024, 12, 31)
    )
    assert rows(history_df, "version", "loan_status", "valid_from", "is_current") == [
        (1, "Active", date(2024, 1, 31), False),
        (2, "Default", date(2024, 5, 29), False),
        (3, "Active", date(2024, 6, 10), False),
        (4, "Default", date(2024, 6, 29), False),
        (5, "Paid Off", date(2024, 8, 1), True),
    ]


def test_payments_are_allocated_to_oldest_instalment_first(spark):
    payments_df = make_clean_payments_df(
        spark,
        make_payment("500", "2024-03-01 10:00:00", transaction_id="A"),
        make_payment("750", "2024-03-01 10:00:00", transaction_id="B"),
    )
    allocation_df = ledger.allocate_payments(
        make_clean_loans_df(spark, make_loan()), payments_df
    ).drop("loan_id")
    assert rows(allocation_df) == [
        ("A", 1, 400, date(2024, 2, 29), 1),
        ("A", 2, 100, date(2024, 3, 31), -30),
        ("B", 0, 50, None, None),
        ("B", 2, 300, date(2024, 3, 31), -30),
        ("B", 3, 400, date(2024, 4, 30), -60),
    ]


def test_prepaid_loan_is_flagged_as_stacked_but_not_counted_as_open(spark):
    start_dates = {"L0": "2024-01-01", "L1": "2024-02-01", "L2": "2024-02-11"}
    loans_df = make_clean_loans_df(
        spark,
        *(make_loan(loan_id, start, psn="P") for loan_id, start in start_dates.items()),
    )
    payments_df = make_clean_payments_df(
        spark, make_payment("1200", "2024-01-15 10:00:00")
    )
    stacked_df = stacking.find_stacked_loans(loans_df, payments_df)
    assert rows(stacked_df, "loan_id", "open_loans", "days_since_previous") == [
        ("L1", 1, 31),
        ("L2", 1, 41),
    ]


def test_core_history_merges_late_and_restated_snapshots(spark, lake, tmp_path):
    batches = [
        [
            make_balance("A", "2024-01-31"),
            make_balance("A", "2024-03-31"),
            make_balance("B", "2024-01-31"),
        ],
        [
            make_balance("A", "2024-02-29", core_status=None),
            make_balance("B", "2024-04-30", core_status="X"),
        ],
        [make_balance("B", "2024-04-30", exported_at=utc("2024-06-01"))],
    ]
    for snapshots in batches:
        write_feed_file(tmp_path, "trial_balances", snapshots)
        pipeline.load_bronze(lake, stream_feed(spark, str(tmp_path), "trial_balances"))
        all_snapshots_df = read_feed(spark, str(tmp_path), "trial_balances")
        full_rebuild_rows = rows(core_books.build_status_versions(all_snapshots_df))
        assert rows(pipeline.update_core_history(lake)) == full_rebuild_rows
    replayed_df = make_feed_df(spark, "trial_balances", batches[1])
    assert rows(pipeline.merge_core_statuses(lake, replayed_df)) == full_rebuild_rows


def test_default_probabilities_match_markov_chain_limit(spark):
    rng = Random(5)
    count_matrices = [
        np.array(
            [
                [rng.choice([0, 0, 0, 0, 1, 9, 500]) for _ in BUCKETS]
                for _ in OPEN_BUCKETS
            ]
        )
        for _ in range(300)
    ]
    transitions_df = spark.createDataFrame(
        [
            (chain_id, BUCKETS[source], BUCKETS[target], int(counts[source, target]))
            for chain_id, counts in enumerate(count_matrices)
            for source, target in zip(*counts.nonzero())
        ],
        "chain int, from_bucket string, to_bucket string, loans long",
    )
    results = credit_risk.solve_default_probabilities(transitions_df, "chain").collect()
    assert len(results) == sum(counts.any(axis=1).sum() for counts in count_matrices)
    for chain_id, bucket, transition_count, probability in results:
        counts, transition_matrix = count_matrices[chain_id], np.eye(len(BUCKETS))
        transition_matrix[: len(counts)] = counts / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        )
        limit = np.linalg.matrix_power(transition_matrix, 2**40)[BUCKETS.index(bucket)]
        assert transition_count == counts[BUCKETS.index(bucket)].sum()
        assert probability == pytest.approx(
            limit[BUCKETS.index("default")], rel=1e-7, abs=0
        )


def test_expected_loss_uses_observed_transitions(spark):
    start_dates = {"lost": "2024-01-31", "repaid": "2024-01-31", "new": "2024-06-15"}
    loans_df = make_clean_loans_df(
        spark, *(make_loan(loan_id, start) for loan_id, start in start_dates.items())
    )
    payments_df = make_clean_payments_df(
        spark, make_payment("1200", loan_reference_id="repaid")
    )
    assert rows(
        credit_risk.compute_expected_loss(
            loans_df, payments_df, date(2024, 6, 30), loss_share=0.5
        )
    ) == [
        ("PHP", "UNKNOWN", "current", 1, 1200, 0.5, 300),
        ("PHP", "UNKNOWN", "default", 1, 1200, 1.0, 600),
    ]
