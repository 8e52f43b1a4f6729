"""Test reports and controls on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from math import log, sqrt

import pytest

from ledgerlake import end_of_day
from ledgerlake.lakehouse import UpdatableTable, tables
from ledgerlake.marts.dashboard import REPORTS, MissingTable
from ledgerlake.plans.registry import JOBS
from ledgerlake.servicing import journal
from tests.builders import (
    make_balance,
    make_feed_df,
    make_loan,
    make_clean_loans_df,
    make_payment,
    make_quote_response,
    response,
    utc,
    write_source,
)
from tests.compare import rows
from tests.settings import cut_off


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that runs a registered job on the given feeds."""

    def run_job(name, *args, **feeds):
        return JOBS[name](spark, write_source(tmp_path, **feeds), *args)

    return run_job


def test_rate_spike_baseline_excludes_current_day(job):
    rates_by_day = {"01": 100, "02": 104, "20": 100, "21": 101, "22": 100}
    quotes = [
        make_quote_response(f"2024-03-{day}", {"PHP": rate})
        for day, rate in rates_by_day.items()
    ]
    spikes_df = job("fx_rate_spikes", fx_responses=quotes)
    assert rows(spikes_df, "rate", "usual_rate", "neighbours") == [
        (100, 104, 1),
        (104, 100, 1),
    ]


def test_quote_age_increases_during_outages_and_invalid_payloads(job):
    responses = [
        response(None, "2024-02-29", status=500),
        make_quote_response("2024-03-01", {"PHP": 50}),
        make_quote_response("2024-03-02", None),
        make_quote_response("2024-03-03", {"PHP": 0}),
        make_quote_response("2024-03-28", {"PHP": 50}, fetched_at="2024-03-05"),
        make_quote_response("2024-03-04", {"PHP": 50}, fetched_at="2024-03-06"),
    ]
    health_rows = rows(
        job("fx_fetch_health", fx_responses=responses), "landing_date", "quote_age_days"
    )
    assert [age for _, age in health_rows] == [None, 0, 1, 2, 3, 4, 2]


def test_cross_rate_is_compared_with_usd_implied_rate(job):
    quotes = [
        make_quote_response("2024-03-01", {"EUR": 0.5, "PHP": 50, "JPY": 100}),
        make_quote_response(
            "2024-03-02", {"PHP": 100, "JPY": 250, "GBP": 1}, base="EUR"
        ),
    ]
    cross_rates_df = job("fx_cross_rate_check", fx_responses=quotes)
    assert rows(
        cross_rates_df, "target_currency", "implied_rate", "gap", "consistent"
    ) == [
        ("GBP", None, None, None),
        ("JPY", 200, 0.25, False),
        ("PHP", 100, 0, True),
    ]


def test_volatility_window_spans_thirty_days_not_rows(job):
    rates_by_day = {"03-01": 1, "03-02": 2, "03-31": 1, "04-01": 0.5}
    quotes = [
        make_quote_response(f"2024-{day}", {"PHP": rate})
        for day, rate in rates_by_day.items()
    ]
    volatility_rows = rows(
        job("fx_volatility", fx_responses=quotes),
        "rate_date",
        "observations",
        "volatility",
    )
    assert [row[1:] for row in volatility_rows] == [
        (0, None),
        (1, None),
        (2, pytest.approx(sqrt(2) * log(2))),
        (2, 0),
    ]


def test_balance_roll_forward_excludes_overpayments(job):
    loans = [make_loan(), make_loan("L2", "2024-02-10")]
    payments = [make_payment("400"), make_payment("5000", "2024-03-05 10:00:00")]
    roll_forward_df = job(
        "balance_roll_forward",
        date(2024, 3, 31),
        loan_records=loans,
        payment_records=payments,
    )
    assert [row[2:] for row in rows(roll_forward_df)] == [
        (0, 1200, 0, 1200),
        (1200, 1200, 400, 2000),
        (2000, 0, 800, 1200),
    ]


def test_cured_loan_remains_in_vintage_cumulative_defaults(job):
    # The first instalment is due on 29 February, so an unpaid loan defaults on 29 May.
    payments = [
        make_payment("1200", "2024-06-10 10:00:00"),
        make_payment("1200", loan_reference_id="L2"),
    ]
    curves_df = job(
        "vintage_curves",
        loan_records=[make_loan(), make_loan("L2")],
        payment_records=payments,
    )
    assert rows(curves_df, "months_on_book", "ever_defaulted", "paid_off") == [
        (0, 0, 0),
        *((month, 0, 1) for month in (1, 2, 3)),
        (4, 1, 1),
        (5, 1, 2),
    ]


def test_fx_revaluation_reports_depreciation_loss_only_for_loans_with_rates(job):
    revalued_df = job(
        "fx_revaluation",
        loan_records=[make_loan(), make_loan("UNPRICED", "2024-05-01")],
        payment_records=[make_payment("200")],
        fx_responses=[
            make_quote_response("2024-01-31", {"PHP": 40}),
            make_quote_response("2024-07-21", {"PHP": 50}),
        ],
    )
    assert rows(revalued_df) == [("PHP", 2, 1, 1000, 25, 20, -5)]


def test_delivery_audit_reports_duplicates_late_records_and_missed_delivery(job):
    late_payment = make_payment(source_file="late.csv", landed_at=utc("2024-03-03"))
    audit_df = job(
        "delivery_audit",
        payment_records=[*[make_payment()] * 2, make_payment(at=None), late_payment],
    )
    assert [row[2:] for row in rows(audit_df)] == [
        (1, 3, 2, 0, 1),
        (0, 0, 0, 0, None),
        (1, 1, 1, 1, 3),
    ]


def test_late_arriving_records_restate_month_end_balances(job):
    loans = [
        make_loan(),
        make_loan("LATE", landed_at=utc("2024-02-02")),
        make_loan("MOVED"),
        make_loan("MOVED", "2024-02-05", landed_at=utc("2024-02-06")),
    ]
    payments = [
        make_payment("200", landed_at=utc("2024-03-01 23:59")),
        make_payment("1000", landed_at=utc("2024-03-02")),
    ]
    restatements_df = job(
        "month_end_restatements", loan_records=loans, payment_records=payments
    )
    columns = (
        "month_end",
        "loan_id",
        "reported_outstanding",
        "restated_outstanding",
        "change_type",
    )
    assert rows(restatements_df, *columns) == [
        (date(2024, 1, 31), "LATE", None, 1200, "added"),
        (date(2024, 1, 31), "MOVED", 1200, None, "removed"),
        (date(2024, 2, 29), "L1", 1000, 0, "status"),
    ]


def test_journal_posts_reversals_and_is_idempotent_after_interruption(spark, lake):
    def post_payments(*updates):
        records = [
            make_payment(
                amount,
                transaction_id="T",
                landed_at=utc(f"2024-03-{day_time}"),
                line_number=1,
            )
            for day_time, amount in updates
        ]
        journal_df = journal.post(
            lake,
            make_feed_df(spark, "payment_records", records),
            make_clean_loans_df(spark, make_loan()),
        )
        return [
            (posting_date.day, amount)
            for posting_date, amount in rows(journal_df, "posting_date", "amount")
        ]

    assert post_payments(("01", "10"), ("02 08:00", "99"), ("02 09:00", "10")) == [
        (1, -10)
    ]
    with cut_off(UpdatableTable, "upsert", tables.POSTED_PAYMENTS):
        post_payments(("03", "12"))
    assert (
        post_payments(("03", "12"))
        == post_payments(("03", "12"))
        == [(1, -10), (3, -12), (3, 10)]
    )
    assert post_payments(("03 23:00", "13"))[3:] == [(4, -13), (4, 12)]


def test_end_of_day_close_logs_controls_writes_alerts_and_populates_reports(
    lake, tmp_path
):
    with pytest.raises(MissingTable, match="fct_new_loans"):
        REPORTS["dashboard"](lake, date(2024, 3, 1))
    source = write_source(
        tmp_path,
        loan_records=[
            make_loan(psn="P", email="a@example.org"),
            make_loan("L2", email="b@example.org"),
        ],
        payment_records=[make_payment()],
        fx_responses=[make_quote_response("2024-01-31", {"PHP": 50})],
        trial_balances=[
            make_balance("L1", "2024-01-31", "1"),
            make_balance("L1", "2024-02-29", "800"),
            make_balance("L2", "2024-02-29", "1100"),
            make_balance("L1", "2024-03-31", "1"),
        ],
        currency_lookup=[
            {"currency": "PHP", "customer_location": "Here", "market": "Local"}
        ],
    )
    controls = {
        row[1]: row[2:]
        for row in rows(end_of_day.close(lake, source, date(2024, 3, 1)))
    }
    assert len(controls) == 22
    assert (
        controls["reconciliation"]
        == controls["loan_psn_not_null"]
        == (2, 1, None, False)
    )
    assert controls["fct_new_loans"] == (2, 0, 40, True)
    assert controls["fct_settlements"] == (1, 0, None, True)
    assert rows(
        lake.read(tables.CLOSING_ALERTS), "control", "loan_id", "difference"
    ) == [
        ("loan_psn_not_null", None, None),
        ("reconciliation", None, None),
        ("reconciliation", "L2", -100),
    ]
    assert rows(REPORTS["dashboard"](lake, date(2024, 3, 1))) == [
        (date(2024, 1, 1), "Local", 2, 40, 0, 0, 0, None, 0),
        (date(2024, 2, 1), "Local", 0, 0, 2, 0, 1, 1, 1),
    ]
    assert set(rows(REPORTS["lending"](lake, date(2024, 3, 1)), "loans")) == {(2,)}


def test_incremental_close_matches_full_rebuild(
    spark, awkward_source, awkward_definitions
):
    log_rows = rows(JOBS["end_of_day_close"](spark, awkward_source, date(2024, 7, 28)))
    assert [close_date.day for close_date, *_ in log_rows] == [27] * 22 + [28] * 22
    expected_by_rule = {
        row["rule_name"]: row
        for row in awkward_definitions["data_quality_report"].to_pylist()
    }
    for _, control, checked_rows, violations, total, _ in log_rows[22:]:
        if control in expected_by_rule:
            assert (checked_rows, violations) == (
                expected_by_rule[control]["checked_rows"],
                expected_by_rule[control]["violations"],
            )
        elif control != "reconciliation":
            expected_pdf = awkward_definitions[control].to_pandas()
            usd_pdf = expected_pdf.filter(like="_usd")
            assert (checked_rows, violations) == (len(expected_pdf), 0)
            assert total == (
                None if usd_pdf.empty else pytest.approx(usd_pdf.sum().item())
            )
