"""Tests for the ML models on held-out data and on sparse or degenerate training data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from ledgerlake.book import RawFeedTableProvider
from ledgerlake.ml import classifier, forecast, payment_failure, pipeline, segments
from ledgerlake.sources.feeds import stream_feed
from tests.builders import (
    write_feed_file,
    make_loan,
    make_clean_loans_df,
    make_payment,
    make_clean_payments_df,
    write_source,
)
from tests.compare import assert_tables_equal, rows


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("test_from", [date(2024, 1, 1), date(2024, 6, 1)])
def test_model_scores_with_empty_or_single_class_training_set(spark, lake, test_from):
    payments_df = make_clean_payments_df(
        spark,
        make_payment(),
        make_payment(at="2024-07-01 10:00:00", payment_channel="New", status="FAILED"),
    )
    model_versions = lake.model("failures")
    scored_df = payment_failure.score_attempts(
        payments_df, make_clean_loans_df(spark), test_from, model_versions
    )
    assert [
        0 < probability < 1 for (probability,) in rows(scored_df, "failure_probability")
    ] == [True, True]
    assert len(model_versions.names()) == 1


def test_forecast_does_not_leak_future_data(spark, awkward_source):
    provider = RawFeedTableProvider(spark, awkward_source)
    start_date = date(2024, 7, 1)
    forecast_df = forecast.forecast_collections(
        provider.loans, provider.payments, start_date
    )
    history_only_df = forecast.forecast_collections(
        provider.loans.filter("origination_date < '2024-07-01'"),
        provider.payments.filter("payment_date < '2024-07-01'"),
        start_date,
    )
    assert_tables_equal(
        forecast_df, history_only_df.toArrow(), ignore=["actual_amount"]
    )

    settled = rows(
        provider.payments.filter("status = 'SETTLED'"),
        "currency",
        "payment_date",
        "amount",
    )
    assert forecast_df.count() == 28 * len(
        {currency for currency, day, _ in settled if day < start_date}
    )
    for currency, day, actual, baseline, predicted in forecast_df.collect():
        currency_payments = [
            (payment_date, amount)
            for payment_currency, payment_date, amount in settled
            if payment_currency == currency
        ]
        trailing_total = sum(
            amount
            for payment_date, amount in currency_payments
            if 1 <= (start_date - payment_date).days <= 28
        )
        assert actual == sum(
            amount for payment_date, amount in currency_payments if payment_date == day
        )
        assert baseline == pytest.approx(
            float(trailing_total) / 28
        ) and 0 <= predicted < float("inf")


def test_outlier_payment_does_not_inflate_other_forecasts(spark):
    loans_df = make_clean_loans_df(
        spark, make_loan("L1", monthly_emi=0.01), make_loan("L2", monthly_emi=400.0)
    )
    payments_df = make_clean_payments_df(spark, make_payment("999999999999.99"))
    forecast_df = forecast.forecast_collections(
        loans_df, payments_df, date(2024, 3, 15)
    )
    assert 0 < sum(row.forecast_amount for row in forecast_df.collect()) < 2 * 400


def test_borrowers_with_identical_features_share_a_segment(spark):
    loans_df = make_clean_loans_df(
        spark,
        make_loan("A", psn="P"),
        make_loan("B", psn="P", term_months=6),
        make_loan("L1"),
    )
    payments_df = make_clean_payments_df(
        spark, make_payment("9999"), make_payment("600", loan_reference_id="A")
    )
    features_df = segments.compute_behaviour_features(
        loans_df, payments_df, date(2024, 12, 31)
    )
    assert rows(features_df, *segments.FEATURE_COLUMNS) == [
        (0, 3, 1, 0),
        (np.log(2), 4.5, 0.25, 180),
    ]
    borrower_df = features_df.filter("worst_days = 0")
    assert rows(
        segments.segment_borrowers(borrower_df.union(borrower_df)), "segment"
    ) == [(0,), (0,)]


def test_tight_well_separated_clusters_still_yield_five_segments(spark):
    recent_loans = [make_loan(f"Y{n}", "2024-07-01") for n in range(120)]
    old_loans = [make_loan(f"O{n}", "2023-07-01") for n in range(120)]
    paid_at = "2024-07-02 10:00:00"
    payments = [
        make_payment(f"{400 + n / 100:.2f}", paid_at, loan_reference_id=f"Y{n}")
        for n in range(120)
    ]
    payments += [
        make_payment("1200", paid_at, loan_reference_id=f"O{n}") for n in range(60)
    ]
    loans_df = make_clean_loans_df(spark, *recent_loans, *old_loans)
    payments_df = make_clean_payments_df(spark, *payments)
    segments_df = segments.segment_borrowers(
        segments.compute_behaviour_features(loans_df, payments_df, date(2024, 7, 28))
    )
    assert rows(segments_df.select("segment").distinct()) == [(n,) for n in range(5)]


def test_discretize_clamps_out_of_range_values(spark):
    scores_df = spark.createDataFrame([(None,), (449,), (450,), (9999,)], "score int")
    binned_df = scores_df.selectExpr(
        "score", classifier.discretize_sql("score", 650, 5, (450, 850))
    )
    assert rows(binned_df) == [(None, 0), (449, -40), (450, -40), (9999, 40)]


def test_saved_models_score_each_valid_record_once_without_retraining(
    spark, lake, tmp_path, monkeypatch
):
    attempts = [make_payment(), make_payment(status="FAILED", payment_channel="Bank")]
    source = write_source(
        tmp_path,
        loan_records=[make_loan(), make_loan(None)],
        payment_records=attempts * 2,
    )
    provider = RawFeedTableProvider(spark, source)

    def run_scoring():
        streams = (
            stream_feed(spark, source, feed)
            for feed in ("loan_records", "payment_records")
        )
        scores_df = pipeline.score_new_records(lake, *streams, provider.loans)
        return rows(scores_df, "feed", "line_number", "probability")

    with pytest.raises(classifier.MissingModel, match="default_risk"):
        run_scoring()
    pipeline.train(lake, provider, date(2024, 12, 31), date(2024, 12, 31))
    monkeypatch.delattr(classifier, "fit")
    initial_scores = run_scoring()
    assert [feed for feed, *_ in initial_scores] == ["loans", "payments", "payments"]

    new_payments = [
        make_payment(status="PENDING"),
        make_payment(loan_reference_id="?", payment_channel="New"),
    ]
    write_feed_file(source, "payment_records", [attempts[0], *new_payments])
    *existing_scores, pending, orphan = run_scoring()
    assert (
        existing_scores == initial_scores
        and pending[2] == initial_scores[1][2] < initial_scores[2][2]
        and 0 < orphan[2] < 1
    )
