"""Tests that an initial load avoids unnecessary shuffles of full rows."""

from __future__ import annotations

from dataclasses import replace

from ledgerlake.lakehouse import tables
from ledgerlake.payments import cleaning, pipeline
from tests.builders import make_feed_df, make_payment
from tests.compare import rows
from tests.settings import spy_on_input_row_counts


def test_only_duplicate_payments_are_ranked(spark, lake, monkeypatch):
    records = [make_payment(transaction_id=f"T{n}") for n in range(50)]
    records += [
        make_payment(transaction_id="T1", status="PENDING", at="2024-03-05 10:00:00")
    ]
    ranked_row_counts = spy_on_input_row_counts(
        monkeypatch, cleaning, "winning_reports"
    )
    silver_load = replace(pipeline.SILVER_LOAD, resolve=cleaning.winning_reports)
    silver_load.merge(
        lake, make_feed_df(spark, "payment_records", [*records, records[2]])
    )
    assert ranked_row_counts == [4]
    stored_rows = rows(lake.read(tables.PAYMENTS_SILVER), "transaction_id", "status")
    assert stored_rows == sorted((f"T{n}", "SETTLED") for n in range(50))
