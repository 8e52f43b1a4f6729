"""Tests for merging branch uploads and central feeds into shared tables. The files are synthetic."""

from __future__ import annotations

from ledgerlake.lakehouse import UpdatableTable, tables
from ledgerlake.operators.conform import flatten_structs
from ledgerlake.payments import all_sources as all_payments
from ledgerlake.payments import pipeline as payments
from ledgerlake.plans.payments.jobs import payments_reupload_refresh
from ledgerlake.rates.payloads import extract_quotes
from tests.builders import (
    PAYMENT_HEADER,
    make_feed_df,
    make_payment,
    make_payment_csv_line,
    make_upload,
    write_source,
)
from tests.compare import rows
from tests.settings import cut_off


def payment_upload(name, hour, *lines):
    return make_upload("\n".join([PAYMENT_HEADER, *lines]), name=name, hour=hour)


def test_retracted_record_falls_back_to_next_highest_priority_record(spark, tmp_path):
    gateway_records = [
        make_payment("1", transaction_id="G"),
        make_payment("2", transaction_id="P", status="PENDING"),
    ]
    uploads = [
        payment_upload("other", 7, make_payment_csv_line("O", "3")),
        payment_upload(
            "a",
            8,
            *(make_payment_csv_line(transaction_id, "9") for transaction_id in "GPOSD"),
        ),
        payment_upload("a", 9, make_payment_csv_line("MIDDLE")),
        payment_upload(
            "a", 10, make_payment_csv_line("S", "9"), make_payment_csv_line("N", "4")
        ),
    ]
    source = write_source(
        tmp_path, payment_records=gateway_records, payment_uploads=uploads
    )
    assert rows(
        payments_reupload_refresh(spark, source), "transaction_id", "amount", "action"
    ) == [
        ("D", 9, "deleted"),
        ("G", 1, "kept"),
        ("N", 4, "inserted"),
        ("O", 3, "updated"),
        ("P", 2, "updated"),
        ("S", 9, "updated"),
    ]


def test_interrupted_refresh_recovers_on_retry_and_is_idempotent(spark, lake):
    def ingest_and_refresh(transaction_id, *uploads):
        records_df = make_feed_df(
            spark, "payment_records", [make_payment(transaction_id=transaction_id)]
        )
        payments.SILVER_LOAD.merge(lake, records_df)
        payments.archive_uploads(lake, make_feed_df(spark, "payment_uploads", uploads))
        return all_payments.refresh(lake)

    ingest_and_refresh(
        "G1", payment_upload("a", 8, make_payment_csv_line("OLD"), "short,line")
    )
    with cut_off(UpdatableTable, "replace_matching", tables.ALL_PAYMENTS):
        ingest_and_refresh(
            "G2",
            payment_upload(
                "a", 9, make_payment_csv_line("NEW"), make_payment_csv_line("X", "0")
            ),
        )
    stored_df = all_payments.refresh(lake)
    files = set(stored_df.inputFiles())
    assert rows(stored_df, "transaction_id") == [("G1",), ("G2",), ("NEW",)]
    assert set(all_payments.refresh(lake).inputFiles()) == files
    assert rows(lake.read(tables.BRANCH_REPORTS_QUARANTINE), "reason", "text") == [
        ("amount", make_payment_csv_line("X", "0")),
        ("bad_shape", "short,line"),
    ]
