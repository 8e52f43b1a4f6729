"""Tests that file drops and uploads are ingested without data loss. Malformed files are synthetic."""

from __future__ import annotations

import json
import os

import pytest
from ledgerlake.payments import pipeline as payments
from ledgerlake.payments.cleaning import clean_payments
from ledgerlake.plans.loans.jobs import export_loans_ndjson
from ledgerlake.plans.payments.jobs import export_payments_csv, payments_bronze
from ledgerlake.sources import drops
from ledgerlake.sources.feeds import read_feed
from tests.builders import (
    PAYMENT_HEADER,
    make_loan,
    make_loan_ndjson,
    make_payment,
    make_payment_csv_line,
    write_source,
)
from tests.compare import rows


@pytest.fixture
def drop(spark, tmp_path):
    """Provide a helper that writes a drop file, ingests it and returns the source directory."""
    (tmp_path / "drops").mkdir()

    def write_and_collect(collect_fn, file_name, content, mtime=1e9):
        path = tmp_path / "drops" / file_name
        path.write_bytes(content.encode())
        os.utime(path, (mtime, mtime))
        collect_fn(spark, str(tmp_path / "drops"), str(tmp_path))
        return str(tmp_path)

    return write_and_collect


def load_clean_payments(spark, source):
    return clean_payments(read_feed(spark, source, "payment_records"))


def test_unclosed_quote_rejects_one_record_and_multiline_fields_are_preserved(
    spark, drop
):
    lines = [make_payment_csv_line(f"T{i}") for i in range(100)]
    lines[1] = make_payment_csv_line("T1", location='"unclosed')
    lines[50] = make_payment_csv_line(
        "T50", location=f'"a ""b""\r\n{make_payment_csv_line("INNER")}\nc"'
    )
    source = drop(
        drops.collect_payment_drops,
        "day [1].csv",
        "\r\n".join([PAYMENT_HEADER, *lines]),
    )
    locations = dict(
        rows(load_clean_payments(spark, source), "transaction_id", "customer_location")
    )
    assert (
        len(locations) == 99
        and locations["T50"] == f'a "b"\r\n{make_payment_csv_line("INNER")}\nc'
    )
    rejected_df = drops.read_rejected_lines(spark, source, "payment_records")
    assert rows(rejected_df, "line_number", "reason", "text") == [
        (2, "bad_shape", lines[1])
    ]


def test_swapped_header_columns_reject_entire_file(spark, drop):
    first, second, rest = PAYMENT_HEADER.split(",", 2)
    lines = [f"{second},{first},{rest}", make_payment_csv_line("T")]
    source = drop(drops.collect_payment_drops, "a.csv", "\n".join([*lines, ""]))
    assert load_clean_payments(spark, source).count() == 0
    rejected = rows(
        drops.read_rejected_lines(spark, source, "payment_records"),
        "line_number",
        "text",
    )
    assert rejected == list(enumerate(lines))


def test_truncated_loan_line_is_rejected_with_raw_text(spark, drop):
    source = drop(
        drops.collect_loan_drops,
        "a.json",
        f'{make_loan_ndjson(make_loan())}\n\n{{"loan_id": "L2", "c',
    )
    assert rows(read_feed(spark, source, "loan_records"), "line_number", "loan_id") == [
        (1, "L1"),
        (3, None),
    ]
    rejected_df = drops.read_rejected_lines(spark, source, "loan_records")
    assert rows(rejected_df, "line_number", "text") == [(3, '{"loan_id": "L2", "c')]


def test_reloads_overwritten_file_and_skips_unchanged_file(spark, drop):
    for amount, mtime in (("1", 1e9), ("2", 1.1e9), ("2", 1.1e9)):
        content = f"{PAYMENT_HEADER}\n{make_payment_csv_line('T', amount)}"
        drop(drops.collect_payment_drops, "a.csv", content, mtime)
        source = drop(drops.collect_rate_drops, "a.json", amount, mtime)
    assert rows(read_feed(spark, source, "payment_records"), "source_file") == [
        ("a.csv",),
        ("a.csv@2",),
    ]
    assert rows(load_clean_payments(spark, source), "amount") == [(2,)]
    assert rows(read_feed(spark, source, "fx_responses"), "body") == [("1",), ("2",)]


def test_csv_preserves_unicode_noncharacter_and_json_exports_nan_as_null(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        payment_records=[make_payment(customer_location="￿")],
        loan_records=[make_loan(lat=float("nan"), lon=1.5)],
    )
    for job in (payments_bronze, export_payments_csv):
        assert rows(job(spark, source), "customer_location") == [("￿",)]
    exported = json.loads(export_loans_ndjson(spark, source).first().json_line)
    assert exported["device_metadata"]["gps_coordinates"] == {"lat": None, "lon": 1.5}
