"""Test payment ingestion, exports and approximate aggregations."""

from __future__ import annotations

import csv
from collections import defaultdict
from datetime import date
from math import ceil, floor
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, lit

from ledgerlake.book import RawFeedTableProvider
from ledgerlake.lakehouse import tables
from ledgerlake.lakehouse.silver import SilverLoad
from ledgerlake.marts.pipeline import refresh_settlements
from ledgerlake.payments import monitoring, pipeline
from ledgerlake.plans.payments.jobs import (
    approx_paying_loans,
    approx_payment_quantiles,
    branch_payments,
)
from ledgerlake.sources.feeds import stream_feed
from tests.builders import (
    PAYMENT_HEADER,
    write_feed_file,
    make_feed_df,
    make_payment,
    make_clean_payments_df,
    make_upload,
    utc,
)
from tests.compare import rows


def list_csv_files(directory):
    return sorted(Path(urlparse(directory).path).glob("*.csv"))


def test_stale_pending_status_does_not_overwrite_terminal_status(spark):
    records = [
        make_payment(
            "1", transaction_id="t", status="SETTLED", landed_at=utc("2024-03-01")
        ),
        make_payment(
            "2", transaction_id="T ", status="failed", landed_at=utc("2024-03-02")
        ),
        make_payment(
            "3", transaction_id="T", status="PENDING", landed_at=utc("2024-03-03")
        ),
        make_payment(
            "x", transaction_id="T", status="SETTLED", landed_at=utc("2024-03-04")
        ),
        make_payment("5", transaction_id="T", status="PENDING", loan_reference_id="l1"),
    ]
    assert rows(make_clean_payments_df(spark, *records), "amount", "status") == [
        (2, "FAILED"),
        (5, "PENDING"),
    ]


def test_bronze_appends_only_new_files_and_preserves_lineage(spark, lake, tmp_path):
    previous_rows = []
    for batch in ([make_payment()], [], [make_payment(), make_payment()]):
        write_feed_file(tmp_path, "payment_records", batch)
        pipeline.land(lake, stream_feed(spark, str(tmp_path), "payment_records"))
        bronze_df = pipeline.load_bronze(lake, pipeline.landed_records(lake))
        stored_rows = rows(
            bronze_df, "line_number", "source_path", "ingestion_timestamp"
        )
        assert stored_rows[: len(previous_rows)] == previous_rows and len(
            stored_rows
        ) == len(previous_rows) + len(batch)
        previous_rows = stored_rows
    assert all(
        path.endswith(".csv") and ingested_at for _, path, ingested_at in previous_rows
    )


def test_export_writes_standard_csv(spark, lake):
    location = 'Quezon, "NCR"\nback\\slash'
    payments_df = make_clean_payments_df(
        spark, make_payment("5", "2024-02-29 23:59:59", customer_location=location)
    )
    (path,) = list_csv_files(pipeline.export(lake, payments_df))
    with path.open(newline="", encoding="utf-8") as file:
        (record,) = csv.DictReader(file)
    assert ",".join(record) == PAYMENT_HEADER
    assert (record["amount"], record["customer_location"]) == ("5.00", location)
    assert record["transaction_timestamp"] == "2024-02-29 23:59:59"

    (path,) = list_csv_files(pipeline.export(lake, make_clean_payments_df(spark)))
    assert path.read_text() == PAYMENT_HEADER + "\n"


def test_malformed_upload_lines_are_quarantined_with_raw_text(spark, lake):
    # The trailer line and the invalid header are synthetic test data.
    uploads = [make_upload(f"{PAYMENT_HEADER}\n,,,,,,,\nTOTAL 1"), make_upload("id\n1")]
    pipeline.load_uploads(lake, make_feed_df(spark, "payment_uploads", uploads))
    assert rows(lake.read(tables.PAYMENT_UPLOADS_QUARANTINE), "outcome", "text") == [
        ("bad_header", "1"),
        ("bad_shape", "TOTAL 1"),
    ]


def test_branch_payments_use_latest_version_of_each_file(spark, tmp_path):
    def make_csv(*records):
        lines = [
            f"{transaction_id},L1,5,php,,,{status},2024-02-01 10:00:00"
            for transaction_id, status in records
        ]
        return "\n".join([PAYMENT_HEADER, *lines])

    versions = [
        make_upload(make_csv(("withdrawn", "SETTLED")), hour=8),
        make_upload(
            make_csv(("a", "FAILED"), ("a", "SETTLED"), ("b", "PENDING"), ("c", "")),
            hour=9,
        ),
        make_upload(make_csv(("b", "FAILED")), name="other", hour=7),
        make_upload(None, name="empty"),
    ]
    write_feed_file(tmp_path, "payment_uploads", versions)
    cleaned_df = branch_payments(spark, str(tmp_path))
    assert cleaned_df.dtypes == make_clean_payments_df(spark).dtypes
    assert rows(cleaned_df, "transaction_id", "status") == [
        ("A", "SETTLED"),
        ("B", "FAILED"),
    ]


def test_backfill_is_idempotent_and_rewrites_only_affected_partitions(spark, lake):
    def make_version(transaction_id, day, hour):
        return make_upload(f"{PAYMENT_HEADER}\n{transaction_id},,,,,,,", day, hour=hour)

    versions = [
        make_version("kept", "2024-03-01", 9),
        make_version("old", "2024-03-02", 9),
        make_version("new", "2024-03-02", 10),
        make_version("withdrawn", "2024-03-03", 9),
        make_upload(None, "2024-03-03", hour=10),
    ]
    uploads_df = make_feed_df(spark, "payment_uploads", versions)
    files_before = pipeline.load_first_versions(lake, uploads_df).inputFiles()
    for _ in range(2):
        stored_df = pipeline.backfill(lake, uploads_df)
        assert rows(stored_df, "transaction_id", "reloaded") == [
            ("kept", False),
            ("new", True),
        ]
    assert [
        "2024-03-01" in path for path in set(files_before) & set(stored_df.inputFiles())
    ] == [True]


def test_totals_reflect_changed_payment_date_after_interrupted_refresh(
    spark, lake, monkeypatch
):
    original = make_payment("10", "2024-01-05 10:00:00", transaction_id="T")
    corrected = make_payment(
        "12", "2024-02-05 10:00:00", transaction_id="T", landed_at=utc("2024-04-01")
    )
    refresh_settlements(lake, make_feed_df(spark, "payment_records", [original]))

    def fail_merge(*_):
        raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SilverLoad, "merge", fail_merge)
        refresh_settlements(lake, make_feed_df(spark, "payment_records", [corrected]))
    for _ in range(2):
        totals_df = refresh_settlements(
            lake, make_feed_df(spark, "payment_records", [corrected])
        )
        assert rows(totals_df, "payment_date", "settled_amount") == [
            (date(2024, 2, 5), 12)
        ]


def assert_close_to_distinct_loan_counts(estimates_df, payments_df):
    loan_ids_by_group = defaultdict(list)
    for row in payments_df.filter("status = 'SETTLED'").collect():
        loan_ids_by_group[row.currency, row.payment_date].append(row.loan_reference_id)
    assert rows(estimates_df, "currency", "payment_date") == sorted(loan_ids_by_group)
    for currency, day, count, estimate in estimates_df.collect():
        window_loan_ids = [
            loan_id
            for (payment_currency, payment_date), loan_ids in loan_ids_by_group.items()
            if payment_currency == currency and 0 <= (day - payment_date).days < 30
            for loan_id in loan_ids
        ]
        assert count == len(window_loan_ids)
        assert estimate == pytest.approx(len(set(window_loan_ids)), rel=0.05, abs=2)


def assert_close_to_quantiles(estimates_df, payment_rows):
    amounts_by_group = defaultdict(list)
    for row in payment_rows:
        if row["status"] == "SETTLED" and row["amount_usd"] is not None:
            month = row["payment_date"].replace(day=1)
            amounts_by_group[row["payment_channel"], month].append(row["amount_usd"])
    assert rows(estimates_df, "payment_channel", "payment_month") == sorted(
        amounts_by_group
    )
    for channel, month, count, *quantiles in estimates_df.collect():
        amounts = sorted(amounts_by_group[channel, month])
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(floor((probability - 0.005) * count), 1)
            max_rank = min(ceil((probability + 0.005) * count), count)
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_estimates_stay_within_error_bounds_on_edge_cases(
    spark, awkward_source, awkward_definitions
):
    payments_df = RawFeedTableProvider(spark, awkward_source).payments
    assert_close_to_distinct_loan_counts(
        approx_paying_loans(spark, awkward_source), payments_df
    )
    usd_payments = awkward_definitions["int_payments_currency_adjusted"].to_pylist()
    assert_close_to_quantiles(
        approx_payment_quantiles(spark, awkward_source), usd_payments
    )


def test_estimates_stay_within_error_bounds_when_sketches_are_saturated(spark):
    payments_df = spark.range(120_000).select(
        col("id").cast("string").alias("transaction_id"),
        lit("PHP").alias("currency"),
        lit("SETTLED").alias("status"),
        lit("Wallet").alias("payment_channel"),
        expr("date_add(DATE '2024-01-01', int(id % 40)) AS payment_date"),
        expr("string(hash(id) % 50000) AS loan_reference_id"),
        expr("exp(hash(id) / 1e9) AS amount_usd"),
    )
    assert_close_to_distinct_loan_counts(
        monitoring.paying_loans(payments_df), payments_df
    )
    assert_close_to_quantiles(
        monitoring.estimate_size_quantiles(payments_df), payments_df.collect()
    )
