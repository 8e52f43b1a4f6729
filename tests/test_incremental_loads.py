"""Tests that incremental loads touch only affected partitions and recover without data loss."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerlake import daily_run
from ledgerlake.lakehouse import Table, UpdatableTable, tables
from ledgerlake.lakehouse.table import IncompleteTableError
from ledgerlake.marts import pipeline as marts
from ledgerlake.operators.quality import KeyViolation
from ledgerlake.payments.pipeline import SILVER_LOAD
from ledgerlake.sources.feeds import stream_feed
from ledgerlake.streaming.balances import track_balances
from ledgerlake.streaming.pending import track_pending
from tests.builders import (
    write_feed_file,
    make_feed_df,
    make_loan,
    make_clean_loans_df,
    make_payment,
    make_quote_response,
    utc,
    write_source,
)
from tests.compare import rows
from tests.settings import cut_off


def make_daily_payment(day, landed=None, **fields):
    """Build a payment for the given day of March 2024, landing the next day by default."""
    fields.setdefault("transaction_id", f"T{day}")
    landed_at = utc(f"2024-03-{landed or day + 1:02}")
    return make_payment(at=f"2024-03-{day:02} 10:00:00", landed_at=landed_at, **fields)


PAYMENT_HISTORY = [make_daily_payment(day) for day in range(1, 7)]


def ingest(lake, records):
    return SILVER_LOAD.ingest(
        lake, make_feed_df(lake.spark, "payment_records", records)
    )


def get_partition_days(paths):
    return {int(path.rsplit("/", 2)[1][-2:]) for path in paths}


@pytest.fixture
def days_read(monkeypatch):
    """Record which March partitions are read, as days of the month keyed by table name."""
    days_by_table = {}
    original_read = Table.read_partitions

    def spy_read_partitions(table, partitions):
        days_by_table.setdefault(table.spec.name, set()).update(
            d.day for d in partitions if d.month == 3
        )
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read_partitions", spy_read_partitions)
    return days_by_table


def test_ingest_rewrites_only_partitions_with_replaced_rows(lake, days_read):
    files_before = set(ingest(lake, PAYMENT_HISTORY).inputFiles())
    batch = [
        PAYMENT_HISTORY[0],
        make_daily_payment(2, landed=8, status="PENDING"),
        make_daily_payment(4, landed=8, transaction_id="T3", amount="5"),
        make_daily_payment(5, landed=8, transaction_id="LATE"),
        make_daily_payment(7),
    ]
    silver_df = ingest(lake, batch)
    files_after = set(silver_df.inputFiles())
    assert get_partition_days(files_before - files_after) == {
        3,
        4,
    } and get_partition_days(files_after - files_before) == {3, 4, 5, 7}
    assert days_read["payments_silver"] == {1, 2, 3, 4}
    assert [
        (txn_id, payment_date.day)
        for txn_id, payment_date in rows(silver_df, "transaction_id", "payment_date")
    ] == [
        ("LATE", 5),
        *((f"T{day}", 4 if day == 3 else day) for day in range(1, 8)),
    ]
    assert set(ingest(lake, batch).inputFiles()) == files_after


def test_merge_recovers_from_failure_between_rewrite_and_append(lake):
    ingest(lake, PAYMENT_HISTORY[:2])
    with cut_off(Table, "_append", tables.PAYMENTS_SILVER):
        ingest(
            lake, [make_daily_payment(3, transaction_id="T1"), make_daily_payment(4)]
        )
    actual = rows(SILVER_LOAD.run(lake), "transaction_id", "payment_date")
    assert [(txn_id, payment_date.day) for txn_id, payment_date in actual] == [
        ("T1", 3),
        ("T2", 2),
        ("T4", 4),
    ]


def test_next_load_completes_rebuild_interrupted_after_delete(lake, monkeypatch):
    ingest(lake, PAYMENT_HISTORY)
    original_write_all = Table._write_all

    def truncate_and_fail(table, df):
        original_write_all(table, df.limit(0))
        if table.spec == tables.PAYMENTS_SILVER:
            raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_write_all", truncate_and_fail)
        SILVER_LOAD.rebuild(lake)
    with pytest.raises(IncompleteTableError):
        lake.read(tables.PAYMENTS_SILVER)
    with pytest.raises(IncompleteTableError):
        SILVER_LOAD.merge(
            lake, make_feed_df(lake.spark, "payment_records", [make_daily_payment(7)])
        )
    assert ingest(lake, [make_daily_payment(7)]).count() == 7


def test_key_violation_leaves_published_mart_unchanged(spark, lake):
    valid_df = spark.sql("SELECT 'PHP' AS currency")
    marts.publish(lake, tables.DIM_CURRENCY, valid_df)
    with pytest.raises(KeyViolation):
        marts.publish(lake, tables.DIM_CURRENCY, valid_df.union(valid_df))
    assert rows(lake.read(tables.DIM_CURRENCY)) == [("PHP",)]


def test_daily_run_converts_only_partitions_with_new_payments_or_rates(
    spark, lake, tmp_path
):
    quotes = [make_quote_response(f"2024-03-0{day}", {"PHP": 50}) for day in (1, 3)]
    source = write_source(
        tmp_path, payment_records=PAYMENT_HISTORY, fx_responses=quotes
    )
    spark.sql("SELECT 'real' AS environment").createOrReplaceTempView("stg_payments")
    daily_run.run(lake, source, date(2024, 3, 6))
    files_before = set(lake.read(tables.PAYMENTS_CURRENCY_ADJUSTED).inputFiles())

    write_feed_file(
        source,
        "fx_responses",
        [make_quote_response("2024-03-02", {"PHP": 40}, fetched_at="2024-03-08")],
    )
    write_feed_file(
        source, "payment_records", [make_daily_payment(7, transaction_id="T5")]
    )
    daily_run.run(lake, source, date(2024, 3, 7))
    converted_df = lake.read(tables.PAYMENTS_CURRENCY_ADJUSTED)
    assert get_partition_days(files_before & set(converted_df.inputFiles())) == {
        1,
        3,
        4,
        6,
    }
    expected = [
        (date(2024, 3, day), 10 if day == 2 else 8) for day in (1, 2, 3, 4, 6, 7)
    ]
    assert rows(converted_df, "payment_date", "amount_usd") == expected
    assert (
        rows(lake.read(tables.FCT_SETTLEMENTS), "payment_date", "settled_usd")
        == expected
    )
    # A run in a test environment must not replace the session's unprefixed temp views.
    assert rows(spark.table("stg_payments")) == [("real",)]


def test_streams_read_only_partitions_affected_by_batch(
    spark, lake, tmp_path, days_read
):
    loans_df = make_clean_loans_df(spark, make_loan(term_months=12))
    pending_payment = make_daily_payment(5, transaction_id="W", status="PENDING")
    for records in (
        [*PAYMENT_HISTORY, pending_payment],
        [make_daily_payment(2, landed=20, status="FAILED"), make_daily_payment(19)],
    ):
        write_feed_file(tmp_path, "payment_records", records)
        stream_df = stream_feed(spark, str(tmp_path), "payment_records")
        balances_df = track_balances(lake, stream_df, loans_df)
        pending_df = track_pending(lake, stream_df)
    assert rows(balances_df, "credits", "paid", "outstanding") == [(6, 2400, 2400)]
    assert rows(pending_df, "transaction_id", "outcome") == [("W", "stuck")]
    assert days_read["payment_winners"] == {2, 19}
    assert days_read["payment_progress"] == {3, 7, 20}


def test_balances_do_not_double_count_after_failed_payment_winners_write(
    spark, lake, tmp_path
):
    def run_batch(*records):
        write_feed_file(tmp_path, "payment_records", records)
        stream_df = stream_feed(spark, str(tmp_path), "payment_records")
        return track_balances(lake, stream_df, make_clean_loans_df(spark, make_loan()))

    run_batch(make_daily_payment(1), make_daily_payment(2))
    with cut_off(UpdatableTable, "_apply", tables.PAYMENT_WINNERS):
        run_batch(make_daily_payment(3, transaction_id="T1", amount="5"))
    assert rows(run_batch(), "credits", "paid") == [(2, 405)]
