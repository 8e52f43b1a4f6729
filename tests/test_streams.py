"""Test that streaming results are correct regardless of batching, restarts and replays."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from ledgerlake.book import RawFeedTableProvider
from ledgerlake.lakehouse import Lakehouse, RevisedTable, Table, tables
from ledgerlake.sources.feeds import stream_feed
from ledgerlake.sources.files import BATCH_BYTES_SETTING
from ledgerlake.streaming.balances import track_balances
from ledgerlake.streaming.channel_health import track_channel_health
from ledgerlake.streaming.daily_rates import track_daily_ranges
from ledgerlake.streaming.deduplication import track_payment_reports
from ledgerlake.streaming.first_payment import track_first_payments
from ledgerlake.streaming.pending import track_pending
from ledgerlake.streaming.retry_sessions import track_sessions
from tests.awkward import awkward_feeds
from tests.builders import (
    write_feed_file,
    make_loan,
    make_clean_loans_df,
    make_payment,
    utc,
)
from tests.compare import assert_tables_equal, rows
from tests.settings import cut_off, run_concurrently, session_settings

TRACKERS = {
    "stream_payment_dedup": (track_payment_reports, ["payment_records"]),
    "stream_fx_daily_rates": (track_daily_ranges, ["fx_responses"]),
    "stream_channel_health": (track_channel_health, ["payment_records"]),
    "stream_loan_balances": (track_balances, ["payment_records"]),
    "stream_pending_timeouts": (track_pending, ["payment_records"]),
    "stream_retry_sessions": (track_sessions, ["payment_records"]),
    "stream_first_payment": (track_first_payments, ["loan_records", "payment_records"]),
}


def delete_last_checkpoint_commit(lake):
    """Delete the latest commit to simulate a crash between writing and committing a batch."""
    (commits_dir,) = Path(urlparse(lake.folder.path).path).glob("checkpoints/*/commits")
    last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def replayed(request, spark, tmp_path_factory, awkward_source):
    def run_three_batches_with_replay(name):
        lake = Lakehouse(spark)
        source = str(tmp_path_factory.mktemp(name, numbered=False))
        tracker, feeds = TRACKERS[name]
        static_dfs = (
            [RawFeedTableProvider(spark, awkward_source).loans]
            if tracker is track_balances
            else []
        )
        for batch_index, batch_slice in enumerate(
            (slice(0, -40), slice(-40, -10), slice(-10, None))
        ):
            for feed in feeds:
                write_feed_file(source, feed, records_by_feed[feed][batch_slice])
            result_df = tracker(
                lake, *(stream_feed(spark, source, feed) for feed in feeds), *static_dfs
            )
            if batch_index == 1:
                delete_last_checkpoint_commit(lake)
        return result_df

    records_by_feed = awkward_feeds()
    return run_concurrently(request, run_three_batches_with_replay)


@pytest.mark.parametrize("name", TRACKERS)
def test_out_of_order_batches_with_replay_match_sql_reference(
    name, replayed, awkward_definitions
):
    assert_tables_equal(replayed[name].result(), awkward_definitions[name])


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes payment records to the feed and returns its stream."""

    def write_and_stream(*records):
        write_feed_file(tmp_path, "payment_records", records)
        return stream_feed(spark, str(tmp_path), "payment_records")

    return write_and_stream


def test_late_event_merges_two_sessions_across_month_boundary(lake, arrive):
    timestamps = ["2024-01-31 23:00:00", "2024-01-31 23:30:00", "2024-02-01 00:30:00"]
    sessions_df = track_sessions(
        lake, arrive(*(make_payment(at=timestamp) for timestamp in timestamps))
    )
    assert rows(sessions_df, "attempts") == [(1,), (2,)]
    merged_df = track_sessions(
        lake, arrive(make_payment(at="2024-02-01 00:00:00", status="FAILED"))
    )
    assert rows(merged_df, "attempts", "failed_attempts") == [(4, 1)]


def test_reversing_the_only_credit_removes_balance_row(spark, lake, arrive):
    loans_df = make_clean_loans_df(spark, make_loan())
    balances_df = track_balances(
        lake, arrive(make_payment(transaction_id="T")), loans_df
    )
    assert rows(balances_df, "paid", "outstanding") == [(400, 800)]
    reversal = make_payment(
        transaction_id="T", status="FAILED", landed_at=utc("2024-03-09")
    )
    assert rows(track_balances(lake, arrive(reversal), loans_df)) == []


def test_pending_payment_times_out_when_other_events_arrive_after_deadline(
    lake, arrive
):
    stream_at_deadline = arrive(
        make_payment(status="PENDING"), make_payment(landed_at=utc("2024-03-04"))
    )
    assert rows(track_pending(lake, stream_at_deadline), "outcome") == [("waiting",)]
    stream_after_deadline = arrive(
        make_payment(landed_at=utc("2024-03-04 00:00:00.000001"))
    )
    assert rows(track_pending(lake, stream_after_deadline), "outcome") == [("stuck",)]


def test_micro_batch_writes_only_changed_balances(spark, lake, arrive):
    loans_df = make_clean_loans_df(spark, *(make_loan(f"L{i}") for i in range(20)))
    initial_payments = [make_payment(loan_reference_id=f"L{i}") for i in range(20)]
    track_balances(lake, arrive(*initial_payments), loans_df)
    with cut_off(RevisedTable, "revise", tables.LOAN_BALANCES):
        track_balances(
            lake,
            arrive(initial_payments[0], make_payment(at="2024-03-05 10:00:00")),
            loans_df,
        )
    balances_df = track_balances(lake, arrive(), loans_df)
    assert rows(balances_df.filter("credits > 1"), "loan_id", "paid") == [("L1", 800)]
    for spec in (tables.LOAN_BALANCES, tables.LOAN_SUBTOTALS):
        assert lake.table(spec).history.read().count() == 21


def test_backlog_is_processed_in_batches_and_restart_replays_only_failed_batch(
    spark, lake, tmp_path
):
    file_sizes = [
        write_feed_file(tmp_path, "payment_records", [make_payment()]).stat().st_size
        for _ in range(6)
    ]
    bronze_table = lake.table(tables.PAYMENTS_BRONZE)
    target_table = lake.table(tables.PAYMENT_REPORTS)
    batches = []

    def process_batch(batch_df):
        batches.append(rows(batch_df, "transaction_id"))
        if len(batches) == 3:
            raise OSError("killed")
        target_table.append(batch_df)

    with session_settings(spark, {BATCH_BYTES_SETTING: str(2 * max(file_sizes))}):
        lake.append_stream(
            bronze_table.spec, stream_feed(spark, str(tmp_path), "payment_records")
        )
    assert (lake.checkpoint(bronze_table.spec.name) / "commits").names() == [
        "0",
        "1",
        "2",
    ]
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        with pytest.raises(Exception, match="killed"):
            lake.follow(bronze_table.read_stream(), target_table, process_batch)
        assert rows(
            lake.follow(bronze_table.read_stream(), target_table, process_batch)
        ) == rows(bronze_table.read())
    assert batches[2] == batches[3] and sum(map(len, batches)) == 6 + len(batches[2])
