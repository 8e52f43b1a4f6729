"""Test that revised tables, bucketed key indexes and change logs minimize writes and shuffles."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerlake.lakehouse import Lakehouse, RevisedTable, Table, TableSpec, buckets
from ledgerlake.lakehouse.table import IncompleteTableError
from ledgerlake.operators.ranking import deduplicate
from ledgerlake.sources.storage import JsonStateStore
from tests.compare import rows, find_shuffled_scans
from tests.settings import cut_off

AMOUNTS_SPEC = TableSpec(
    "gold", "amounts", ("id", "part"), revised=True, totalled="amount"
)
EVENTS_SPEC = TableSpec("silver", "events", ("id",), "day", daily=True, indexed=True)
FIRST = [(id_, 0, 10) for id_ in range(6)]


def make_amounts_df(spark, *records):
    return spark.createDataFrame(list(records), "id int, part int, amount long")


def ids(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "id int")


def make_events_df(spark, *records):
    event_rows = [(id_, date(2024, 3, day), rank) for id_, day, rank in records]
    return spark.createDataFrame(event_rows, "id int, day date, rank int")


def best(reports):
    return deduplicate(reports, ["id"], ["rank"])


@pytest.fixture
def table(spark, lake):
    lake.store(AMOUNTS_SPEC, make_amounts_df(spark, *FIRST))
    return lake.table(AMOUNTS_SPEC)


def test_revise_appends_only_changed_rows_and_tracks_totals(spark, table):
    files_before = set(table.history.read().inputFiles())
    table.revise(
        ids(spark, 0, 1, 2), make_amounts_df(spark, (0, 0, 10), (1, 0, None), (1, 1, 5))
    )
    expected = [(0, 0, 10), (1, 0, None), (1, 1, 5), *FIRST[3:]]
    assert rows(spark.sql(f"SELECT * FROM {table.name}")) == expected
    assert rows(table.read_matching(ids(spark, 1, 2))) == expected[1:3]
    assert (
        files_before < set(table.history.read().inputFiles())
        and table.history.read().count() == 9
    )
    revision = table.revision()
    assert (revision.rows, revision.values, revision.total, revision.appended_rows) == (
        6,
        5,
        45,
        3,
    )


def test_history_is_compacted_when_appended_rows_exceed_current_rows(spark, table):
    history_counts = []
    for amount in (1, 2):
        updates_df = make_amounts_df(spark, *((id_, 0, amount) for id_ in range(4)))
        table.revise(updates_df.select("id"), updates_df)
        assert table.settle()
        history_counts.append(table.history.read().count())
    assert history_counts == [10, 6] and table.revision().total == 28
    assert rows(table.read()) == rows(updates_df) + FIRST[4:]


def test_settle_rolls_back_interrupted_write_and_later_revisions(
    spark, table, monkeypatch
):
    initial_revision = table.revision()
    original_save = JsonStateStore.save
    table.revise(ids(spark, 0), make_amounts_df(spark))

    def fail_on_commit(store, state):
        if not state["is_open"]:
            raise OSError("cut off")
        original_save(store, state)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(JsonStateStore, "save", fail_on_commit)
        table.revise(ids(spark, 1), make_amounts_df(spark, (1, 7, 7)))
    with pytest.raises(RuntimeError, match="settle"):
        table.revise(ids(spark), make_amounts_df(spark))
    assert (
        table.settle(initial_revision)
        and rows(table.read()) == FIRST
        and table.revision() == initial_revision
    )
    table.overwrite(make_amounts_df(spark))
    assert not table.settle(initial_revision) and rows(table.read()) == []


def test_interrupted_compaction_recovers_from_staged_copy(spark, table, monkeypatch):
    def truncate_and_fail(history, _):
        make_amounts_df(spark).write.parquet(history.folder.path, mode="overwrite")
        raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(buckets, "MAX_FILES_PER_BUCKET", 0)
        patch.setattr(buckets.BucketedTable, "replace", truncate_and_fail)
        table.settle()
    with pytest.raises(IncompleteTableError):
        table.read()
    assert table.settle() and rows(table.read()) == FIRST


@pytest.mark.usefixtures("as_if_large")
def test_view_and_buckets_are_restored_in_new_catalog_without_shuffling_stored_rows(
    spark, tmp_path
):
    table = Lakehouse(spark, str(tmp_path / "it's here"), "revised").table(AMOUNTS_SPEC)
    table.overwrite(make_amounts_df(spark, *FIRST), computed={"amount": "amount + id"})
    spark.sql(f"DROP VIEW {table.name}")
    spark.sql(f"DROP TABLE {table.history.name}")
    assert rows(table.read(), "amount") == [(10 + id_,) for id_ in range(6)]
    assert isinstance(table, RevisedTable) and find_shuffled_scans(table.read()) == ""
    assert find_shuffled_scans(table.read_matching(ids(spark, 1))) == "Scan ExistingRDD"


@pytest.mark.usefixtures("as_if_large")
def test_merge_does_not_shuffle_key_index_and_compaction_drops_stale_keys(
    spark, lake, monkeypatch
):
    table = lake.open_for_update(EVENTS_SPEC)
    table.merge(make_events_df(spark, (1, 1, 9), (2, 1, 9)), best)
    table.merge(make_events_df(spark, (1, 2, 0)), best)
    days_df = table.days_holding(ids(spark, 1))
    assert find_shuffled_scans(days_df) == "Scan ExistingRDD" and days_df.count() == 2
    monkeypatch.setattr(buckets, "MAX_FILES_PER_BUCKET", 0)
    assert rows(table.days_holding(ids(spark, 1))) == [(date(2024, 3, 2),)]
    monkeypatch.undo()
    table.overwrite(make_events_df(spark, (1, 3, 0)))
    assert rows(table.days_holding(ids(spark, 1))) == [(date(2024, 3, 3),)]


def test_change_log_captures_net_changes_including_interrupted_writes(spark, lake):
    table = lake.open_for_update(EVENTS_SPEC)
    table.merge(make_events_df(spark, (1, 1, 9), (2, 1, 9), (3, 3, 9), (4, 4, 9)), best)
    rows_before = set(rows(table.read()))
    start_position = table.change_log().position()
    with cut_off(Table, "_append", EVENTS_SPEC):
        table.merge(make_events_df(spark, (1, 2, 5), (2, 1, 10), (5, 5, 9)), best)
    table.merge(make_events_df(spark, (1, 2, 5), (2, 1, 10), (5, 5, 9)), best)
    table.add_missing(make_events_df(spark, (5, 5, 0), (6, 6, 9)))
    table.replace_matching(ids(spark, 1, 6), make_events_df(spark, (1, 2, 1)))
    table.replace_days([date(2024, 3, 3)], make_events_df(spark))
    rows_after = set(rows(table.read()))
    expected = [(*row, -1) for row in rows_before - rows_after] + [
        (*row, 1) for row in rows_after - rows_before
    ]
    assert rows(table.change_log().since(start_position, table.read())) == sorted(
        expected
    )
    assert len(expected) == 4
    table.overwrite(make_events_df(spark))
    assert table.change_log().since(start_position, table.read()) is None
