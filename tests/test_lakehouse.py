"""Tests for lakehouse tables: overwrites, upserts and failure recovery."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerlake.lakehouse import Lakehouse, Table, TableSpec, UpdatableTable
from ledgerlake.sources.feeds import stream_feed
from ledgerlake.sources.storage import get_scratch_root, scratch_space
from ledgerlake.streaming.runner import CheckpointMismatchError
from tests.builders import write_feed_file, make_payment
from tests.compare import rows

EVENTS_SPEC = TableSpec("silver", "events", ("id",), "day")
RAW_SPEC = TableSpec("bronze", "raw")
JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))


def make_events_df(spark, *events):
    return spark.createDataFrame(list(events), "id int, day date")


def test_store_overwrites_data_and_schema(spark, lake):
    lake.store(RAW_SPEC, spark.range(3))
    assert lake.store(RAW_SPEC, spark.sql("SELECT 'x' AS name")).first().asDict() == {
        "name": "x"
    }


def test_environments_are_isolated_and_queryable_by_name(spark, tmp_path):
    root = str(tmp_path / "it's a root")
    Lakehouse(spark, root, "blue").store(RAW_SPEC, spark.range(1))
    Lakehouse(spark, root, "green").store(RAW_SPEC, spark.range(2))
    assert [spark.table(f"{env}_bronze.raw").count() for env in ("blue", "green")] == [
        1,
        2,
    ]
    with pytest.raises(ValueError, match="identifier"):
        Lakehouse(spark, root, "../blue")
    with pytest.raises(ValueError, match="the catalog has blue_bronze at"):
        Lakehouse(spark, str(tmp_path / "another root"), "blue").read(RAW_SPEC)


def test_table_missing_from_catalog_is_reregistered(spark, tmp_path):
    Lakehouse(spark, str(tmp_path), "kept").store(
        EVENTS_SPEC, make_events_df(spark, (1, JANUARY), (2, None))
    )
    spark.sql("DROP TABLE kept_silver.events")
    table = Lakehouse(spark, str(tmp_path), "kept").open_for_update(EVENTS_SPEC)
    table.upsert(make_events_df(spark, (3, JANUARY)))
    assert rows(table.read()) == [(1, JANUARY), (2, None), (3, JANUARY)]


def test_upsert_moves_row_between_partitions_without_rewriting_others(spark, lake):
    table = lake.open_for_update(EVENTS_SPEC)
    table.upsert(make_events_df(spark, (1, JANUARY), (2, FEBRUARY)))
    february_files = {path for path in table.read().inputFiles() if "=2024-02" in path}
    table.upsert(make_events_df(spark, (1, MARCH)))
    assert rows(table.read()) == [(1, MARCH), (2, FEBRUARY)]
    assert february_files and february_files <= set(table.read().inputFiles())


def test_empty_partitioned_table_accepts_later_upserts(spark, lake):
    table = lake.open_for_update(EVENTS_SPEC)
    table.upsert(make_events_df(spark))
    spark.sql(f"DROP TABLE {table.name}")
    assert rows(table.read()) == []
    table.upsert(make_events_df(spark, (1, JANUARY)))
    assert rows(table.read()) == [(1, JANUARY)]


def test_upsert_interrupted_during_publish_recovers_without_data_loss(
    spark, lake, monkeypatch
):
    lake.store(EVENTS_SPEC, make_events_df(spark, (1, JANUARY), (2, JANUARY)))

    def truncate_partition_and_fail(table, _):
        january_path = (table.folder / "partition_month=2024-01-01").path
        make_events_df(spark).write.parquet(january_path, mode="overwrite")
        raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpdatableTable, "_publish", truncate_partition_and_fail)
        lake.open_for_update(EVENTS_SPEC).upsert(make_events_df(spark, (2, FEBRUARY)))

    table = lake.open_for_update(EVENTS_SPEC)
    assert rows(table.read()) == [(1, JANUARY), (2, FEBRUARY)]
    table.upsert(make_events_df(spark, (1, MARCH)))
    assert rows(lake.open_for_update(EVENTS_SPEC).read()) == [(1, MARCH), (2, FEBRUARY)]


def test_interrupted_initial_write_is_rolled_back(spark, lake, monkeypatch):
    def write_partial_and_fail(table, df):
        Table.overwrite(table, df.filter("id = 1"))
        raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpdatableTable, "overwrite", write_partial_and_fail)
        lake.open_for_update(EVENTS_SPEC).upsert(
            make_events_df(spark, (1, JANUARY), (2, MARCH))
        )
    assert rows(lake.open_for_update(EVENTS_SPEC).read()) == []


def test_streaming_table_rejects_writes_that_would_silently_lose_rows(
    spark, lake, tmp_path
):
    write_feed_file(tmp_path, "payment_records", [make_payment()])
    stream_df = stream_feed(spark, str(tmp_path), "payment_records")
    stored_df = lake.append_stream(RAW_SPEC, stream_df)
    with pytest.raises(CheckpointMismatchError, match="no progress"):
        lake.table(RAW_SPEC).append_stream(stream_df, lake.checkpoint("another"))
    with pytest.raises(CheckpointMismatchError, match="no data"):
        lake.table(TableSpec("bronze", "other")).append_stream(
            stream_df, lake.checkpoint(RAW_SPEC.name)
        )
    with pytest.raises(CheckpointMismatchError, match="is gone"):
        lake.follow(stream_df, lake.table(TableSpec("gold", RAW_SPEC.name)), print)
    with pytest.raises(RuntimeError, match="no batch writes"):
        lake.table(RAW_SPEC).append(stored_df)


def test_stream_loads_new_file_with_old_modification_time(spark, lake, tmp_path):
    write_feed_file(tmp_path, "payment_records", [make_payment()])
    stream_df = stream_feed(spark, str(tmp_path), "payment_records")
    lake.append_stream(RAW_SPEC, stream_df)
    os.utime(write_feed_file(tmp_path, "payment_records", [make_payment()]), (1e9, 1e9))
    assert lake.append_stream(RAW_SPEC, stream_df).count() == 2


def test_scratch_space_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with scratch_space(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch.path).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
