"""Crash-safe incremental updates to date-partitioned tables.

Parquet has no MERGE, and Spark cannot overwrite files that it is reading, so the new content of
the affected partitions is staged first and then published by dynamic partition overwrite. If
publishing is interrupted, the next writer republishes the staged copy before it reads anything.
Rows that do not replace an existing row are simply appended.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct
from pyspark.sql.types import StructType

from ledgerlake.lakehouse.buckets import BucketedTable
from ledgerlake.lakehouse.changes import ChangeLog, added, compute_changes
from ledgerlake.lakehouse.table import Table, TableSpec
from ledgerlake.operators.bloom import key_hash, split_by_scope
from ledgerlake.operators.joins import fits_broadcast
from ledgerlake.operators.timeseries import collect_distinct_days, filter_by_days
from ledgerlake.sources.files import TABLE_WRITE_OPTIONS
from ledgerlake.sources.storage import (
    Folder,
    JsonStateStore,
    WorkFolder,
    cached,
    scratch_space,
)

# Merge metadata columns: whether a row differs from the stored row, and the stored row's day.
IS_CHANGED = "is_changed"
STORED_DAY = "stored_day"

_MANIFEST_FILE = "manifest.json"
_CREATING = "creating"
_RECOVERED = "recovered"
_KEYS_LISTED = "_keys_listed"

Transform = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


class UpdatableTable(Table):
    """A date-partitioned table whose updates read and rewrite only the affected partitions.

    Every update creates the table if it does not exist.
    """

    def __init__(self, spec: TableSpec, namespace: str, layer_folder: Folder) -> None:
        if not spec.dated_by:
            raise ValueError(
                f"{spec.name} has no date partitions and can only be replaced"
            )
        super().__init__(spec, namespace, layer_folder)
        self._key_days = BucketedTable(
            f"{self.name}_keys", layer_folder / "_keys" / spec.name, "hash"
        )
        # These two and the key index marker live in the table folder, so an overwrite clears them.
        self._inputs = JsonStateStore(self.folder / "_inputs")
        self._changes = ChangeLog(self.folder / "_changes")

    def change_log(self) -> ChangeLog:
        """Return the log of rows deleted from and inserted into the table."""
        if not self.spec.indexed:
            raise ValueError(
                f"{self.name} takes plain appends, which no log would show"
            )
        return self._changes

    def days_holding(self, scope: DataFrame) -> DataFrame:
        """Return each ``day`` that may contain stored rows matching ``scope``."""
        if self.spec.dated_by in scope.columns:
            return scope.select(self.spec.day(scope).alias("day"))
        if self.spec.indexed and tuple(scope.columns) == self.spec.key:
            entries = self._key_list().read()
        else:
            entries = self._entries(self.read(), scope.columns)
        return entries.join(
            scope.select(_hash_column(scope.columns)), "hash", "left_semi"
        ).drop("hash")

    def read_matching(self, scope: DataFrame) -> DataFrame:
        """Read the stored rows that match ``scope`` on all its columns, pruning by day."""
        days = collect_distinct_days(self.days_holding(scope), col("day"))
        return _filter_to_scope(self.read_days(days), scope)

    def merge(self, df: DataFrame, deduplicate: Transform) -> None:
        """Merge new rows into the table; ``deduplicate`` reduces rows to one per key."""
        if not self._create_if_missing(deduplicate(df)):
            with self.merging(df, deduplicate):
                pass

    @contextmanager
    def merging(self, df: DataFrame, deduplicate: Transform) -> Iterator[DataFrame]:
        """Like :meth:`merge`, but first yield the merged row for each key in ``df``.

        The rows include ``IS_CHANGED`` and ``STORED_DAY``. The table is updated only after the
        block exits, so anything derived from the diff is recomputed if the block is interrupted.
        """
        self.recover()
        with scratch_space(self.spark) as scratch, cached(deduplicate(df)) as df:
            if not self.exists():
                yield df.withColumns(
                    {IS_CHANGED: lit(True), STORED_DAY: lit(None).cast("date")}
                )
                self._create_if_missing(df)
                return
            key = list(self.spec.key)
            with cached(self.read_matching(df.select(key))) as stored:
                values = struct(*stored.columns)
                previous = stored.select(
                    struct(*key).alias("_key"),
                    values.alias("_values"),
                    self.spec.day(stored).alias(STORED_DAY),
                )
                is_changed = (~values.eqNullSafe(col("_values"))).alias(IS_CHANGED)
                merged = scratch.keep(
                    deduplicate(stored.unionByName(df))
                    .join(previous, struct(*key) == col("_key"), "left")
                    .select(*stored.columns, is_changed, STORED_DAY, "_values")
                )
            yield merged.drop("_values")
            changed = merged.filter(IS_CHANGED)
            replaced = changed.filter(col("_values").isNotNull()).select("_values.*")
            with self._changes.recording(replaced, changed.select(*stored.columns)):
                self._apply(changed.drop(IS_CHANGED, "_values"))

    def _apply(self, changed: DataFrame) -> None:
        """Rewrite the old and new partitions of updated rows, and append the remaining rows."""
        updates = changed.filter(col(STORED_DAY).isNotNull())
        df = changed.drop(STORED_DAY)
        days = collect_distinct_days(
            updates, explode(array(self.spec.day(df), STORED_DAY))
        )
        partition = self.spec.partition(df)
        affected = set(map(self.spec.partition_of, days))
        to_rewrite, to_append = (
            filter_by_days(df, partition, affected, keep) for keep in (True, False)
        )
        keys = updates.select(*self.spec.key)
        self._list_keys(df)
        self._rewrite(days, lambda stored: self._swapped(stored, keys, to_rewrite))
        if not to_append.isEmpty():
            self._append(to_append)

    def add_missing(self, df: DataFrame) -> None:
        """Append rows with new keys, leaving stored rows unchanged. Expects one row per key."""
        if self._create_if_missing(df):
            return
        with scratch_space(self.spark) as scratch, cached(df):
            existing_keys = self.read_matching(df.select(*self.spec.key)).select(
                *self.spec.key
            )
            missing = scratch.keep(_null_safe_join(df, existing_keys, "left_anti"))
            with self._changes.recording(missing.limit(0), missing):
                self._list_keys(missing)
                self._append(missing)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any stored rows with the same keys."""
        self.replace_matching(df.select(*self.spec.key), df)

    def replace_matching(self, scope: DataFrame, df: DataFrame) -> None:
        """Delete the stored rows that match ``scope`` on all its columns, and insert ``df``."""
        if self._create_if_missing(df):
            return
        with cached(df):
            days = self._days_touched(scope, df)
            replaced = _filter_to_scope(self.read_days(days), scope)
            with self._changes.recording(replaced, df):
                self._replace(days, scope, df)

    def mirror(self, df: DataFrame) -> None:
        """Sync the table to match ``df`` exactly, rewriting only the partitions that differ."""
        if self.is_incomplete():
            self.overwrite(df)
        elif not self._create_if_missing(df):
            with scratch_space(self.spark) as scratch:
                changes = scratch.keep(compute_changes(self.read(), df))
                self.replace_matching(changes.select(*self.spec.key), added(changes))

    def _days_touched(self, scope: DataFrame, df: DataFrame) -> list[date]:
        days_df = self.days_holding(scope).union(df.select(self.spec.day(df)))
        return collect_distinct_days(days_df, col("day"))

    def _replace(self, days: Collection[date], scope: DataFrame, df: DataFrame) -> None:
        self._list_keys(df)
        self._rewrite(days, lambda stored: self._swapped(stored, scope, df))

    def _swapped(self, stored: DataFrame, scope: DataFrame, df: DataFrame) -> DataFrame:
        """Replace the stored rows in ``scope`` with ``df``. Most other rows avoid a shuffle."""
        if fits_broadcast(scope):
            return self.placed(df, in_place=_null_safe_join(stored, scope, "left_anti"))
        candidates, unmatched = split_by_scope(stored, scope)
        return self.placed(
            _null_safe_join(candidates, scope, "left_anti").unionByName(df),
            in_place=unmatched,
        )

    def _replay(self, changes: DataFrame) -> None:
        scope = changes.select(*self.spec.key)
        inserts = added(changes)
        self._replace(self._days_touched(scope, inserts), scope, inserts)

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite the given days with ``df``, whose rows must all fall on those days."""
        if self._create_if_missing(df):
            return
        day = self.spec.day(df)
        with self._changes.recording(self.read_days(days), df):
            self._list_keys(df)
            self._rewrite(
                days,
                lambda stored: filter_by_days(
                    stored, day, days, keep=False
                ).unionByName(df),
            )

    @contextmanager
    def catching_up(self, versions: Mapping[date, str]) -> Iterator[list[date] | None]:
        """Yield the days whose input has changed since the last successful run.

        ``versions`` maps each day to its input version, as :meth:`Table.versions` does. Yields None
        if the table's state is unknown, in which case the caller must do a full refresh.
        """
        current = {day.isoformat(): version for day, version in versions.items()}
        previous = self._inputs.read()
        if previous is not None and not self.is_incomplete():
            stale = sorted(
                day
                for day in current | previous
                if current.get(day) != previous.get(day)
            )
            # Invalidate these days' versions so they stay stale until the block completes.
            self._inputs.save(current | dict.fromkeys(stale, ""))
            yield [date.fromisoformat(day) for day in stale]
        else:
            yield None
        self._inputs.save(current)

    def recover(self) -> None:
        """Complete an interrupted update, or roll back an interrupted initial write."""
        for name in self._staging.names():
            staging_dir = self._staging / name
            if staging_dir.has_file(_RECOVERED):
                continue
            _log.warning("recovering %s from an interrupted write", self.name)
            if staging_dir.has_file(_MANIFEST_FILE):
                self._publish(staging_dir)
            elif staging_dir.has_file(_CREATING) and self.exists():
                self._write_all(self.spark.createDataFrame([], self.read().schema))
            staging_dir.write_text(_RECOVERED, "")
        if not self.is_incomplete():
            self._changes.complete(self._replay)

    def _create_if_missing(self, df: DataFrame) -> bool:
        self.recover()
        self._require_complete()
        if self.exists():
            return False
        # There is no existing data to protect, so write directly to the table without staging.
        marker_dir = WorkFolder(self._staging, "creation")
        marker_dir.write_text(_CREATING, "")
        self.overwrite(df)
        if self.spec.indexed:
            self._key_list()
        marker_dir.remove()
        return True

    def _entries(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        return df.select(_hash_column(columns), self.spec.day(df).alias("day"))

    def _key_list(self) -> BucketedTable:
        """Return the key-to-day index, rebuilding it if it is stale or fragmented by appends."""
        is_indexed = self.folder.has_file(_KEYS_LISTED)
        if (
            not (is_indexed and self._key_days.exists())
            or self._key_days.is_fragmented()
        ):
            self._list_all_keys(self.read())
        if not is_indexed:
            self.folder.write_text(_KEYS_LISTED, "")
        return self._key_days

    def _list_all_keys(self, df: DataFrame) -> None:
        self._key_days.replace(
            self._key_days.deal(self._entries(df, self.spec.key), anew=True)
        )

    def _list_keys(self, incoming: DataFrame) -> None:
        """Add rows that are about to be written to the key index, if the table is indexed.

        Stale entries remain until the index is rebuilt. Each one only causes a reader to scan an
        extra day.
        """
        if self.spec.indexed:
            key_index = self._key_list()
            key_index.append(key_index.deal(self._entries(incoming, self.spec.key)))

    def _rewrite(self, days: Collection[date], transform: Transform) -> None:
        partitions = sorted({self.spec.partition_of(day) for day in days})
        if not partitions:
            return
        _log.info("rewriting %d partitions of %s", len(partitions), self.name)
        updated = transform(self.read_partitions(partitions))
        staging_dir = WorkFolder(self._staging, "change")
        self._writer(updated).save((staging_dir / "rows").path)
        manifest = {
            "partitions": [self.spec.folder_of(partition) for partition in partitions],
            "schema": self._with_partition(updated).schema.jsonValue(),
        }
        staging_dir.write_text(_MANIFEST_FILE, json.dumps(manifest))
        self._publish(staging_dir)
        staging_dir.remove(first=_MANIFEST_FILE)

    def _publish(self, staging_dir: Folder) -> None:
        manifest = json.loads(staging_dir.read_text(_MANIFEST_FILE))
        partition_col = self.spec.partition_column
        schema = StructType.fromJson(manifest["schema"])
        df = self.spark.read.schema(schema).parquet((staging_dir / "rows").path)
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            partition_col
        )
        writer.options(**TABLE_WRITE_OPTIONS).parquet(
            self.folder.path, mode="overwrite"
        )
        # Dynamic overwrite skips partitions that end up empty, so clear them explicitly.
        for emptied in set(manifest["partitions"]) - set(
            (staging_dir / "rows").names()
        ):
            df.drop(partition_col).limit(0).write.parquet(
                (self.folder / emptied).path, mode="overwrite"
            )
        self._attach()
        self._rescan()


def _hash_column(columns: Collection[str]) -> Column:
    # Only hashes are stored and shuffled. A collision just causes an extra day to be read.
    return key_hash(columns).alias("hash")


def _filter_to_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the rows that match ``scope``, dropping most other rows before any shuffle."""
    candidates = df if fits_broadcast(scope) else split_by_scope(df, scope)[0]
    return _null_safe_join(candidates, scope, "left_semi")


def _null_safe_join(df: DataFrame, scope: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``scope``, using null-safe equality."""
    renamed_scope = scope.toDF(*(f"_{name}" for name in scope.columns))
    conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in scope.columns]
    return df.join(renamed_scope, conditions, how)
