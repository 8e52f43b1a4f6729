"""Parquet tables registered in the Spark catalog."""

from __future__ import annotations

import hashlib
import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, col, lit, trunc
from pyspark.sql.types import DateType

from ledgerlake.functions.dates import END_OF_TIME, utc_date
from ledgerlake.operators.timeseries import filter_by_days
from ledgerlake.sources.files import (
    TABLE_WRITE_OPTIONS,
    configure_append,
    build_stream_reader,
)
from ledgerlake.sources.storage import Folder, JsonStateStore, WorkFolder
from ledgerlake.streaming.runner import (
    CheckpointMismatchError,
    drain_stream,
    drain_to_files,
    validate_checkpoint,
)

_MONTH, _DAY = "partition_month", "partition_day"
_REPLACING, _FINISHED = "replacing", "finished"
_COPIED_FILE = "copied.json"

_log = logging.getLogger(__name__)


class IncompleteTableError(CheckpointMismatchError):
    """Raised when a table overwrite is in progress or was interrupted."""


@dataclass(frozen=True)
class TableSpec:
    """A table's location, key and storage layout.

    ``dated_by`` partitions the table by the UTC month of that date or timestamp column, or by day
    if ``daily`` is set. Rows with a null date go to a separate partition. ``arrives_dated`` means
    the input is already clustered by partition, so writes need no shuffle. An ``indexed`` table
    maintains a narrow key-to-date index, so a merge can locate existing rows without a full scan.

    A ``revised`` table is merge-on-read and is not partitioned by date. It incrementally maintains
    its row count and the sum of its ``totalled`` column. An ``erasable`` table ingests streams
    through batch appends instead of a file sink and its metadata log, so it can be rewritten.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    daily: bool = False
    arrives_dated: bool = False
    indexed: bool = False
    revised: bool = False
    totalled: str | None = None
    erasable: bool = False

    @property
    def partition_column(self) -> str | None:
        """The name of the partition column, which is hidden from readers."""
        return self.dated_by and (_DAY if self.daily else _MONTH)

    def written_once(self) -> TableSpec:
        """Return a spec with a simpler layout and fewer files, for write-once trial tables."""
        return replace(self, daily=False, revised=False)

    def partition_of(self, day: date) -> date:
        """Return the partition value for a date."""
        return day if self.daily else day.replace(day=1)

    def folder_of(self, day: date) -> str:
        """Return the partition directory name for a date."""
        return f"{self.partition_column}={self.partition_of(day)}"

    def day(self, rows: DataFrame) -> Column:
        """Return an expression for each row's UTC date, with nulls mapped to ``END_OF_TIME``."""
        date_col = col(self.dated_by)
        if not isinstance(rows.schema[self.dated_by].dataType, DateType):
            date_col = utc_date(date_col)
        return coalesce(date_col, lit(END_OF_TIME))

    def partition(self, rows: DataFrame) -> Column:
        """Return an expression for each row's partition value."""
        return self.day(rows) if self.daily else trunc(self.day(rows), "month")


class Table:
    """Reads and writes a single table. Concurrent writers are not supported."""

    def __init__(self, spec: TableSpec, namespace: str, layer_dir: Folder) -> None:
        self.spec = spec
        self.spark = layer_dir.spark
        self.name = f"{namespace}.{spec.name}"
        self.folder = layer_dir / spec.name
        self._replacements = layer_dir / "_replacing" / spec.name
        self._staging = layer_dir / "_staging" / spec.name

    def exists(self) -> bool:
        """Return whether the table has been written."""
        self._attach()
        return self.spark.catalog.tableExists(self.name)

    def is_incomplete(self) -> bool:
        """Return whether an overwrite is unfinished, leaving the table unusable until rebuilt."""
        return bool(self._open_replacements())

    def read(self) -> DataFrame:
        """Read all rows, without the partition column."""
        return self._scan().drop(_MONTH, _DAY)

    def read_partitions(self, partitions: Collection[date]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        partition_col = self.spec.partition_column
        return filter_by_days(self._scan(), col(partition_col), partitions).drop(
            partition_col
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given dates, using partition pruning."""
        df = self.read_partitions({self.spec.partition_of(day) for day in days})
        return df if self.spec.daily else filter_by_days(df, self.spec.day(df), days)

    def read_since(self, start_date: date) -> DataFrame:
        """Read the rows dated on or after ``start_date``, using partition pruning."""
        df = self._scan().filter(
            col(self.spec.partition_column) >= self.spec.partition_of(start_date)
        )
        return df.filter(self.spec.day(df) >= start_date).drop(_MONTH, _DAY)

    def read_stream(self) -> DataFrame:
        """Read an append-only table as a streaming DataFrame."""
        self._attach()
        return build_stream_reader(self.spark).table(self.name).drop(_MONTH, _DAY)

    def partitions(self) -> list[date]:
        """List the partition values in order. Monthly partitions use the first day of the month."""
        parsed_names = (name.partition("=") for name in self.folder.names())
        partition_col = self.spec.partition_column
        return [
            date.fromisoformat(value)
            for name, _, value in parsed_names
            if name == partition_col
        ]

    def versions(self) -> dict[date, str]:
        """Return a fingerprint per partition for change detection, without scanning any data.

        The fingerprint is a hash of the partition's file names, which are unique to each write.
        """
        digests = defaultdict(hashlib.sha256)
        for path in sorted(self._scan().inputFiles()):
            partition_dir, file_name = unquote(path).rsplit("/", 2)[1:]
            digests[date.fromisoformat(partition_dir.partition("=")[2])].update(
                file_name.encode()
            )
        return {day: digest.hexdigest()[:16] for day, digest in digests.items()}

    def placed(self, rows: DataFrame, in_place: DataFrame) -> DataFrame:
        """Union both DataFrames for a partitioned write, shuffling only ``rows``.

        ``in_place`` must already be clustered by partition, e.g. read from a table with this layout.
        """
        return self._with_partition(in_place).unionByName(self._dealt(rows))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema.

        Existing data is deleted first, so the table is marked incomplete until the write finishes.
        This prevents readers from mistaking partial output for the full table after a failure.
        """
        self._refuse_stream_output()
        with self._replacing():
            self._write_all(rows)

    def rewrite(self, rows: DataFrame, **metadata: object) -> None:
        """Overwrite the table with rows derived from it, using a staging copy.

        If interrupted, :meth:`finish_rewrite` recovers from the staging copy, so no data is lost.
        """
        staging_dir = WorkFolder(self._staging, "copy")
        rows.write.parquet((staging_dir / "rows").path)
        staging_dir.write_text(_COPIED_FILE, json.dumps(metadata))
        self._restore(staging_dir)
        staging_dir.remove(first=_COPIED_FILE)

    def finish_rewrite(self) -> None:
        """Complete a rewrite that was interrupted after it started deleting the existing data."""
        for staging_dir in self.leftovers():
            if staging_dir.has_file(_COPIED_FILE) and not staging_dir.has_file(
                _FINISHED
            ):
                if self.is_incomplete() or not self.exists():
                    self._restore(staging_dir)
                staging_dir.write_text(_FINISHED, "")

    def leftovers(self) -> list[Folder]:
        """List staging directories of interrupted writes. Later runs use but never delete them."""
        return [self._staging / name for name in self._staging.names()]

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        if self.spec.indexed:
            raise ValueError(
                f"{self.name} lists its keys, so rows must be merged into it"
            )
        self._require_complete()
        if self.exists():
            self._append(rows)
        else:
            self.overwrite(rows)

    def append_stream(self, stream_df: DataFrame, checkpoint: Folder) -> None:
        """Append a stream's new rows since the checkpoint, with exactly-once semantics.

        For a date-partitioned table, rows are written directly to their partitions without a shuffle.
        """
        if self.spec.erasable:
            self._append_batches(stream_df, checkpoint)
            return
        partition_col = self.spec.partition_column
        writer = stream_df.writeStream
        if partition_col:
            writer = self._with_partition(stream_df).writeStream.partitionBy(
                partition_col
            )
        writer = writer.format("parquet").options(**TABLE_WRITE_OPTIONS)
        drain_to_files(writer, self.folder, checkpoint, self.name)
        self.spark.catalog.refreshTable(self.name)

    def _append_batches(self, stream_df: DataFrame, checkpoint: Folder) -> None:
        """Append micro-batches idempotently with ``foreachBatch``.

        A replayed batch has the same ``ingestion_timestamp``, so only its missing rows are appended.
        """
        batch_state = JsonStateStore(checkpoint / "begun")

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_state.read() == {"batch": batch_id} and self.exists():
                ingestion_ts_df = batch_df.select("ingestion_timestamp").limit(1)
                existing_df = self.read().join(
                    ingestion_ts_df, "ingestion_timestamp", "left_semi"
                )
                batch_df = batch_df.exceptAll(existing_df.select(batch_df.columns))
            batch_state.save({"batch": batch_id})
            self.append(batch_df)

        self.finish_rewrite()
        # An empty stream leaves an empty table and no checkpoint progress, a valid starting state.
        if batch_state.read() or (self.exists() and not self.read().isEmpty()):
            validate_checkpoint(self.folder, checkpoint, self.exists())
        drain_stream(stream_df.writeStream.foreachBatch(append_batch), checkpoint)
        if not self.exists():
            self.overwrite(self.spark.createDataFrame([], stream_df.schema))

    def _restore(self, staging_dir: Folder) -> None:
        staged_df = self.spark.read.parquet((staging_dir / "rows").path)
        self._write_copy(staged_df, **json.loads(staging_dir.read_text(_COPIED_FILE)))

    def _write_copy(self, rows: DataFrame) -> None:
        self.overwrite(rows)

    @contextmanager
    def _replacing(self) -> Iterator[None]:
        _log.info("replacing %s", self.name)
        marker = WorkFolder(self._replacements, "replacement")
        if self.folder.has_data():
            marker.write_text(_REPLACING, "")
        yield
        marker.remove()
        for stale_marker in self._open_replacements():
            stale_marker.write_text(_FINISHED, "")

    def _write_all(self, rows: DataFrame) -> None:
        writer = self._writer(rows).option("partitionOverwriteMode", "static")
        writer.saveAsTable(self.name, mode="overwrite", path=self.folder.path)
        if self.spec.dated_by and not self.folder.has_data():
            # An empty write creates no partitions, but later sessions need a file to infer the schema.
            empty_df = rows.drop(self.spec.partition_column).limit(0)
            empty_df.write.parquet(
                (self.folder / self.spec.folder_of(END_OF_TIME)).path
            )
        self.spark.catalog.refreshTable(self.name)

    def _append(self, rows: DataFrame) -> None:
        self._refuse_stream_output()
        configure_append(self._writer(rows.select(*self.read().columns))).save(
            self.folder.path
        )
        self._rescan()

    def _open_replacements(self) -> list[Folder]:
        markers = (self._replacements / name for name in self._replacements.names())
        return [
            marker
            for marker in markers
            if marker.has_file(_REPLACING) and not marker.has_file(_FINISHED)
        ]

    def _require_complete(self) -> None:
        if self.is_incomplete():
            raise IncompleteTableError(
                f"the replacement of {self.name} has not ended; build it again"
            )

    def _attach(self) -> None:
        """Re-register an earlier session's files, since a catalog without a metastore is not persisted."""
        if not self.spark.catalog.tableExists(self.name) and self.folder.has_data():
            self.spark.catalog.createTable(self.name, self.folder.path, "parquet")
            self._rescan()

    def _rescan(self) -> None:
        """Sync the catalog with the files and partitions currently in the table directory."""
        if self.spec.dated_by:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _refuse_stream_output(self) -> None:
        if (self.folder / "_spark_metadata").has_data():
            raise RuntimeError(
                f"{self.name} belongs to a stream and takes no batch writes"
            )

    def _scan(self) -> DataFrame:
        self._require_complete()
        self._attach()
        return self.spark.table(self.name)

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.spec.partition_column, self.spec.partition(rows))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        partitioned_df = self._with_partition(rows)
        if self.spec.arrives_dated:
            return partitioned_df
        # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
        return partitioned_df.hint("rebalance", self.spec.partition_column)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        partition_col = self.spec.partition_column
        writer = rows.write
        if partition_col:
            partitioned_df = (
                rows if partition_col in rows.columns else self._dealt(rows)
            )
            writer = partitioned_df.write.partitionBy(partition_col)
        return writer.format("parquet").options(**TABLE_WRITE_OPTIONS)
