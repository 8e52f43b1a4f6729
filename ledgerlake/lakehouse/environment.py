"""Catalog namespaces and storage paths for a lakehouse environment."""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.lakehouse.buckets import to_sql_literal
from ledgerlake.lakehouse.revisions import RevisedTable
from ledgerlake.lakehouse.table import Table, TableSpec
from ledgerlake.lakehouse.updates import UpdatableTable
from ledgerlake.sources.storage import Folder, WorkFolder, get_scratch_root
from ledgerlake.streaming.runner import (
    CheckpointMismatchError,
    drain_in_batches,
    has_committed_batch,
)

DEFAULT_ENVIRONMENT = "dev_finance"


class Lakehouse:
    """Entry point to the tables and directories of one environment.

    All data is stored under ``<root>/<environment>``, and tables are registered in the catalog as
    ``<environment>_<layer>.<name>``. Omitting the root starts a trial run, which uses an empty
    directory in shared scratch space and a unique namespace prefix to isolate it from the real
    environment.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        environment: str = DEFAULT_ENVIRONMENT,
    ) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", environment):
            raise ValueError(
                f"environment must be a lower-case identifier, not {environment!r}"
            )
        self.spark = spark
        self.environment = environment
        self.is_trial = root is None
        if root is None:
            root_dir = WorkFolder(get_scratch_root(spark), "trial")
            self._prefix = f"{root_dir.name}_{environment}"
        else:
            root_dir = Folder(spark, root)
            self._prefix = environment
        self.folder = (root_dir / environment).absolute()
        self._layers: set[str] = set()

    def ensure_layer(self, layer: str) -> str:
        """Create the layer's namespace if it does not exist, and return its name."""
        namespace = f"{self._prefix}_{layer}"
        if layer not in self._layers:
            location = (self.folder / layer).path
            if self.spark.catalog.databaseExists(namespace):
                catalog_location = unquote(
                    self.spark.catalog.getDatabase(namespace).locationUri
                )
                if Folder(self.spark, catalog_location).absolute().path != location:
                    raise ValueError(
                        f"the catalog has {namespace} at {catalog_location}, not at {location}"
                    )
            location_literal = to_sql_literal(location)
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location_literal}"
            )
            self._layers.add(layer)
        return namespace

    def table(self, spec: TableSpec) -> Table:
        """Return a ``RevisedTable`` if ``spec.revised`` is set, otherwise a plain ``Table``."""
        table_cls = RevisedTable if spec.revised else Table
        return table_cls(spec, self.ensure_layer(spec.layer), self.folder / spec.layer)

    def open_for_update(self, spec: TableSpec) -> UpdatableTable:
        """Open a date-partitioned table for in-place updates, recovering any interrupted write."""
        table = UpdatableTable(
            spec, self.ensure_layer(spec.layer), self.folder / spec.layer
        )
        table.recover()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.table(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return its new contents."""
        table = self.open_for_update(spec) if spec.dated_by else self.table(spec)
        table.overwrite(df)
        return table.read()

    def append_stream(self, spec: TableSpec, stream_df: DataFrame) -> DataFrame:
        """Append a stream's backlog to a table exactly once, and return the table's contents."""
        table = self.table(spec)
        table.append_stream(stream_df, self.checkpoint(spec.name))
        return table.read()

    def follow(
        self,
        stream_df: DataFrame,
        table: Table,
        process_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
        name: str | None = None,
    ) -> DataFrame:
        """Run ``process_batch`` on each pending micro-batch, and return the table's contents.

        The checkpoint is named after the table by default, so streams that write to the same table
        must each pass a distinct ``name``.
        """
        checkpoint = self.checkpoint(name or table.spec.name)
        if has_committed_batch(checkpoint) and not table.folder.exists():
            raise CheckpointMismatchError(
                f"{checkpoint.path} has progress, but {table.name} is gone"
            )
        drain_in_batches(stream_df, checkpoint, process_batch, output_mode)
        if not table.exists():
            # An empty stream triggers no micro-batch, but readers still need the table to exist.
            process_batch(self.spark.createDataFrame([], stream_df.schema))
        return table.read()

    def landing(self, feed: str) -> Folder:
        """Return a feed's landing directory, creating it if needed."""
        return (self.folder / "landing" / feed).create()

    def checkpoint(self, name: str) -> Folder:
        """Return a stream's checkpoint directory, which is outside all streaming source paths."""
        return self.folder / "checkpoints" / name

    def export(self, name: str) -> Folder:
        """Return the output directory for a file export."""
        return self.folder / "exports" / name

    def model(self, name: str) -> Folder:
        """Return the directory that holds a trained model's versions."""
        return self.folder / "models" / name
