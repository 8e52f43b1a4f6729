"""Hash-bucketed tables that support lookups without shuffling the stored rows."""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerlake.session import get_shuffle_partitions
from ledgerlake.sources.files import TABLE_WRITE_OPTIONS
from ledgerlake.sources.storage import Folder

# Each append adds a file to every bucket it touches. Compact when the average exceeds this limit.
MAX_FILES_PER_BUCKET = 32

_LAYOUT_FILE = "_layout.json"


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


class BucketedTable:
    """A bucketed Parquet table, with one bucket per shuffle partition as of its last overwrite."""

    def __init__(self, name: str, folder: Folder, bucket_col: str) -> None:
        self.name = name
        self.folder = folder
        self.column = bucket_col
        self.spark = folder.spark

    def exists(self) -> bool:
        """Return whether the table has been completely written."""
        return self.folder.has_file(_LAYOUT_FILE)

    def read(self) -> DataFrame:
        """Read the table. Joins and windows on the bucket column do not shuffle it."""
        self._attach()
        return self.spark.table(self.name)

    def is_fragmented(self) -> bool:
        """Return whether appends have created enough small files to require compaction."""
        num_files = len(self.read()._jdf.inputFiles())
        return num_files > MAX_FILES_PER_BUCKET * self._layout()["buckets"]

    def deal(self, rows: DataFrame, anew: bool = False) -> DataFrame:
        """Repartition to one task per bucket for :meth:`append` or, if ``anew``, an overwrite."""
        num_buckets = (
            get_shuffle_partitions(self.spark) if anew else self._layout()["buckets"]
        )
        return rows.repartition(num_buckets, self.column)

    def replace(self, repartitioned_df: DataFrame) -> None:
        """Overwrite the table, replacing the entire contents of its directory."""
        num_buckets = get_shuffle_partitions(self.spark)
        writer = (
            repartitioned_df.write.format("parquet")
            .bucketBy(num_buckets, self.column)
            .sortBy(self.column)
        )
        writer = writer.options(**TABLE_WRITE_OPTIONS)
        writer.saveAsTable(self.name, mode="overwrite", path=self.folder.path)
        self.spark.catalog.refreshTable(self.name)
        layout = {
            "buckets": num_buckets,
            "schema": self.spark.table(self.name).schema.jsonValue(),
        }
        self.folder.write_text(_LAYOUT_FILE, json.dumps(layout))

    def append(self, repartitioned_df: DataFrame) -> None:
        """Append rows to the table."""
        repartitioned_df.select(*self.read().columns).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _layout(self) -> dict:
        return json.loads(self.folder.read_text(_LAYOUT_FILE))

    def _attach(self) -> None:
        """Re-register the table if the catalog lost it, as happens without a metastore."""
        if not self.spark.catalog.tableExists(self.name):
            layout = self._layout()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} "
                f"({StructType.fromJson(layout['schema']).toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) "
                f"INTO {layout['buckets']} BUCKETS LOCATION {to_sql_literal(self.folder.path)}"
            )
