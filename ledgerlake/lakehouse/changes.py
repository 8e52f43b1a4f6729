"""Change data capture (CDC) for incrementally maintaining downstream tables.

A change is a full row with a weight: 1 for an insert and -1 for a delete. An update is one of
each. A count or sum over the table therefore changes by the weighted count or sum of its changes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.sources.storage import Folder

WEIGHT = "weight"

_LINEAGE = "_lineage"
_RECORDED = "_recorded"
_APPLIED = "_applied"


def with_weight(df: DataFrame, weight: int = 1) -> DataFrame:
    """Add a weight column that marks the rows as inserts (1) or deletes (-1)."""
    return df.withColumn(WEIGHT, lit(weight))


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum the weights of identical rows and drop changes that cancel out."""
    net_df = changes.groupBy(changes.drop(WEIGHT).columns).agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    return net_df.filter(col(WEIGHT) != 0).withColumn(WEIGHT, col(WEIGHT).cast("int"))


def compute_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the changes that transform ``old_df`` into ``new_df``."""
    return consolidate_changes(with_weight(old_df, -1).unionByName(with_weight(new_df)))


def added(changes: DataFrame) -> DataFrame:
    """Return the inserted rows from consolidated changes."""
    return changes.filter(col(WEIGHT) > 0).drop(WEIGHT)


def removed(changes: DataFrame) -> DataFrame:
    """Return the deleted rows from consolidated changes."""
    return changes.filter(col(WEIGHT) < 0).drop(WEIGHT)


class ChangeLog:
    """A change log with one directory per write. Logging starts once a position is requested."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def position(self) -> tuple[str, int]:
        """Return the current end of the log as ``(lineage_id, offset)``."""
        if not self.folder.has_file(_LINEAGE):
            self.folder.write_text(_LINEAGE, uuid.uuid4().hex)
        return self.folder.read_text(_LINEAGE), len(self._entries())

    def since(self, position: Sequence, table_df: DataFrame) -> DataFrame | None:
        """Return consolidated changes after ``position``; None if the table was since replaced."""
        lineage_id, offset = position
        if lineage_id != self.position()[0]:
            return None
        paths = [
            entry.path for entry in self._entries()[offset:] if entry.has_file(_APPLIED)
        ]
        empty_df = with_weight(table_df).limit(0)
        reader = table_df.sparkSession.read.schema(empty_df.schema)
        return consolidate_changes(reader.parquet(*paths)) if paths else empty_df

    @contextmanager
    def recording(self, old_df: DataFrame, new_df: DataFrame) -> Iterator[None]:
        """Write a write-ahead log entry for a block that replaces ``old_df`` with ``new_df``."""
        if not self.folder.has_file(_LINEAGE):
            yield
            return
        entry = self.folder / f"{len(self._entries()):09}"
        compute_changes(old_df, new_df).write.parquet(entry.path)
        entry.write_text(_RECORDED, "")
        yield
        entry.write_text(_APPLIED, "")

    def complete(self, apply_changes: Callable[[DataFrame], None]) -> None:
        """Replay the last entry if its write was interrupted, keeping log and table consistent."""
        for entry in self._entries()[-1:]:
            if entry.has_file(_RECORDED) and not entry.has_file(_APPLIED):
                apply_changes(entry.spark.read.parquet(entry.path))
                entry.write_text(_APPLIED, "")

    def _entries(self) -> list[Folder]:
        return [self.folder / name for name in self.folder.names() if name.isdigit()]
