"""Merge-on-read tables, for updates that are not confined to a few date partitions.

Each update appends only the changed rows under a new revision number, and the table is exposed as
a view of the latest row per key. Rows are bucketed by key, so neither the view nor a lookup
shuffles them. The table is compacted once appended rows outnumber current rows, so a changed row
is written at most twice on average.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerlake.lakehouse.buckets import BucketedTable
from ledgerlake.lakehouse.table import Table, TableSpec
from ledgerlake.operators.ranking import deduplicate
from ledgerlake.sources.storage import Folder, JsonStateStore

_NUMBER = "revision_number"
_REMOVED = "is_removed"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Revision:
    """Metadata for one table version, including statistics collected during the write.

    ``lineage`` changes when the table is overwritten. ``computed`` maps column names to SQL
    expressions that the view evaluates at read time, such as an age that would otherwise change
    every row daily. ``values`` is the non-null count of the spec's ``totalled`` column, and
    ``total`` is its sum.
    """

    lineage: str
    number: int = 0
    computed: Mapping[str, str] = field(default_factory=dict)
    rows: int = 0
    keyless_rows: int = 0
    values: int = 0
    total: float = 0
    appended_rows: int = 0


class RevisedTable(Table):
    """A keyed merge-on-read table, updated by appending revisions. Keys must not be null."""

    def __init__(self, spec: TableSpec, namespace: str, layer_dir: Folder) -> None:
        super().__init__(spec, namespace, layer_dir)
        self.history = BucketedTable(f"{self.name}_revisions", self.folder, spec.key[0])
        self._notes = JsonStateStore(self.folder / "_notes")

    def exists(self) -> bool:
        return self._notes.read() is not None

    def revision(self) -> Revision:
        """Return the last committed revision without scanning any data."""
        self._require_complete()
        return Revision(**self._notes.read()["revision"])

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose leading key columns match a row in ``keys_df``."""
        self._require_complete()
        # Join on the bucket column alone to avoid shuffling the stored rows.
        candidates_df = self.history.read().join(
            keys_df, self.history.column, "left_semi"
        )
        if len(keys_df.columns) == 1:
            return self._latest(candidates_df)
        return self._latest(candidates_df).join(keys_df, keys_df.columns, "left_semi")

    def overwrite(
        self, rows: DataFrame, computed: Mapping[str, str] | None = None
    ) -> None:
        self._write_base(rows, Revision(uuid.uuid4().hex, computed=computed or {}))

    def append(self, rows: DataFrame) -> None:
        raise ValueError(f"{self.name} has one row per key, so it must be revised")

    def revise(
        self,
        keys_df: DataFrame,
        rows: DataFrame,
        computed: Mapping[str, str] | None = None,
    ) -> None:
        """Upsert ``rows`` and delete any other stored rows that match ``keys_df``.

        ``keys_df`` must cover every key in ``rows`` that is already stored. The table is created if
        it does not exist. Call :meth:`settle` before reading the data that ``rows`` derives from.
        """
        self._require_complete()
        if not self.exists():
            self.overwrite(rows, computed)
            return
        metadata = self._notes.read()
        key_cols = list(self.spec.key)
        if metadata["is_open"]:
            raise RuntimeError(
                f"a write to {self.name} was cut off; settle the table first"
            )
        new_df, old_df = (
            df.select(*key_cols, struct(*rows.columns).alias(name))
            for name, df in (("new", rows), ("old", self.read_matching(keys_df)))
        )
        changes_df = new_df.join(old_df, key_cols, "full").filter(
            ~col("new").eqNullSafe(col("old"))
        )
        current = self.revision()
        pending = replace(current, number=current.number + 1, computed=computed or {})
        self._notes.save(metadata | {"is_open": True})
        written = self._observe(
            self.history.deal(changes_df), pending, self.history.append
        )
        self._notes.save(metadata | {"revision": asdict(written)})
        self._publish_view()

    def settle(self, rollback_to: Revision | None = None) -> bool:
        """Roll back any interrupted write and revisions after ``rollback_to``; compact if needed.

        Returns whether the table is now complete and at the requested revision. DataFrames read
        from the table before this call must not be reused.
        """
        self.finish_rewrite()
        if not self.exists() or self.is_incomplete():
            return False
        metadata = self._notes.read()
        current = self.revision()
        target = rollback_to or current
        if (
            target.lineage != current.lineage
            or not metadata["base"] <= target.number <= current.number
        ):
            return False
        needs_rollback = metadata["is_open"] or target.number < current.number
        if (
            needs_rollback
            or current.appended_rows > current.rows
            or self.history.is_fragmented()
        ):
            _log.info("compacting %s", self.name)
            snapshot_df = self._latest(
                self.history.read().filter(col(_NUMBER) <= target.number)
            )
            self.rewrite(
                snapshot_df,
                lineage=current.lineage,
                number=target.number,
                computed=target.computed,
            )
        return True

    def _write_copy(self, rows: DataFrame, **revision: object) -> None:
        self._write_base(rows, Revision(**revision))

    def _write_base(self, rows: DataFrame, base_revision: Revision) -> None:
        new_row = struct(*rows.columns)
        changes_df = self.history.deal(rows, anew=True).select(
            new_row.alias("new"), when(lit(False), new_row).alias("old")
        )
        with self._replacing():
            written = replace(
                self._observe(changes_df, base_revision, self.history.replace),
                appended_rows=0,
            )
            self._notes.save(
                {
                    "revision": asdict(written),
                    "base": base_revision.number,
                    "is_open": False,
                }
            )
            self._publish_view()

    def _observe(
        self,
        changes_df: DataFrame,
        revision: Revision,
        write_fn: Callable[[DataFrame], None],
    ) -> Revision:
        """Write changes (``new``/``old`` row pairs) and return the revision with updated statistics.

        Metrics are observed in the write stage, where retried tasks are counted only once.
        """

        def build_metrics(row: Column) -> dict[str, Column]:
            value = (
                row[self.spec.totalled]
                if self.spec.totalled
                else lit(None).cast("long")
            )
            has_null_key = greatest(
                lit(False), *(row[name].isNull() for name in self.spec.key)
            )
            return {
                "rows": count(row),
                "keyless_rows": count_if(row.isNotNull() & has_null_key),
                "values": count(value),
                "total": zeroifnull(F.sum(value)),
            }

        new_row = col("new")
        old_row = col("old")
        observation = Observation()
        new_metrics = build_metrics(new_row)
        old_metrics = build_metrics(old_row)
        deltas = [
            (new_metrics[name] - old_metrics[name]).alias(name) for name in new_metrics
        ]
        write_fn(
            changes_df.observe(observation, count("*").alias("appended_rows"), *deltas)
            .select(
                coalesce(new_row, old_row).alias("row"),
                new_row.isNull().alias(_REMOVED),
            )
            .select("row.*", lit(revision.number).alias(_NUMBER), _REMOVED)
        )
        stats = {
            name: getattr(revision, name) + delta
            for name, delta in observation.get.items()
        }
        return replace(revision, **stats)

    def _latest(self, history_df: DataFrame) -> DataFrame:
        latest_df = deduplicate(history_df, self.spec.key, [desc(_NUMBER)])
        return latest_df.filter(~col(_REMOVED)).drop(_NUMBER, _REMOVED)

    def _attach(self) -> None:
        if not self.spark.catalog.tableExists(self.name) and self.exists():
            self._publish_view()

    def _publish_view(self) -> None:
        computed = self._notes.read()["revision"]["computed"]
        columns = self.history.read().drop(_NUMBER, _REMOVED).columns
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.name} AS
            SELECT {", ".join(f"{computed.get(name, name)} AS {name}" for name in columns)}
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(self.spec.key)} ORDER BY {_NUMBER} DESC
                ) AS recency
                FROM {self.history.name}
            )
            WHERE recency = 1 AND NOT {_REMOVED}
            """)
