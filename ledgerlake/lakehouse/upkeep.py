"""Incremental, exactly-once maintenance of derived tables from their sources' change logs.

On completion, a step checkpoints its position in each source and the revision of each target
table. The next step first rolls the targets back to those revisions, so an interrupted step has
no effect. If it cannot resume, it does a full refresh and treats every source row as a change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from ledgerlake.concurrency import run_concurrently
from ledgerlake.lakehouse.changes import with_weight
from ledgerlake.lakehouse.environment import Lakehouse
from ledgerlake.lakehouse.revisions import Revision
from ledgerlake.lakehouse.table import TableSpec
from ledgerlake.operators.quality import require_primary_key
from ledgerlake.sources.storage import JsonStateStore, WorkFolder, scratch_space


@dataclass
class StepContext:
    """Inputs and state for one incremental step, which may revise each target table once.

    ``earlier`` holds the previous step's ``notes``, or None on a full refresh.
    """

    lake: Lakehouse
    scratch: WorkFolder
    changes: dict[str, DataFrame]
    earlier: dict | None
    notes: dict = field(default_factory=dict)

    @property
    def is_fresh(self) -> bool:
        """Whether this is a full refresh, which treats the targets as empty and overwrites them."""
        return self.earlier is None

    def revise(
        self,
        spec: TableSpec,
        scope: DataFrame,
        df: DataFrame,
        computed: Mapping[str, str] | None = None,
    ) -> None:
        """Replace a table's rows in ``scope`` with ``df``. Gold tables enforce the primary key."""
        if spec.layer == "gold":
            df = self.scratch.keep(df)
            require_primary_key(df, spec.key, spec.name)
        if self.is_fresh:
            self.lake.table(spec).overwrite(df, computed)
        else:
            self.lake.table(spec).revise(scope, df, computed)

    def add(
        self,
        spec: TableSpec,
        deltas: DataFrame,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        """Add signed deltas to a table's per-key totals, deleting keys whose totals are all zero.

        ``derived`` defines additional columns, which are computed from the updated totals.
        """
        measures = [column for column in deltas.schema if column.name not in spec.key]

        def sum_by_key(df: DataFrame) -> DataFrame:
            sums = (
                zeroifnull(F.sum(m.name)).cast(m.dataType).alias(m.name)
                for m in measures
            )
            return df.groupBy(*spec.key).agg(*sums)

        totals = deltas = sum_by_key(deltas)
        if not self.is_fresh:
            deltas = self.scratch.keep(deltas)
            stored = self.lake.table(spec).read_matching(deltas.select(*spec.key))
            totals = sum_by_key(deltas.unionByName(stored.select(deltas.columns)))
        any_nonzero = greatest(
            lit(False), *(col(measure.name) != 0 for measure in measures)
        )
        self.revise(
            spec,
            deltas.select(*spec.key),
            totals.filter(any_nonzero).withColumns(derived or {}),
        )


@contextmanager
def upkeep(
    lake: Lakehouse,
    name: str,
    sources: Mapping[str, TableSpec],
    targets: Sequence[TableSpec],
    can_follow: Callable[[dict], bool],
) -> Iterator[StepContext]:
    """Yield the context for one step, with each source's net changes keyed as in ``sources``.

    ``can_follow`` receives the previous step's notes and returns False to force a full refresh,
    e.g. when the rules have changed. A new target, or another writer overwriting any of the
    tables, also forces one.
    """
    checkpoint_store = JsonStateStore(lake.checkpoint(f"{name}_upkeep"))
    source_tables = {key: lake.open_for_update(spec) for key, spec in sources.items()}
    positions = {
        key: table.change_log().position() for key, table in source_tables.items()
    }

    def resume(checkpoint: dict) -> dict[str, DataFrame] | None:
        if any(spec.name not in checkpoint["revisions"] for spec in targets):
            return None
        changes = {
            key: table.change_log().since(checkpoint["positions"][key], table.read())
            for key, table in source_tables.items()
        }
        if any(df is None for df in changes.values()):
            return None
        restore_tasks = [
            partial(
                lake.table(spec).settle, Revision(**checkpoint["revisions"][spec.name])
            )
            for spec in targets
        ]
        return changes if all(run_concurrently(lake.spark, restore_tasks)) else None

    checkpoint = checkpoint_store.read()
    changes = (
        resume(checkpoint) if checkpoint and can_follow(checkpoint["notes"]) else None
    )
    with scratch_space(lake.spark) as scratch:
        if changes is None:
            snapshots = {
                key: with_weight(table.read()) for key, table in source_tables.items()
            }
            step = StepContext(lake, scratch, snapshots, None)
        else:
            materialize_tasks = [partial(scratch.keep, df) for df in changes.values()]
            materialized = dict(
                zip(changes, run_concurrently(lake.spark, materialize_tasks))
            )
            step = StepContext(lake, scratch, materialized, checkpoint["notes"])
        yield step
    revisions = {spec.name: asdict(lake.table(spec).revision()) for spec in targets}
    checkpoint_store.save(
        {"positions": positions, "revisions": revisions, "notes": step.notes}
    )
