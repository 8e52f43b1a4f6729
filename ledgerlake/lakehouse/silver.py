"""Bronze-to-silver load shared by the loan and payment feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.concurrency import run_concurrently
from ledgerlake.lakehouse.environment import Lakehouse
from ledgerlake.lakehouse.table import TableSpec
from ledgerlake.operators.conform import ValidationResult, with_audit_time
from ledgerlake.operators.ranking import deduplicate_by_key, resolving_repeats


@dataclass(frozen=True)
class SilverLoad:
    """A feed's bronze, silver and quarantine tables, with its validation and deduplication rules."""

    bronze: TableSpec
    silver: TableSpec
    quarantine: TableSpec
    check: Callable[[DataFrame], ValidationResult]
    resolve: Callable[[DataFrame], DataFrame]

    def run(self, lake: Lakehouse) -> DataFrame:
        """Incrementally merge unprocessed bronze rows, and return the silver table.

        If an earlier rebuild was interrupted, it is rerun first.
        """
        if any(
            lake.table(spec).is_incomplete() for spec in (self.silver, self.quarantine)
        ):
            self.rebuild(lake)
        bronze_stream = lake.table(self.bronze).read_stream()
        return lake.follow(
            bronze_stream, lake.table(self.silver), partial(self.merge, lake)
        )

    def rebuild(self, lake: Lakehouse) -> DataFrame:
        """Run a full refresh of silver and quarantine from bronze, e.g. after a rule change."""
        valid_df, rejected_df = self.check(lake.read(self.bronze))
        write_tasks = [
            partial(lake.store, self.silver, self.resolve(valid_df)),
            partial(
                lake.store,
                self.quarantine,
                deduplicate_by_key(rejected_df, self.quarantine.key),
            ),
        ]
        return run_concurrently(lake.spark, write_tasks)[0]

    def ingest(self, lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
        """Ingest records from a DataFrame rather than from files, and return the silver table."""
        lake.table(self.bronze).append(with_audit_time(raw_df, "ingestion_timestamp"))
        return self.run(lake)

    def replace(self, lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
        """Overwrite bronze with ``raw_df``, run a full refresh, and return the silver table."""
        lake.store(self.bronze, with_audit_time(raw_df, "ingestion_timestamp"))
        return self.rebuild(lake)

    def merge(self, lake: Lakehouse, raw_df: DataFrame) -> None:
        """Upsert valid records into silver and quarantine the rest. The merge is idempotent."""
        valid_df, rejected_df = self.check(raw_df)
        silver_table = lake.open_for_update(self.silver)

        def upsert_valid_records() -> None:
            if silver_table.exists():
                silver_table.merge(valid_df, self.resolve)
                return
            with resolving_repeats(
                valid_df, self.silver.key, self.resolve
            ) as deduplicated_df:
                silver_table.add_missing(deduplicated_df)

        run_concurrently(
            lake.spark,
            [upsert_valid_records, partial(self.set_aside, lake, rejected_df)],
        )

    def set_aside(self, lake: Lakehouse, rejected_df: DataFrame) -> DataFrame:
        """Insert full rejected records into quarantine, once per source line, and return the table."""
        quarantine_table = lake.open_for_update(self.quarantine)
        quarantine_table.add_missing(
            deduplicate_by_key(rejected_df, self.quarantine.key)
        )
        return quarantine_table.read()
