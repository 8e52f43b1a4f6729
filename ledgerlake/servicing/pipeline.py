"""Pipeline stages that ingest and reconcile data from the core system."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlake.functions.dates import END_OF_TIME
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.operators.conform import with_audit_time, with_source_file
from ledgerlake.servicing import core_books
from ledgerlake.sources.storage import scratch_space


def load_bronze(lake: Lakehouse, drops: DataFrame) -> DataFrame:
    """Append a stream of balance files to the bronze table, with lineage, and return the table."""
    with_lineage = with_audit_time(with_source_file(drops), "ingestion_timestamp")
    return lake.append_stream(tables.TRIAL_BALANCE_BRONZE, with_lineage)


def merge_core_statuses(lake: Lakehouse, reports: DataFrame) -> DataFrame:
    """Merge newer snapshots into the core status history and return the table.

    Only the open rows of the reported loans are needed, and open rows have their own partition.
    """
    history = lake.open_for_update(tables.CORE_STATUS_HISTORY)
    if history.exists():
        loan_ids = reports.select("loan_id").distinct()
        open_rows = history.read_days([END_OF_TIME]).join(
            loan_ids, "loan_id", "left_semi"
        )
        versions = core_books.build_status_versions(reports, open_rows)
        history.replace_matching(open_rows.select("loan_id", "valid_to"), versions)
    else:
        history.upsert(core_books.build_status_versions(reports))
    return history.read()


def correct_core_statuses(lake: Lakehouse, reports: DataFrame) -> DataFrame:
    """Apply status reports, including late ones, to the core status history and return the table.

    A late or restated report can change closed rows, so the affected loans are rebuilt from their
    archived snapshots. All other loans are updated incrementally.
    """
    history = lake.open_for_update(tables.CORE_STATUS_HISTORY)
    archive = lake.open_for_update(tables.CORE_SNAPSHOTS)
    archive.merge(reports, core_books.snapshots)
    if history.exists():
        with scratch_space(lake.spark) as scratch:
            open_rows = history.read_days([END_OF_TIME])
            restated = scratch.keep(core_books.find_restated_loans(reports, open_rows))
            archived = archive.read().join(restated, "loan_id", "left_semi")
            history.replace_matching(
                restated, core_books.build_status_versions(archived)
            )
    return merge_core_statuses(lake, reports)


def update_core_history(
    lake: Lakehouse, late_snapshots: DataFrame | None = None
) -> DataFrame:
    """Update the history from a stream of late snapshots or, by default, new bronze balances."""
    is_late = late_snapshots is not None
    stream = (
        late_snapshots
        if is_late
        else lake.table(tables.TRIAL_BALANCE_BRONZE).read_stream()
    )
    return lake.follow(
        core_books.to_status_reports(stream),
        lake.table(tables.CORE_STATUS_HISTORY),
        partial(correct_core_statuses, lake),
        name="late_snapshots" if is_late else None,
    )


def reconcile(
    lake: Lakehouse, loans: DataFrame, payments: DataFrame, trial_balances: DataFrame
) -> DataFrame:
    """Write and return the reconciliation, and write its unmatched rows to the alerts table."""
    result = lake.store(
        tables.RECONCILIATION, core_books.reconcile(loans, payments, trial_balances)
    )
    lake.store(
        tables.RECONCILIATION_ALERTS,
        result.filter(col("outcome") != core_books.MATCHED),
    )
    return result
