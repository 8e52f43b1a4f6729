"""End-of-day close: the daily pipeline followed by reconciliation and data quality controls."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from ledgerlake import daily_run
from ledgerlake.book import StoredTableProvider
from ledgerlake.concurrency import run_concurrently
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.marts.controls import (
    CONTROL_SCHEMA,
    ControlResult,
    rule_controls,
    table_control,
)
from ledgerlake.marts.data_quality import STANDARD_RULES
from ledgerlake.marts.pipeline import MARTS
from ledgerlake.servicing import core_books
from ledgerlake.servicing import pipeline as servicing
from ledgerlake.servicing.accounts import get_account_state
from ledgerlake.sources.feeds import stream_feed

RECONCILIATION_CONTROL = "reconciliation"


def close(
    lake: Lakehouse, source: str, as_of: date, all_sources: bool = False
) -> DataFrame:
    """Run the pipeline for ``as_of``, write control results and alerts, and return the control log.

    A failed control raises alerts but does not stop the run. The close is idempotent: rerunning a
    day overwrites its log entries and alerts, so an interrupted run can simply be retried.
    """
    loaders = [
        partial(daily_run.run, lake, source, as_of, all_sources),
        partial(
            servicing.load_bronze,
            lake,
            stream_feed(lake.spark, source, "trial_balances"),
        ),
    ]
    run_concurrently(lake.spark, loaders)
    checks = [
        partial(rule_controls, StoredTableProvider(lake, all_sources), STANDARD_RULES),
        partial(_run_reconciliation_control, lake, as_of),
        *(partial(table_control, lake, spec) for spec in MARTS),
    ]
    rule_results, *other_results = run_concurrently(lake.spark, checks)

    as_of_col = lit(as_of).alias("as_of")
    passed_col = (col("violations") == 0).alias("passed")
    controls_df = lake.spark.createDataFrame(
        rule_results + other_results, CONTROL_SCHEMA
    )
    log_table = lake.open_for_update(tables.CONTROL_LOG)
    log_table.replace_days([as_of], controls_df.select(as_of_col, "*", passed_col))

    failed_df = (
        log_table.read_days([as_of])
        .filter(~col("passed"))
        .select("as_of", "control", "violations")
    )
    unmatched_df = (
        lake.read(tables.CLOSING_RECONCILIATION)
        .filter(col("outcome") != core_books.MATCHED)
        .select(as_of_col, lit(RECONCILIATION_CONTROL).alias("control"), "*")
    )
    alerts_df = failed_df.unionByName(unmatched_df, allowMissingColumns=True)
    lake.open_for_update(tables.CLOSING_ALERTS).replace_days([as_of], alerts_df)
    return log_table.read()


def reconcile_latest_closed_day(lake: Lakehouse, as_of: date) -> DataFrame:
    """Reconcile the latest day closed by the core system on or before ``as_of``, if any.

    Reads one trial balance partition and the loan accounts table, without scanning payments.
    """
    balance_table = lake.table(tables.TRIAL_BALANCE_BRONZE)
    closed_days = sorted(day for day in balance_table.versions() if day <= as_of)[-1:]
    day = closed_days[0] if closed_days else as_of
    derived_df = get_account_state(lake.read(tables.LOAN_ACCOUNTS), day).withColumn(
        "day", lit(day)
    )
    return core_books.compare(
        balance_table.read_days(closed_days),
        derived_df if closed_days else derived_df.limit(0),
    )


def _run_reconciliation_control(lake: Lakehouse, as_of: date) -> ControlResult:
    reconciliation_df = lake.store(
        tables.CLOSING_RECONCILIATION, reconcile_latest_closed_day(lake, as_of)
    )
    counts_df = reconciliation_df.agg(
        count("*"), count_if(col("outcome") != core_books.MATCHED)
    )
    return ControlResult(RECONCILIATION_CONTROL, *counts_df.first())
