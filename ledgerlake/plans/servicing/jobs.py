"""Jobs on billing, the ledger and loan state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlake.book import TableSource, get_table_provider
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.operators.history import find_deleted_rows, label_changes
from ledgerlake.operators.timeseries import split_at_date
from ledgerlake.plans import REPORTING_DATE
from ledgerlake.servicing import (
    accounting,
    billing,
    core_books,
    journal,
    ledger,
    pipeline,
    restatements,
    schedule,
    stacking,
    state,
)
from ledgerlake.sources.feeds import read_feed, stream_feed
from ledgerlake.sources.storage import materialize


def repayment_schedule(spark: SparkSession, source: TableSource) -> DataFrame:
    """Expand every loan into its monthly instalments with their due dates."""
    return schedule.build_repayment_schedule(get_table_provider(spark, source).loans)


def due_loans(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Assign each loan to a billing pool based on whether it is due around the billing date."""
    return billing.due_loans(get_table_provider(spark, source).loans, as_of)


def due_pool_counts(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count the loans in both billing pools per date, to size the daily collections workload."""
    return billing.compute_pool_counts(get_table_provider(spark, source).loans, as_of)


def outreach_sample(
    spark: SparkSession,
    source: TableSource,
    as_of: date = REPORTING_DATE,
    seed: int = 42,
) -> DataFrame:
    """Draw a stratified sample with an exact share of each billing pool, reproducible for audit."""
    return billing.draw_outreach_sample(
        get_table_provider(spark, source).loans, as_of, seed
    )


def missed_payments(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find loans that were due on the billing date and had no payment that day."""
    provider = get_table_provider(spark, source)
    return billing.find_missed_payments(provider.loans, provider.payments, as_of)


def off_cycle_payments(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find payments made when their loan was not due."""
    provider = get_table_provider(spark, source)
    return billing.find_off_cycle_payments(
        provider.payments, provider.loans, provider.references
    )


def loan_ledger(spark: SparkSession, source: TableSource) -> DataFrame:
    """Store originations and settled payments as one signed event ledger."""
    provider = get_table_provider(spark, source)
    events_df = ledger.build_loan_ledger(
        provider.loans, provider.payments, provider.references
    )
    return Lakehouse(spark).store(tables.LOAN_LEDGER, events_df)


def running_balance(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute each loan's running balance after every ledger event."""
    provider = get_table_provider(spark, source)
    return ledger.running_balance(
        ledger.build_loan_ledger(provider.loans, provider.payments, provider.references)
    )


def payment_allocation(spark: SparkSession, source: TableSource) -> DataFrame:
    """Allocate settled payments to instalments (FIFO) and report how late each allocation was."""
    provider = get_table_provider(spark, source)
    return ledger.allocate_payments(
        provider.loans, provider.payments, provider.references
    )


def loan_state(
    spark: SparkSession,
    source: TableSource,
    as_of: date = REPORTING_DATE,
    default_days: int = state.DEFAULT_AFTER_DAYS,
) -> DataFrame:
    """Store each loan's paid and outstanding amounts, days past due and status."""
    provider = get_table_provider(spark, source)
    loan_state_df = state.compute_loan_state(
        provider.loans, provider.payments, as_of, default_days
    )
    return Lakehouse(spark).store(tables.LOAN_STATE.written_once(), loan_state_df)


def loan_status_history(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Store an SCD Type 2 history of each loan's derived status."""
    provider = get_table_provider(spark, source)
    history_df = state.build_status_history(provider.loans, provider.payments, as_of)
    return Lakehouse(spark).store(tables.LOAN_STATUS_HISTORY.written_once(), history_df)


def loan_stacking(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find loans originated while the borrower had other loans open or in default."""
    provider = get_table_provider(spark, source)
    return stacking.find_stacked_loans(provider.loans, provider.payments)


def unapplied_cash(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report settled but unapplied cash: unknown loans, currency mismatches and overpayments."""
    provider = get_table_provider(spark, source)
    return accounting.compute_unapplied_cash(provider.loans, provider.payments, as_of)


def balance_roll_forward(
    spark: SparkSession, source: TableSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the monthly balance roll-forward per currency: opening, lent, repaid, closing."""
    provider = get_table_provider(spark, source)
    return accounting.compute_roll_forward(provider.loans, provider.payments, as_of)


def ledger_reversal_journal(
    spark: SparkSession, source: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Post credits to a journal in two runs, correcting with reversals instead of updates."""
    lake = Lakehouse(spark)
    loans_df = materialize(
        get_table_provider(spark, source).loans.select(*ledger.ACCOUNT_KEY)
    )
    initial_df, incremental_df = split_at_date(
        read_feed(spark, source, "payment_records"), "landed_at", cutoff
    )
    journal.post(lake, initial_df, loans_df)
    return journal.post(lake, incremental_df, loans_df)


def month_end_restatements(
    spark: SparkSession, source: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find loans whose month-end balance or status was restated by late-arriving records."""
    feed_dfs = (
        read_feed(spark, source, feed_name)
        for feed_name in ("loan_records", "payment_records")
    )
    return restatements.month_end_restatements(*feed_dfs, as_of)


def trial_balance_bronze(spark: SparkSession, source: str) -> DataFrame:
    """Stream the core system's Parquet trial balance files into the append-only bronze table."""
    trial_balances_df = stream_feed(spark, source, "trial_balances")
    return pipeline.load_bronze(Lakehouse(spark), trial_balances_df)


def core_status_snapshot_merge(
    spark: SparkSession, source: str, cutoff: date = date(2024, 5, 1)
) -> DataFrame:
    """Store the core status history before ``cutoff``, then merge later snapshots into it."""
    lake = Lakehouse(spark)
    initial_df, incremental_df = split_at_date(
        read_feed(spark, source, "trial_balances"), "balance_date", cutoff
    )
    pipeline.merge_core_statuses(lake, initial_df)
    return pipeline.merge_core_statuses(lake, incremental_df).drop("checked_through")


def core_status_restatement(
    spark: SparkSession, source: str, cutoff: date = date(2024, 7, 2)
) -> DataFrame:
    """Restate core status history with reports exported on or after ``cutoff``; label changes."""
    lake = Lakehouse(spark)
    key_columns = tables.CORE_STATUS_HISTORY.key
    monthly_df, late_df = (
        core_books.to_status_reports(read_feed(spark, source, feed_name))
        for feed_name in ("trial_balances", "late_snapshots")
    )
    initial_df, incremental_df = split_at_date(
        monthly_df.union(late_df), "exported_at", cutoff
    )
    snapshot_df = materialize(
        pipeline.correct_core_statuses(lake, initial_df).drop("checked_through")
    )
    corrected_df = pipeline.correct_core_statuses(lake, incremental_df).drop(
        "checked_through"
    )
    deleted_df = find_deleted_rows(snapshot_df, corrected_df, key_columns).withColumn(
        "is_current", lit(False)
    )
    return (
        label_changes(snapshot_df, corrected_df, key_columns)
        .drop("previous")
        .unionByName(deleted_df)
    )


def reconcile_balances(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile derived balances with the core system's trial balances, and store the alerts."""
    provider = get_table_provider(spark, source)
    trial_balances_df = read_feed(spark, source, "trial_balances")
    return pipeline.reconcile(
        Lakehouse(spark), provider.loans, provider.payments, trial_balances_df
    )
