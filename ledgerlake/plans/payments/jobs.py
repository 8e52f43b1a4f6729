"""Jobs on payment records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerlake.book import TableSource, get_table_provider
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.lakehouse.changes import added, removed
from ledgerlake.operators.bloom import split_by_scope
from ledgerlake.operators.history import find_deleted_rows, label_changes
from ledgerlake.operators.timeseries import split_at_date
from ledgerlake.payments import (
    all_sources,
    cleaning,
    matching,
    monitoring,
    pipeline,
    uploads,
)
from ledgerlake.payments.cleaning import PAYMENT_KEY
from ledgerlake.payments.orphans import suggest_loans
from ledgerlake.rates.conversion import payments_in_usd
from ledgerlake.schemas import DELIVERY_ORDER, LINE_KEY, PAYMENT
from ledgerlake.sources.feeds import read_feed, stream_feed
from ledgerlake.sources.files import read_csv
from ledgerlake.sources.storage import materialize
from ledgerlake.sources.uploads import get_first_uploads


def payments_bronze(spark: SparkSession, source: str) -> DataFrame:
    """Land payment records as CSV files and stream them into the bronze table as raw strings."""
    lake = Lakehouse(spark)
    pipeline.land(lake, stream_feed(spark, source, "payment_records"))
    return pipeline.load_bronze(lake, pipeline.landed_records(lake))


def payments_silver(spark: SparkSession, source: str) -> DataFrame:
    """Parse, validate and deduplicate raw payments into one row per transaction and loan."""
    return pipeline.SILVER_LOAD.ingest(
        Lakehouse(spark), _read_payment_records(spark, source)
    ).drop(*LINE_KEY)


def payments_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine payment lines that fail validation, with the reason and the invalid value."""
    rejected_df = cleaning.check_payments(_read_payment_records(spark, source)).rejected
    return cleaning.summarize_quarantine(
        pipeline.SILVER_LOAD.set_aside(Lakehouse(spark), rejected_df)
    )


def payments_silver_upsert(
    spark: SparkSession, source: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Upsert payments landed on or after ``cutoff`` into silver and label each row's action."""
    lake = Lakehouse(spark)
    initial_df, incremental_df = split_at_date(
        _read_payment_records(spark, source), "landed_at", cutoff
    )
    snapshot_df = pipeline.SILVER_LOAD.ingest(lake, initial_df)
    snapshot_df = materialize(
        snapshot_df.select(*PAYMENT_KEY, "status", *DELIVERY_ORDER)
    )
    merged_df = pipeline.SILVER_LOAD.ingest(lake, incremental_df)
    return label_changes(
        snapshot_df, merged_df, PAYMENT_KEY, label="action", same="kept"
    ).select(
        *PAYMENT_KEY,
        "amount",
        "currency",
        "status",
        "transaction_timestamp",
        "landed_at",
        col("previous.status").alias("previous_status"),
        "action",
    )


def payments_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Load uploaded files, then backfill only the landing dates with re-uploaded files."""
    lake = Lakehouse(spark)
    pipeline.load_first_versions(lake, _read_payment_uploads(spark, source))
    return pipeline.backfill(lake, _read_payment_uploads(spark, source)).select(
        "landing_date",
        "file_name",
        "line_number",
        "upload_id",
        *PAYMENT_KEY,
        "amount",
        "status",
        "reloaded",
    )


def payments_reupload_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Apply re-uploaded files to the combined payments table and label each row's action."""
    lake = Lakehouse(spark)
    uploads_df = _read_payment_uploads(spark, source)
    output_columns = [
        *PAYMENT_KEY,
        "amount",
        "currency",
        "status",
        "transaction_timestamp",
        "upload_id",
    ]
    pipeline.SILVER_LOAD.ingest(lake, _read_payment_records(spark, source))
    pipeline.archive_uploads(lake, get_first_uploads(uploads_df))
    all_sources.refresh(lake)
    change_log = lake.open_for_update(tables.ALL_PAYMENTS).change_log()
    start_position = change_log.position()
    pipeline.archive_uploads(lake, uploads_df)
    refreshed_df = all_sources.refresh(lake)
    changes_df = materialize(change_log.since(start_position, refreshed_df))
    old_df, new_df = (
        get_rows(changes_df).select(*output_columns, *LINE_KEY)
        for get_rows in (removed, added)
    )
    labelled_df = label_changes(
        old_df, new_df, PAYMENT_KEY, label="action", same="kept"
    ).drop("previous")
    changed_df = labelled_df.unionByName(
        find_deleted_rows(old_df, new_df, PAYMENT_KEY, "action")
    ).drop(*LINE_KEY)
    candidates_df, out_of_scope_df = split_by_scope(
        refreshed_df.select(*output_columns), new_df.select(*PAYMENT_KEY)
    )
    unchanged_df = out_of_scope_df.unionByName(
        candidates_df.join(new_df, list(PAYMENT_KEY), "left_anti")
    )
    return changed_df.unionByName(unchanged_df.withColumn("action", lit("kept")))


def read_payment_files(spark: SparkSession, source: str) -> DataFrame:
    """Read uploaded payment CSV files, validating headers and quarantining malformed lines."""
    lines_df = pipeline.load_uploads(
        Lakehouse(spark), _read_payment_uploads(spark, source)
    )
    return lines_df.select("upload_id", "line_number", "outcome", *PAYMENT.fieldNames())


def branch_payments(spark: SparkSession, source: str) -> DataFrame:
    """Apply the silver cleaning rules to branch uploads and quarantine rejected rows."""
    return pipeline.load_branch_payments(
        Lakehouse(spark), _read_payment_uploads(spark, source)
    ).drop(*LINE_KEY)


def snake_case_headers(spark: SparkSession, source: str) -> DataFrame:
    """Normalize the column names of uploaded files to snake_case and detect name collisions."""
    return uploads.normalize_header_names(_read_payment_uploads(spark, source))


def export_payments_csv(spark: SparkSession, source: TableSource) -> DataFrame:
    """Export clean payments as CSV in the gateway's column order, and read the records back."""
    export_dir = pipeline.export(
        Lakehouse(spark), get_table_provider(spark, source).payments
    )
    return read_csv(spark, export_dir, PAYMENT)


def enrich_payments(spark: SparkSession, source: TableSource) -> DataFrame:
    """Enrich payments with loan details, and flag orphan payments and currency mismatches."""
    provider = get_table_provider(spark, source)
    return matching.enrich(provider.payments, provider.loans, provider.references)


def classify_payments(spark: SparkSession, source: TableSource) -> DataFrame:
    """Classify each payment as under, exact or over relative to its loan's instalment."""
    provider = get_table_provider(spark, source)
    return matching.classify(provider.payments, provider.loans, provider.references)


def orphan_payment_matching(spark: SparkSession, source: TableSource) -> DataFrame:
    """Suggest a matching loan for each settled payment with an unknown loan reference."""
    provider = get_table_provider(spark, source)
    return suggest_loans(provider.payments, provider.loans, provider.references)


def duplicate_charges(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find settled payments that are likely duplicate charges under a new transaction id."""
    return monitoring.duplicate_charges(get_table_provider(spark, source).payments)


def approx_hot_references(spark: SparkSession, source: str) -> DataFrame:
    """Find hot keys among raw loan references, such as pooled loans and placeholders."""
    return monitoring.find_hot_references(_read_payment_records(spark, source))


def approx_paying_loans(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate distinct loans with a payment in the trailing 30 days, per day and currency."""
    return monitoring.paying_loans(get_table_provider(spark, source).payments)


def approx_payment_quantiles(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate the median and upper percentiles of payment size per channel and month."""
    provider = get_table_provider(spark, source)
    return monitoring.estimate_size_quantiles(
        payments_in_usd(provider.payments, provider.rates)
    )


def _read_payment_records(spark: SparkSession, source: str) -> DataFrame:
    return read_feed(spark, source, "payment_records")


def _read_payment_uploads(spark: SparkSession, source: str) -> DataFrame:
    return read_feed(spark, source, "payment_uploads")
