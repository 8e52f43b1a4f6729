"""Jobs that process loan records and borrowers."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from ledgerlake import daily_run
from ledgerlake.book import TableSource, StoredTableProvider, get_table_provider
from ledgerlake.concurrency import run_concurrently
from ledgerlake.lakehouse import Lakehouse, TableSpec, tables
from ledgerlake.loans import (
    borrowers,
    cleaning,
    documents,
    erasure,
    inspection,
    pipeline,
    pricing,
)
from ledgerlake.loans.personal_data import count_pii_values
from ledgerlake.operators.conform import flatten_structs
from ledgerlake.operators.history import label_changes
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.timeseries import split_at_date
from ledgerlake.plans import REPORTING_DATE
from ledgerlake.schemas import DELIVERY_ORDER, LINE_KEY
from ledgerlake.sources.feeds import read_feed, stream_feed
from ledgerlake.sources.storage import materialize


def loans_bronze(spark: SparkSession, source: str) -> DataFrame:
    """Land loan records as JSON files and stream them, uncleaned, into the bronze table."""
    lake = Lakehouse(spark)
    pipeline.land(lake, stream_feed(spark, source, "loan_records"))
    return inspection.flatten_bronze_loans(
        pipeline.load_bronze(lake, pipeline.landed_records(lake))
    )


def loans_silver(spark: SparkSession, source: str) -> DataFrame:
    """Transform bronze loan records into one flattened, typed and cleaned row per loan."""
    return pipeline.SILVER_LOAD.ingest(
        Lakehouse(spark), _read_loan_records(spark, source)
    ).drop(*LINE_KEY)


def loans_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine every loan record that fails validation, with its failure reason and lineage."""
    lake = Lakehouse(spark)
    pipeline.SILVER_LOAD.merge(lake, _read_loan_records(spark, source))
    return cleaning.summarize_quarantine(
        lake.read(tables.LOANS_QUARANTINE), lake.read(tables.LOANS_SILVER)
    )


def loans_silver_upsert(
    spark: SparkSession, source: str, cutoff: date = date(2024, 5, 1)
) -> DataFrame:
    """Upsert extracts landed on or after ``cutoff`` into silver, and label each loan's action."""
    lake = Lakehouse(spark)
    initial_records, new_records = split_at_date(
        _read_loan_records(spark, source), "landed_at", cutoff
    )
    snapshot = materialize(
        pipeline.SILVER_LOAD.ingest(lake, initial_records).select(
            "loan_id", *DELIVERY_ORDER
        )
    )
    merged = pipeline.SILVER_LOAD.ingest(lake, new_records)
    return label_changes(
        snapshot, merged, ["loan_id"], label="action", same="kept"
    ).select(
        "loan_id",
        "origination_date",
        "currency",
        "email",
        "risk_tier",
        "internal_credit_score",
        "principal_amount",
        "term_months",
        "monthly_emi",
        "landed_at",
        "action",
    )


def read_loan_files(spark: SparkSession, source: str) -> DataFrame:
    """Read uploaded JSON loan files, tolerating corrupt lines and type mismatches."""
    lines = pipeline.load_uploads(
        Lakehouse(spark), read_feed(spark, source, "loan_uploads")
    )
    return flatten_structs(lines).select(
        "upload_id",
        "line_number",
        "corrupt",
        "loan_id",
        "origination_date",
        "currency",
        "first_name",
        "email",
        "principal_amount",
        "term_months",
        "monthly_emi",
        "lat",
    )


def branch_loans(spark: SparkSession, source: str) -> DataFrame:
    """Apply the silver cleaning rules to branch loan uploads, and quarantine invalid records."""
    uploads = read_feed(spark, source, "loan_uploads")
    return pipeline.load_branch_loans(Lakehouse(spark), uploads).drop(*LINE_KEY)


def export_loans_ndjson(spark: SparkSession, source: TableSource) -> DataFrame:
    """Export clean loans as nested JSON lines with explicit nulls, and read the lines back."""
    output_path = pipeline.export(
        Lakehouse(spark), get_table_provider(spark, source).loans
    )
    return documents.describe_lines(spark.read.text(output_path))


def latest_loan_extract(
    spark: SparkSession, source: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the billing fields from the latest loan extract."""
    return inspection.get_latest_billing_fields(
        _read_loan_records(spark, source), as_of
    )


def parse_origination_dates(
    spark: SparkSession, source: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Parse origination dates in both formats, with a fallback for unparseable values."""
    return inspection.inspect_origination_dates(
        _read_loan_records(spark, source), as_of
    )


def normalize_emails(spark: SparkSession, source: str) -> DataFrame:
    """Normalize case and remove plus tags and extra whitespace in borrower email addresses."""
    return inspection.inspect_email_normalization(_read_loan_records(spark, source))


def loan_quality_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag known data quality issues on each raw loan record."""
    return inspection.compute_quality_flags(_read_loan_records(spark, source))


def emi_check(spark: SparkSession, source: TableSource) -> DataFrame:
    """Recompute each loan's instalment from its terms and flag mismatches with the source value."""
    return pricing.check_instalments(get_table_provider(spark, source).loans)


def effective_interest_rate(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute each loan's effective monthly and annual rates from its one-time flat rate."""
    return pricing.compute_effective_rates(get_table_provider(spark, source).loans)


def borrower_fuzzy_match(spark: SparkSession, source: TableSource) -> DataFrame:
    """Fuzzy-match borrowers without a national id to identified borrowers by name."""
    dim_borrower = borrowers.build_borrower_dimension(
        get_table_provider(spark, source).loans
    )
    return borrowers.match_unidentified(materialize(dim_borrower))


def borrower_identity_clusters(spark: SparkSession, source: TableSource) -> DataFrame:
    """Cluster loans sharing a national id, email or phone into people, households or fraud rings."""
    identities = get_table_provider(spark, source).loans.select(
        "loan_id", "psn", "email", "phone"
    )
    return borrowers.build_identity_clusters(materialize(identities))


def borrower_data_erasure(
    spark: SparkSession, source: str, cutoff: date = date(2024, 4, 30)
) -> DataFrame:
    """Erase PII of borrowers fully repaid by ``cutoff``; count erased and remaining values per row.

    Use :func:`ledgerlake.loans.erasure.erase_expired` to run the erasure on a real environment.
    """
    lake = Lakehouse(spark)
    loaders = (daily_run.load_loans, daily_run.load_payments)
    run_concurrently(spark, [partial(loader, lake, source) for loader in loaders])
    lake.store(
        tables.DIM_BORROWER,
        borrowers.build_borrower_dimension(StoredTableProvider(lake).loans),
    )

    def count_pii_per_row(count_col: str) -> DataFrame:
        table_counts = [
            _select_personal_values(lake, spec) for spec in erasure.ERASED_TABLES
        ]
        return reduce(DataFrame.union, table_counts).toDF(
            "table_name", "row_id", count_col
        )

    counts_before = materialize(count_pii_per_row("values").distinct())
    erasure.erase_expired(lake, cutoff)
    erased_count = (col("values") - col("remaining_values")).alias("erased_values")
    joined = lookup_join(
        count_pii_per_row("remaining_values"), counts_before, ["table_name", "row_id"]
    )
    return joined.select("table_name", "row_id", erased_count, "remaining_values")


def _select_personal_values(lake: Lakehouse, spec: TableSpec) -> DataFrame:
    df = lake.read(spec)
    row_id = concat_ws(":", *(spec.key if len(spec.key) == 1 else LINE_KEY))
    return df.select(lit(spec.name), row_id, count_pii_values(df))


def _read_loan_records(spark: SparkSession, source: str) -> DataFrame:
    return read_feed(spark, source, "loan_records")
