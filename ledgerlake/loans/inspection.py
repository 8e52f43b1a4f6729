"""Line-level diagnostic views of the raw loan feed, for tracing how records are cleaned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, when

from ledgerlake.functions.dates import parse_mixed_date
from ledgerlake.functions.text import blank_to_null, normalize_email
from ledgerlake.loans.cleaning import HOME_CURRENCY, HOME_LOCATION
from ledgerlake.operators.conform import flatten_structs
from ledgerlake.operators.ranking import deduplicate_by_key, filter_latest_extract
from ledgerlake.schemas import LINE_KEY, LINEAGE, LOAN


def flatten_bronze_loans(bronze: DataFrame) -> DataFrame:
    """Flatten the nested fields of bronze loans into columns, and add a ``has_gps`` flag."""
    has_gps = col("device_metadata.gps_coordinates").isNotNull().alias("has_gps")
    columns = [
        *LOAN.fieldNames(),
        has_gps,
        *LINEAGE.fieldNames(),
        "ingestion_timestamp",
    ]
    return flatten_structs(bronze.select(*columns))


def inspect_origination_dates(records: DataFrame, as_of: date) -> DataFrame:
    """Return each line's origination date format and billing date, which defaults to ``as_of``."""
    parsed = _flatten_and_deduplicate(records).select(
        *LINE_KEY,
        col("origination_date").alias("raw_date"),
        parse_mixed_date("origination_date").alias("parsed_date"),
    )
    date_style = (
        when(blank_to_null("raw_date").isNull(), "missing")
        .when(col("parsed_date").isNull(), "invalid")
        .when(col("raw_date").contains("/"), "slash")
        .otherwise("iso")
    )
    return parsed.select(
        *LINE_KEY,
        "raw_date",
        date_style.alias("date_style"),
        "parsed_date",
        coalesce("parsed_date", lit(as_of)).alias("billing_date"),
    )


def inspect_email_normalization(records: DataFrame) -> DataFrame:
    """Return each line's email address before and after normalization."""
    emails = _flatten_and_deduplicate(records).select(
        *LINE_KEY,
        col("email").alias("raw_email"),
        normalize_email("email").alias("email"),
    )
    return emails.withColumn("changed", ~col("email").eqNullSafe(col("raw_email")))


def compute_quality_flags(records: DataFrame) -> DataFrame:
    """Flag known data quality issues on each line. Flags are never null."""
    checks = {
        "slash_date": col("origination_date").contains("/"),
        "missing_psn": blank_to_null("psn").isNull(),
        "tagged_email": col("email").rlike(r"\A[^+]*+\+[^@]*+@"),
        "manual_review": col("liveness_check_status") == "MANUAL_REVIEW",
        "missing_gps": col("lat").isNull() | col("lon").isNull(),
    }
    flags = [
        condition.eqNullSafe(True).alias(name) for name, condition in checks.items()
    ]
    flagged = _flatten_and_deduplicate(records).select(*LINE_KEY, "loan_id", *flags)
    return flagged.withColumn(
        "flag_count", sum(col(name).cast("int") for name in checks)
    )


def get_latest_billing_fields(records: DataFrame, as_of: date) -> DataFrame:
    """Return uncleaned billing fields from the latest JSON extract, with defaults applied."""
    extracts = records.filter(col("source_file").endswith(".json"))
    return _flatten_and_deduplicate(
        filter_latest_extract(extracts, "source_file")
    ).select(
        *LINE_KEY,
        "loan_id",
        "monthly_emi",
        dayofmonth(parse_mixed_date("origination_date", fallback=as_of)).alias(
            "due_day"
        ),
        coalesce("currency", lit(HOME_CURRENCY)).alias("currency"),
        coalesce("customer_location", lit(HOME_LOCATION)).alias("customer_location"),
    )


def _flatten_and_deduplicate(records: DataFrame) -> DataFrame:
    return deduplicate_by_key(flatten_structs(records), LINE_KEY)
