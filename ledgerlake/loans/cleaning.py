"""Validate, normalize and deduplicate raw loan records into one flat, typed row per loan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, trim, upper, when

from ledgerlake.functions.dates import parse_mixed_date
from ledgerlake.functions.money import positive_money
from ledgerlake.functions.text import blank_to_null, normalize_email
from ledgerlake.operators.conform import ValidationResult, conform, flatten_structs
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ranking import deduplicate
from ledgerlake.schemas import DELIVERY_ORDER, LINE_KEY, LOAN_RECORD, PERCENT

# Defaults for records with a missing currency or location.
HOME_CURRENCY = "PHP"
HOME_LOCATION = "Philippines"

MAX_TERM_MONTHS = 600


def validate_loans(records: DataFrame) -> ValidationResult:
    """Flatten loan records and split them into cleaned valid rows and rejected rows."""
    return validate_flat_loans(
        flatten_structs(records.select(*LOAN_RECORD.fieldNames()))
    )


def validate_flat_loans(records: DataFrame) -> ValidationResult:
    """Split flattened loan records into cleaned valid rows and rejected rows.

    The id, origination date, principal, instalment and term are required. Any other unparseable
    value is replaced with null or its default. Multiple versions of a loan are not deduplicated.
    """
    term = col("term_months")
    valid, rejected = conform(
        records,
        {
            "loan_id": blank_to_null("loan_id"),
            "origination_date": parse_mixed_date("origination_date"),
            "principal_amount": positive_money(col("principal_amount")),
            "monthly_emi": positive_money(col("monthly_emi")),
            "term_months": when(term.between(1, MAX_TERM_MONTHS), term),
        },
    )
    apr = col("apr_pct").try_cast(PERCENT)
    normalized_columns = {
        "currency": coalesce(upper(blank_to_null("currency")), lit(HOME_CURRENCY)),
        "customer_location": coalesce(
            blank_to_null("customer_location"), lit(HOME_LOCATION)
        ),
        "psn": blank_to_null("psn"),
        "dob": parse_mixed_date("dob"),
        "email": normalize_email("email"),
        "apr_pct": when(apr >= 0, apr),
    }
    return ValidationResult(valid.withColumns(normalized_columns), rejected)


def latest_versions(valid: DataFrame) -> DataFrame:
    """Return the most recently delivered row for each loan, without merging earlier versions."""
    return deduplicate(valid, ["loan_id"], [desc(name) for name in DELIVERY_ORDER])


def clean_loans(records: DataFrame) -> DataFrame:
    """Validate and deduplicate raw records, returning one cleaned row per loan."""
    return latest_versions(validate_loans(records).valid).drop(*LINE_KEY)


def summarize_quarantine(quarantined: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each rejected line with its reason and whether its loan has a valid version."""
    lines = quarantined.select(
        *LINE_KEY, "landed_at", "loan_id", "origination_date", "reason"
    )
    valid_ids = loans.select(col("loan_id").alias("_id"), lit(True).alias("_known"))
    return lookup_join(
        lines.withColumn("_id", trim("loan_id")), valid_ids, ["_id"], "left"
    ).select(*lines.columns, col("_known").isNotNull().alias("has_valid_version"))
