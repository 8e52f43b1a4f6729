"""Parse, validate and deduplicate raw payments into one typed row per transaction and loan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, trim, upper, when

from ledgerlake.functions.dates import parse_utc_timestamp, utc_date
from ledgerlake.functions.money import parse_amount
from ledgerlake.functions.text import blank_to_null, empty_to_null
from ledgerlake.operators.conform import ValidationResult, conform
from ledgerlake.operators.ranking import deduplicate
from ledgerlake.schemas import DELIVERY_ORDER, LINE_KEY, PAYMENT, PAYMENT_RECORD

SETTLED = "SETTLED"
FAILED = "FAILED"
PENDING = "PENDING"
STATUSES = (SETTLED, FAILED, PENDING)

UNKNOWN_CHANNEL = "UNKNOWN"

# Gateway transaction ids are short enough to collide, so payments need a composite key.
PAYMENT_KEY = ("transaction_id", "loan_reference_id")


def check_payments(records: DataFrame, carried: Sequence[str] = ()) -> ValidationResult:
    """Validate payment records and split them into cleaned valid rows and rejected rows.

    Duplicates are retained, and any extra columns named in ``carried`` are passed through.
    """
    status = upper(trim("status"))
    valid_df, rejected_df = conform(
        records.select(*PAYMENT_RECORD.fieldNames(), *carried),
        {
            "transaction_id": upper(blank_to_null("transaction_id")),
            "loan_reference_id": blank_to_null("loan_reference_id"),
            "amount": parse_amount("amount"),
            "currency": upper(blank_to_null("currency")),
            "status": when(status.isin(*STATUSES), status),
            "transaction_timestamp": parse_utc_timestamp("transaction_timestamp"),
        },
    )
    cleaned_df = valid_df.withColumns(
        {
            "customer_location": blank_to_null("customer_location"),
            "payment_channel": coalesce(
                blank_to_null("payment_channel"), lit(UNKNOWN_CHANNEL)
            ),
            "payment_date": utc_date("transaction_timestamp"),
        }
    )
    columns = [*PAYMENT.fieldNames(), "payment_date", *DELIVERY_ORDER, *carried]
    return ValidationResult(cleaned_df.select(*columns), rejected_df)


def winning_reports(valid: DataFrame, *within: str) -> DataFrame:
    """Deduplicate by payment key plus any extra key columns in ``within``.

    A final status takes precedence over PENDING, and ties go to the latest delivery.
    """
    precedence = [col("status") == PENDING, *(desc(name) for name in DELIVERY_ORDER)]
    return deduplicate(valid, [*PAYMENT_KEY, *within], precedence)


def clean_payments(records: DataFrame) -> DataFrame:
    """Validate and deduplicate records to one row per transaction and loan."""
    return winning_reports(check_payments(records).valid).drop(*LINE_KEY)


def settled(payments: DataFrame) -> DataFrame:
    """Return only the settled payments."""
    return payments.filter(col("status") == SETTLED)


def summarize_quarantine(quarantine_df: DataFrame) -> DataFrame:
    """Return each rejected line with its reason and the raw value that failed validation."""
    invalid_value = coalesce(
        *(when(col("reason") == name, col(name)) for name in PAYMENT.fieldNames())
    )
    raw_value = empty_to_null(invalid_value).alias("raw_value")
    return quarantine_df.select(
        *LINE_KEY, "landed_at", "reason", raw_value, "failed_fields"
    )
