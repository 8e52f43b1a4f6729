"""Join payments to the loans they reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ledgerlake.functions.money import ratio
from ledgerlake.operators.joins import lookup_join
from ledgerlake.payments.cleaning import PAYMENT_KEY


def with_loan_details(
    payments: DataFrame,
    loans: DataFrame,
    *loan_cols: Column | str,
    how: str = "left",
    references: DataFrame | None = None,
) -> DataFrame:
    """Join loan columns to each payment. Pooled loans and placeholder ids can skew the join.

    Hot keys are detected from a book's ``references`` if given, and otherwise from ``payments``.
    """
    lookup_df = loans.select(col("loan_id").alias("loan_reference_id"), *loan_cols)
    return lookup_join(
        payments, lookup_df, ["loan_reference_id"], how, ["transaction_id"], references
    )


def enrich(
    payments: DataFrame, loans: DataFrame, references: DataFrame | None = None
) -> DataFrame:
    """Add the loan's instalment, currency and location; flag orphans and currency mismatches."""
    projected_df = payments.select(*PAYMENT_KEY, "amount", "currency", "status")
    return with_loan_details(
        projected_df,
        loans,
        "monthly_emi",
        col("currency").alias("loan_currency"),
        col("customer_location").alias("loan_location"),
        references=references,
    ).select(
        *projected_df.columns,
        "monthly_emi",
        "loan_currency",
        "loan_location",
        col("loan_currency").isNull().alias("is_orphan"),
        (col("currency") != col("loan_currency"))
        .eqNullSafe(True)
        .alias("currency_mismatch"),
    )


def classify(
    payments: DataFrame, loans: DataFrame, references: DataFrame | None = None
) -> DataFrame:
    """Classify payments as under, exact or over relative to the loan's monthly instalment.

    Payments with no matching loan in the same currency are classified as unknown.
    """
    amount = col("amount")
    instalment = col("monthly_emi")
    payment_class = (
        when(amount < instalment, "under")
        .when(amount == instalment, "exact")
        .when(amount > instalment, "over")
        .otherwise("unknown")
    )
    return (
        enrich(payments, loans, references)
        .withColumn("monthly_emi", when(~col("currency_mismatch"), instalment))
        .select(
            *PAYMENT_KEY,
            "status",
            amount,
            instalment,
            payment_class.alias("payment_class"),
            ratio(amount, instalment).alias("emi_ratio"),
        )
    )
