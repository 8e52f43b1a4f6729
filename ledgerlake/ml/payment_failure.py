"""Predict whether a payment attempt will fail, using features known when it is made."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerlake.ml import classifier
from ledgerlake.ml.default_risk import CREDIT_FEATURES, CREDIT_COLUMNS
from ledgerlake.payments.cleaning import FAILED, PAYMENT_KEY, PENDING
from ledgerlake.payments.matching import with_loan_details
from ledgerlake.sources.storage import Folder, materialize

NAME = "payment_failure"

# Features: the loan's credit assessment, the channel, and the UTC time of day in 3-hour buckets.
_INPUT_COLUMNS = ("payment_channel", "transaction_timestamp")
_FEATURES = CREDIT_FEATURES | {
    "channel": "payment_channel",
    "part_of_day": "string(pmod(unix_seconds(transaction_timestamp), 86400) DIV 10800)",
}


def with_credit_columns(
    payments: DataFrame, loans: DataFrame, references: DataFrame | None
) -> DataFrame:
    """Join each payment to its loan's credit columns, which are null for unmatched payments."""
    return with_loan_details(payments, loans, *CREDIT_COLUMNS, references=references)


def score_attempts(
    payments: DataFrame,
    loans: DataFrame,
    test_from: date,
    versions: Folder,
    references: DataFrame | None = None,
) -> DataFrame:
    """Train on attempts before ``test_from``, save the model, and score all non-pending attempts."""
    split = when(col("payment_date") < lit(test_from), "train").otherwise("test")
    label = (col("status") == FAILED).alias("failed")
    completed = payments.filter(col("status") != PENDING).select(
        *PAYMENT_KEY, split.alias("data_split"), label, *_INPUT_COLUMNS
    )
    examples = materialize(with_credit_columns(completed, loans, references))
    train = examples.filter(col("data_split") == "train")
    classifier.save(classifier.fit(train, _FEATURES, "failed"), versions)
    scored = classifier.score(
        examples, classifier.load_latest_model(versions), "failure_probability"
    )
    return scored.select(*PAYMENT_KEY, "data_split", "failed", "failure_probability")
