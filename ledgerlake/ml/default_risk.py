"""Predict whether a loan will be in default after 180 days, using features known at origination."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, lit, when

from ledgerlake.loans.policy import APR_PERCENTS, CREDIT_SCORES, RISK_TIERS
from ledgerlake.ml import classifier
from ledgerlake.servicing.state import DEFAULT, snapshot_loans_at_age
from ledgerlake.sources.storage import Folder, materialize

NAME = "default_risk"
HORIZON_DAYS = 180
# Loans originated on every fifth day of the month are held out as the test set.
_HOLDOUT_MODULUS = 5

_TIER_RANK_SQL = f"nullif(array_position(array{tuple(RISK_TIERS)}, risk_tier), 0)"
# The lender's internal credit assessment: source columns and the features derived from them.
CREDIT_COLUMNS = ("internal_credit_score", "risk_tier")
CREDIT_FEATURES = {
    "score_step": classifier.discretize_sql(
        "internal_credit_score", 650, 5, CREDIT_SCORES
    ),
    "tier_step": classifier.discretize_sql(_TIER_RANK_SQL, 3, 1, (1, len(RISK_TIERS))),
}
# Source columns and features for this model, limited to data available at origination.
_INPUT_COLUMNS = (
    *CREDIT_COLUMNS,
    "apr_pct",
    "product_type",
    "liveness_check_status",
    "lat",
    "lon",
)
_FEATURES = CREDIT_FEATURES | {
    "apr_step": classifier.discretize_sql("apr_pct", 21, 5, APR_PERCENTS),
    "product": "product_type",
    "unverified": "double(liveness_check_status IS DISTINCT FROM 'PASSED')",
    "unlocated": "double(lat IS NULL OR lon IS NULL)",
}


def score_book(
    loans: DataFrame, payments: DataFrame, as_of: date, versions: Folder
) -> DataFrame:
    """Fit the model on the training split, save it, and score every loan with the saved model.

    Loans that have not reached the prediction horizon by ``as_of`` are unlabelled and only scored.
    """
    is_mature = col("day") <= lit(as_of)
    split = (
        when(~is_mature, "score")
        .when(dayofmonth("origination_date") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    examples = materialize(
        snapshot_loans_at_age(loans, payments, HORIZON_DAYS).select(
            "loan_id",
            split.alias("data_split"),
            when(is_mature, col("loan_status") == DEFAULT).alias("defaulted"),
            *_INPUT_COLUMNS,
        )
    )
    train = examples.filter(col("data_split") == "train")
    classifier.save(classifier.fit(train, _FEATURES, "defaulted"), versions)
    saved_model = classifier.load_latest_model(versions)
    return classifier.score(examples, saved_model, "default_probability").drop(
        *_INPUT_COLUMNS
    )
