"""Credit risk metrics: roll rates, vintage curves, probability of default and expected loss."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    get,
    inline,
    lag,
    last_day,
    lit,
    posexplode,
    transform,
    trunc,
    try_divide,
    when,
)

from ledgerlake.functions.dates import month_end_range
from ledgerlake.functions.money import money_sum
from ledgerlake.marts.portfolio import (
    DEFAULT_BUCKET,
    OPEN_BUCKETS,
    PAID_OFF_BUCKET,
    past_due_bucket,
)
from ledgerlake.servicing.ledger import ACCOUNT_KEY
from ledgerlake.servicing.state import (
    DEFAULT,
    PAID_OFF,
    snapshot_loans_at_month_ends,
    snapshot_loans,
    compute_status_checkpoints,
)

UNKNOWN_TIER = "UNKNOWN"
# Assumed value for unsecured loans: the feeds contain no write-offs to estimate it from.
LOSS_GIVEN_DEFAULT = 0.75

_BUCKETS = (*OPEN_BUCKETS, DEFAULT_BUCKET, PAID_OFF_BUCKET)


def count_monthly_transitions(
    loans: DataFrame, payments: DataFrame, as_of: date, group_cols: Sequence[str]
) -> DataFrame:
    """Count delinquency bucket transitions between consecutive month ends, per group.

    ``group_cols`` may include loan columns and ``month_end``, the later of the two dates. Staying
    in the same bucket also counts as a transition.
    """
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("month_end")
    return (
        snapshot_loans_at_month_ends(loans, payments, as_of)
        .withColumns({"month_end": col("day"), "to_bucket": past_due_bucket()})
        .withColumn("from_bucket", lag("to_bucket").over(account_window))
        .filter(col("from_bucket").isNotNull())
        .groupBy(*group_cols, "from_bucket", "to_bucket")
        .agg(count("*").alias("loans"))
    )


def roll_rates(loans: DataFrame, payments: DataFrame, as_of: date) -> DataFrame:
    """Compute each month's bucket transitions as a share of the loans in the source bucket."""
    bucket_total = F.sum("loans").over(Window.partitionBy("month_end", "from_bucket"))
    transitions = count_monthly_transitions(loans, payments, as_of, ["month_end"])
    return transitions.withColumn("roll_rate", col("loans") / bucket_total)


def vintage_curves(loans: DataFrame, payments: DataFrame, as_of: date) -> DataFrame:
    """Count ever-defaulted and paid-off loans by monthly cohort and months on book."""

    def first_month_end(status: str) -> Column:
        return last_day(F.min(when(col("loan_status") == status, col("day"))))

    def cumulative_count(event_month_col: str) -> Column:
        return F.sum(
            when(col(event_month_col) <= col("month_end"), col("count")).otherwise(0)
        )

    # Pre-aggregate loans with the same cohort, default and payoff months before exploding by age.
    outcome_counts = (
        compute_status_checkpoints(loans, payments, as_of)
        .groupBy(*ACCOUNT_KEY, trunc("origination_date", "month").alias("cohort_month"))
        .agg(
            first_month_end(DEFAULT).alias("defaulted"),
            first_month_end(PAID_OFF).alias("repaid"),
        )
        .groupBy("cohort_month", "defaulted", "repaid")
        .count()
    )
    cohort_ages = posexplode(month_end_range(col("cohort_month"), lit(as_of)))
    return (
        outcome_counts.select("*", cohort_ages.alias("months_on_book", "month_end"))
        .groupBy("cohort_month", "months_on_book")
        .agg(
            F.sum("count").alias("cohort_loans"),
            cumulative_count("defaulted").alias("ever_defaulted"),
            cumulative_count("repaid").alias("paid_off"),
        )
        .withColumn("default_rate", col("ever_defaulted") / col("cohort_loans"))
    )


def compute_lifetime_default_probability(
    loans: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute the probability of ending in default rather than payoff, per open bucket and tier."""
    tiered_loans = loans.fillna({"risk_tier": UNKNOWN_TIER})
    return solve_default_probabilities(
        count_monthly_transitions(tiered_loans, payments, as_of, ["risk_tier"]),
        "risk_tier",
    )


def compute_expected_loss(
    loans: DataFrame,
    payments: DataFrame,
    as_of: date,
    loss_share: float = LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Compute expected loss as exposure x lifetime probability of default x loss given default.

    Defaulted loans have a probability of 1. The loss is null where a tier's bucket has no history.
    """
    group_cols = ["currency", "risk_tier", "bucket"]
    exposure = (
        snapshot_loans(loans.fillna({"risk_tier": UNKNOWN_TIER}), payments, as_of)
        .filter(col("loan_status") != PAID_OFF)
        .withColumn("bucket", past_due_bucket())
        .groupBy(*group_cols)
        .agg(count("*").alias("loans"), money_sum("outstanding").alias("outstanding"))
    )
    default_probabilities = compute_lifetime_default_probability(loans, payments, as_of)
    probability = when(col("bucket") == DEFAULT_BUCKET, 1.0).otherwise(
        col("default_probability")
    )
    return exposure.join(default_probabilities, ["risk_tier", "bucket"], "left").select(
        *exposure.columns,
        probability.alias("default_probability"),
        (col("outstanding") * probability * loss_share).alias("expected_loss"),
    )


def solve_default_probabilities(transitions: DataFrame, group_col: str) -> DataFrame:
    """Solve each group's absorbing Markov chain for the probability of reaching default.

    ``transitions`` is the output of :func:`count_monthly_transitions`. Open buckets are removed by
    state elimination, which redistributes each bucket's inflow over its outgoing transitions. The
    method is exact, non-iterative and subtraction-free, so a bucket that cannot reach default gets
    a probability of exactly zero.
    """

    def count_transitions(source: str, targets: Sequence[str]) -> Column:
        matches = (col("from_bucket") == source) & col("to_bucket").isin(*targets)
        return F.sum(when(matches, col("loans")).otherwise(0))

    matrix_rows = [
        array(*(count_transitions(source, [target]) for target in _BUCKETS))
        for source in OPEN_BUCKETS
    ]
    chains = transitions.groupBy(group_col).agg(
        array(*matrix_rows).cast("array<array<double>>").alias("flows"),
        array(*(count_transitions(source, _BUCKETS) for source in OPEN_BUCKETS)).alias(
            "moves"
        ),
    )
    bucket_indices = lit(list(range(len(OPEN_BUCKETS))))
    solved = chains.withColumns(
        {
            "flows": aggregate(bucket_indices, "flows", _eliminate_bucket),
            "bucket": lit(list(OPEN_BUCKETS)),
        }
    )
    to_default, to_payoff = (
        col("flows")[_BUCKETS.index(state)]
        for state in (DEFAULT_BUCKET, PAID_OFF_BUCKET)
    )
    return (
        solved.select(group_col, inline(arrays_zip("bucket", "moves", "flows")))
        .filter(col("moves") > 0)
        .select(
            group_col,
            "bucket",
            "moves",
            (to_default / (to_default + to_payoff)).alias("default_probability"),
        )
    )


def _eliminate_bucket(flows: Column, bucket: Column) -> Column:
    """Redistribute all flow into the bucket at index ``bucket`` over its outgoing transitions."""
    outflows = transform(
        get(flows, bucket), lambda flow, target: flow * (target != bucket).cast("int")
    )
    total_outflow = aggregate(outflows, lit(0.0), lambda acc, flow: acc + flow)

    def redistribute(row: Column, flow: Column, target: Column) -> Column:
        # A bucket with no outflow never reaches default, so treat it as paid off.
        fallback_share = (target == _BUCKETS.index(PAID_OFF_BUCKET)).cast("double")
        share = coalesce(
            try_divide(get(outflows, target), total_outflow), fallback_share
        )
        return when(target == bucket, 0.0).otherwise(flow + get(row, bucket) * share)

    return transform(
        flows,
        lambda row: transform(
            row, lambda flow, target: redistribute(row, flow, target)
        ),
    )
