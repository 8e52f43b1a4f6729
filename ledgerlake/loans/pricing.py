"""Loan pricing: instalment validation and effective interest rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from ledgerlake.functions.money import CENT, monthly_emi, ratio
from ledgerlake.schemas import MONEY

# Enough iterations to converge for every valid term and principal-to-instalment ratio.
_NEWTON_STEPS = 12


def check_instalments(loans: DataFrame) -> DataFrame:
    """Validate each supplied instalment against the loan's terms, with a one-cent tolerance."""
    expected_emi = monthly_emi(
        col("principal_amount"), col("apr_pct"), col("term_months")
    )
    difference = col("difference")
    verdict = (
        when(difference.isNull(), "unknown")
        .when(F.abs(difference) <= lit(CENT), "ok")
        .otherwise("mismatch")
    )
    return (
        loans.select("loan_id", "monthly_emi", expected_emi.alias("expected_emi"))
        .withColumn(
            "difference", (col("monthly_emi") - col("expected_emi")).cast(MONEY)
        )
        .withColumn("verdict", verdict)
    )


def compute_effective_rates(loans: DataFrame) -> DataFrame:
    """Compute each loan's internal rate of return as monthly and yearly growth factors.

    Solves for the log of the monthly factor at which the instalments' present value equals the
    principal. The log present value is convex and decreasing in that variable, so Newton's method
    converges from any starting point without overflow.
    """
    term = col("term_months")

    def newton_step(rate: Column, _: Column) -> Column:
        return rate + (_log_annuity(rate, term) - col("_target")) / _duration(
            rate, term
        )

    solution = aggregate(array_repeat(lit(0), _NEWTON_STEPS), lit(0.0), newton_step)
    return (
        loans.withColumn(
            "_target", log(ratio(col("principal_amount"), col("monthly_emi")))
        )
        .withColumn("_rate", solution)
        .select(
            "loan_id",
            "apr_pct",
            "term_months",
            exp("_rate").alias("monthly_factor"),
            exp(col("_rate") * 12).alias("yearly_factor"),
        )
    )


def _log_annuity(rate: Column, term: Column) -> Column:
    """Return the log of the sum of exp(-k * rate) for k from 1 to ``term``."""
    largest_exponent = greatest(-rate, -rate * term)
    relative_sum = try_divide(expm1(-F.abs(rate) * term), expm1(-F.abs(rate)))
    return largest_exponent + log(coalesce(relative_sum, term.cast("double")))


def _duration(rate: Column, term: Column) -> Column:
    """Return the Macaulay duration in months, i.e. the negative derivative of the log annuity."""
    is_near_zero = F.abs(rate * term) < 1e-5
    exact_duration = -1 / expm1(-rate) - term / expm1(rate * term)
    return when(is_near_zero, (term + 1) / 2).otherwise(exact_duration)
