"""Suggest a loan for each orphan payment: a settled payment with an unknown loan reference.

Many loans share an instalment amount, and many payments share an amount or a placeholder reference,
so joining payments directly to loans would fan out. Instead, distinct lookup keys are joined to
distinct *schedules*. Each key has at most one schedule per origination date and term.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    floor,
    isnotnull,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from ledgerlake.operators.joins import lookup_join
from ledgerlake.payments.cleaning import PAYMENT_KEY, settled
from ledgerlake.payments.matching import with_loan_details
from ledgerlake.schemas import MONEY
from ledgerlake.servicing.billing import DUE, due_days_of_month, with_pool
from ledgerlake.servicing.schedule import days_from_nearest_due
from ledgerlake.sources.storage import materialize, scratch_space

# Common payment amounts, as multiples of the monthly instalment.
COMMON_INSTALMENT_MULTIPLES = (Decimal("0.5"), Decimal(1), Decimal("1.2"), Decimal(2))


def suggest_loans(
    payments: DataFrame,
    loans: DataFrame,
    references: DataFrame | None = None,
    multiples: Sequence[Decimal] = COMMON_INSTALMENT_MULTIPLES,
) -> DataFrame:
    """Return each orphan payment with the most likely loan in the same currency.

    Candidates are loans whose id matches the reference case-insensitively. If there are none, they
    are loans due on the payment date whose instalment times one of ``multiples`` differs from the
    amount by less than a cent. The nearest due date wins, with ties broken by the smallest loan id.
    """
    unmatched = with_loan_details(
        settled(payments), loans, how="left_anti", references=references
    )
    terms = loans.select(
        "loan_id", "currency", "origination_date", "term_months", "monthly_emi"
    )
    with scratch_space(payments.sparkSession) as scratch:
        orphans = scratch.keep(
            unmatched.select(*PAYMENT_KEY, "currency", "amount", "payment_date")
        )
        orphans = orphans.withColumn("lower_id", lower("loan_reference_id"))
        terms = scratch.keep(terms)
        joined = orphans
        for match_col, matches in (
            ("by_reference", _match_by_reference(orphans, terms)),
            ("by_amount", _match_by_amount(orphans, terms, multiples)),
        ):
            join_keys = matches.drop("answer").columns
            matches = scratch.keep(matches.withColumnRenamed("answer", match_col))
            joined = lookup_join(joined, matches, join_keys, "left", ["transaction_id"])
        best_match = coalesce("by_reference", "by_amount")
        basis = when(isnotnull("by_reference"), "reference").when(
            best_match.isNull(), "none"
        )
        return materialize(
            joined.select(
                *PAYMENT_KEY,
                "currency",
                "amount",
                basis.otherwise("amount").alias("match_basis"),
                zeroifnull(best_match["candidates"]).alias("candidates"),
                best_match["nearest"]["loan_id"].alias("suggested_loan_id"),
                best_match["nearest"]["days"].alias("days_from_due"),
            )
        )


def _match_by_reference(orphans: DataFrame, loans: DataFrame) -> DataFrame:
    keys = ["currency", "lower_id"]
    schedules = _group_by_schedule(loans.withColumn("lower_id", lower("loan_id")), keys)
    return _aggregate_matches(
        orphans.select(*keys, "payment_date").distinct().join(schedules, keys), keys
    )


def _match_by_amount(
    orphans: DataFrame, loans: DataFrame, multiples: Sequence[Decimal]
) -> DataFrame:
    keys = ["currency", "amount"]
    payment_date = col("payment_date")
    schedules = _group_by_schedule(
        loans.withColumn("amount", explode(_candidate_amounts(multiples))), keys
    )
    lookups = (
        orphans.select(*keys, payment_date)
        .distinct()
        .withColumn("due_day", explode(due_days_of_month(payment_date)))
    )
    due_schedules = schedules.withColumn("due_day", dayofmonth("origination_date"))
    candidates = with_pool(
        lookups.join(due_schedules, [*keys, "due_day"]), payment_date
    )
    return _aggregate_matches(candidates.filter(col("pool") == DUE), keys)


def _candidate_amounts(multiples: Sequence[Decimal]) -> Column:
    """Return the distinct amounts from rounding each instalment multiple down and up to a cent."""
    exact_amounts = [col("monthly_emi") * lit(multiple) for multiple in multiples]
    rounded = [
        round_fn(amount, 2).cast(MONEY)
        for amount in exact_amounts
        for round_fn in (floor, ceil)
    ]
    return array_distinct(array(*rounded))


def _group_by_schedule(loans: DataFrame, keys: list[str]) -> DataFrame:
    return loans.groupBy(*keys, "origination_date", "term_months").agg(
        count("*").alias("loans"), F.min("loan_id").alias("loan_id")
    )


def _aggregate_matches(candidates: DataFrame, keys: list[str]) -> DataFrame:
    days_from_due = days_from_nearest_due(col("payment_date")).alias("days")
    nearest = F.min(struct(days_from_due, "loan_id")).alias("nearest")
    match_summary = struct(F.sum("loans").alias("candidates"), nearest)
    return candidates.groupBy(*keys, "payment_date").agg(match_summary.alias("answer"))
