"""The billing rule, which assigns loans to the due or off-cycle pool for a billing date.

The rule only compares days of the month. It ignores month lengths, terms and balances; for those
see :mod:`ledgerlake.servicing.state`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    dayofmonth,
    explode,
    lit,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from ledgerlake.functions.dates import date_range, yesterday
from ledgerlake.operators.sampling import stratified_sample
from ledgerlake.payments.cleaning import PAYMENT_KEY, SETTLED
from ledgerlake.payments.matching import with_loan_details

DUE = "due"
OFF_CYCLE = "off_cycle"

# A loan is due when it is past the grace period and the billing day of the month is within the
# tolerance of its due day, or far enough from it to wrap around the month end.
DUE_TOLERANCE_DAYS = 3
WRAP_AROUND_DAYS = 27
GRACE_DAYS = 25

OUTREACH_SHARES = {DUE: Fraction(85, 100), OFF_CYCLE: Fraction(2, 100)}


def with_pool(loans: DataFrame, billing_date: Column) -> DataFrame:
    """Add the billing rule's input columns and the resulting ``pool`` for a billing date."""
    loans_with_inputs = loans.withColumn(
        "due_day", dayofmonth("origination_date")
    ).withColumns(
        {
            "day_gap": _day_gap(billing_date),
            "age_days": datediff(billing_date, "origination_date"),
        }
    )
    is_due = _is_near_due_day(col("day_gap")) & (col("age_days") > GRACE_DAYS)
    return loans_with_inputs.withColumn("pool", when(is_due, DUE).otherwise(OFF_CYCLE))


def due_days_of_month(billing_date: Column) -> Column:
    """Return the origination days of the month for which a loan can be due on a billing date."""
    return F.filter(
        sequence(lit(1), lit(31)),
        lambda n: _is_near_due_day(F.abs(dayofmonth(billing_date) - n)),
    )


def due_loans(loans: DataFrame, as_of: date | None = None) -> DataFrame:
    """Assign each loan to its pool for a billing date, which defaults to yesterday."""
    billing_details = loans.select(
        "loan_id", "monthly_emi", "currency", "customer_location", "origination_date"
    )
    return with_pool(billing_details, lit(as_of or yesterday())).drop(
        "origination_date"
    )


def compute_pool_counts(loans: DataFrame, as_of: date) -> DataFrame:
    """Count the loans in each pool on every date from the first origination through ``as_of``.

    Loans are pre-aggregated by origination date. The remaining work is a running total over the
    calendar for each of the 31 due days, which is independent of the number of loans.
    """
    origination_counts = loans.groupBy(
        col("origination_date").alias("billing_date")
    ).count()
    origination_counts = origination_counts.withColumn(
        "due_day", dayofmonth("billing_date")
    )
    calendar = (
        origination_counts.groupBy("due_day")
        .agg(date_range(F.min("billing_date"), lit(as_of)).alias("days"))
        .select("due_day", explode("days").alias("billing_date"))
    )
    cumulative_window = Window.partitionBy("due_day").orderBy(unix_date("billing_date"))
    past_grace_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, -GRACE_DAYS - 1
    )
    past_grace_count = zeroifnull(F.sum("count").over(past_grace_window))
    return (
        calendar.join(origination_counts, ["due_day", "billing_date"], "left")
        .select(
            "billing_date",
            F.sum("count").over(cumulative_window).alias("loans"),
            when(_is_near_due_day(_day_gap(col("billing_date"))), past_grace_count)
            .otherwise(0)
            .alias("due"),
        )
        .groupBy("billing_date")
        .agg(
            F.sum("due").alias("due_count"),
            F.sum(col("loans") - col("due")).alias("off_cycle_count"),
        )
    )


def draw_outreach_sample(
    loans: DataFrame,
    as_of: date,
    seed: int,
    fractions: Mapping[str, Fraction] = OUTREACH_SHARES,
) -> DataFrame:
    """Draw a stratified sample with an exact fraction of each pool, reproducible from the seed."""
    pools = due_loans(loans, as_of).select("loan_id", "pool", "currency", "monthly_emi")
    return stratified_sample(pools, "pool", fractions, "loan_id", seed)


def find_missed_payments(
    loans: DataFrame,
    payments: DataFrame,
    as_of: date,
    lookback_days: int = 0,
    settled_only: bool = False,
) -> DataFrame:
    """Return the loans that were due on ``as_of`` and had no payment that day.

    ``lookback_days`` also counts payments from that many preceding days. With ``settled_only``,
    failed and pending attempts do not count as payments.
    """
    payment_date = col("payment_date")
    is_settled = col("status") == SETTLED
    is_recent = payment_date >= lit(as_of - timedelta(days=lookback_days))
    payment_activity = (
        payments.filter(payment_date <= lit(as_of))
        .groupBy(col("loan_reference_id").alias("loan_id"))
        .agg(
            bool_or(is_recent & is_settled if settled_only else is_recent).alias(
                "has_paid"
            ),
            F.max(when(is_settled & (payment_date < lit(as_of)), payment_date)).alias(
                "last_settled_date"
            ),
        )
    )
    return (
        due_loans(loans, as_of)
        .filter(col("pool") == DUE)
        .join(payment_activity, "loan_id", "left")
        .filter(~col("has_paid").eqNullSafe(True))
        .select("loan_id", "currency", "monthly_emi", "due_day", "last_settled_date")
    )


def find_off_cycle_payments(
    payments: DataFrame, loans: DataFrame, references: DataFrame | None = None
) -> DataFrame:
    """Return the payments on known loans that were made when the loan was not due."""
    payment_details = payments.select(*PAYMENT_KEY, "payment_date", "status", "amount")
    matched = with_loan_details(
        payment_details, loans, "origination_date", how="inner", references=references
    )
    return (
        with_pool(matched, col("payment_date"))
        .filter(col("pool") == OFF_CYCLE)
        .select(*payment_details.columns, "day_gap", "age_days")
    )


def _day_gap(billing_date: Column) -> Column:
    return F.abs(dayofmonth(billing_date) - col("due_day"))


def _is_near_due_day(day_gap: Column) -> Column:
    return (day_gap <= DUE_TOLERANCE_DAYS) | (day_gap >= WRAP_AROUND_DAYS)
