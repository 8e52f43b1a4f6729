"""Point-in-time loan state, derived only from loan terms and settled payments.

The status that the origination system sends is never updated, so it is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerlake.functions.dates import END_OF_TIME, month_end_range
from ledgerlake.functions.money import floor_divide
from ledgerlake.operators.history import build_scd2_history
from ledgerlake.schemas import MONEY, MONEY_TOTAL
from ledgerlake.servicing.ledger import ACCOUNT_KEY, select_settled_payments
from ledgerlake.servicing.schedule import due_date, total_due

ACTIVE = "Active"
PAID_OFF = "Paid Off"
DEFAULT = "Default"

DEFAULT_AFTER_DAYS = 90

STATE_COLUMNS = (
    *ACCOUNT_KEY,
    "total_due",
    "paid",
    "outstanding",
    "next_due_date",
    "days_past_due",
    "loan_status",
)


def outstanding() -> Column:
    """Return a loan's outstanding balance, given the ``paid`` column."""
    return greatest(total_due() - col("paid"), lit(0)).cast(MONEY)


def oldest_unpaid_instalment() -> Column:
    """Return the number of the first instalment not covered by ``paid``, or null if paid off."""
    paid_instalments = floor_divide(col("paid"), col("monthly_emi"))
    return when(col("paid") < total_due(), paid_instalments + 1)


def snapshot_loans(
    loans: DataFrame,
    payments: DataFrame,
    as_of: date,
    default_days: int = DEFAULT_AFTER_DAYS,
) -> DataFrame:
    """Return the loans originated by ``as_of``, with all their columns and their state that day."""
    paid_totals = (
        select_settled_payments(payments)
        .filter(col("payment_date") <= lit(as_of))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.sum("amount").alias("paid"))
    )
    loans_with_paid = (
        loans.filter(col("origination_date") <= lit(as_of))
        .join(paid_totals, ACCOUNT_KEY, "left")
        .withColumn("paid", zeroifnull("paid").cast(MONEY_TOTAL))
    )
    return with_loan_state(loans_with_paid, lit(as_of), default_days)


def compute_loan_state(
    loans: DataFrame,
    payments: DataFrame,
    as_of: date,
    default_days: int = DEFAULT_AFTER_DAYS,
) -> DataFrame:
    """Return each loan's paid and outstanding amounts, days past due and status on ``as_of``."""
    return snapshot_loans(loans, payments, as_of, default_days).select(*STATE_COLUMNS)


def snapshot_loans_on_dates(
    loans: DataFrame, payments: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Like :func:`snapshot_loans` for several dates at once, returned in the ``day`` column."""
    snapshot_dates = lit(list(days)).cast("array<date>")
    return _sample_spans(
        _build_paid_spans(loans, payments), F.filter(snapshot_dates, _in_span)
    )


def snapshot_loans_at_age(
    loans: DataFrame, payments: DataFrame, age_days: int
) -> DataFrame:
    """Like :func:`snapshot_loans` for the ``day`` on which each loan is ``age_days`` old."""
    day = date_add("origination_date", age_days)
    return _sample_spans(
        _build_paid_spans(loans, payments).filter(_in_span(day)), array(day)
    )


def snapshot_loans_at_month_ends(
    loans: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Like :func:`snapshot_loans` for each month-end ``day`` from origination through ``as_of``."""
    end_date = least(date_sub("span_to", 1), lit(as_of))
    return _sample_spans(
        _build_paid_spans(loans, payments), month_end_range(col("span_from"), end_date)
    )


def compute_status_checkpoints(
    loans: DataFrame,
    payments: DataFrame,
    as_of: date = END_OF_TIME,
    default_days: int = DEFAULT_AFTER_DAYS,
) -> DataFrame:
    """Like :func:`snapshot_loans` for each ``day`` through ``as_of`` on which a status can change.

    These are the origination date, each payment date, and the date on which a period without
    payments reaches the default threshold. No other date needs to be evaluated.
    """
    checkpoints = expand_spans_to_checkpoints(
        _build_paid_spans(loans, payments), default_days
    )
    return checkpoints.filter(col("day") <= lit(as_of))


def expand_spans_to_checkpoints(
    spans: DataFrame, default_days: int = DEFAULT_AFTER_DAYS
) -> DataFrame:
    """Return the loan state at the start of each span and on any default date within it.

    Each input row is a loan with a constant ``paid`` total from ``span_from`` until ``span_to``.
    """
    start = col("span_from")
    default_date = date_add(due_date(oldest_unpaid_instalment()), default_days)
    default_date_in_span = when(
        (default_date > start) & (default_date < col("span_to")), default_date
    )
    return _sample_spans(
        spans, array(start, default_date_in_span), default_days
    ).dropna(subset="day")


def build_status_history(
    loans: DataFrame,
    payments: DataFrame,
    as_of: date,
    default_days: int = DEFAULT_AFTER_DAYS,
) -> DataFrame:
    """Build an SCD Type 2 history of each loan's status from origination through ``as_of``."""
    checkpoints = compute_status_checkpoints(loans, payments, as_of, default_days)
    return build_scd2_history(checkpoints, ACCOUNT_KEY, "day", "loan_status").drop(
        "currency"
    )


def _build_paid_spans(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Split each loan's lifetime into end-exclusive date spans in which ``paid`` is constant.

    Payments are pre-aggregated per day to limit skew: even a pooled loan with a large share of
    all payments contributes at most one row per calendar day to the window and the join.
    """
    day = col("payment_date")
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(day)
    running_totals = (
        select_settled_payments(payments)
        .groupBy(*ACCOUNT_KEY, day)
        .agg(F.sum("amount").alias("amount"))
        .select(
            *ACCOUNT_KEY,
            day,
            lag(day).over(account_window).alias("_previous_day"),
            lead(day).over(account_window).alias("_next_day"),
            F.sum("amount").over(account_window).alias("_paid"),
        )
    )

    def build_span(start: Column, end: Column, paid: Column) -> Column:
        return struct(
            greatest(start, col("origination_date")).alias("span_from"),
            coalesce(end, lit(END_OF_TIME)).alias("span_to"),
            paid.cast(MONEY_TOTAL).alias("paid"),
        )

    spans = array(
        when(
            col("_previous_day").isNull(),
            build_span(col("origination_date"), day, lit(0)),
        ),
        when(day.isNotNull(), build_span(day, col("_next_day"), col("_paid"))),
    )
    return (
        loans.join(running_totals, ACCOUNT_KEY, "left")
        .select(*loans.columns, inline(spans))
        .filter(col("span_from") < col("span_to"))
    )


def _in_span(day: Column) -> Column:
    return (day >= col("span_from")) & (day < col("span_to"))


def _sample_spans(
    spans: DataFrame, days: Column, default_days: int = DEFAULT_AFTER_DAYS
) -> DataFrame:
    sampled = spans.withColumn("day", explode(days)).drop("span_from", "span_to")
    return with_loan_state(sampled, col("day"), default_days)


def with_loan_state(
    loans_with_paid: DataFrame, day: Column, default_days: int = DEFAULT_AFTER_DAYS
) -> DataFrame:
    """Add the amounts, days past due and status on ``day`` to loans with a ``paid`` column."""
    status = (
        when(col("next_due_date").isNull(), PAID_OFF)
        .when(col("days_past_due") >= default_days, DEFAULT)
        .otherwise(ACTIVE)
    )
    derived_columns = {
        "total_due": total_due(),
        "outstanding": outstanding(),
        "next_due_date": due_date(oldest_unpaid_instalment()),
    }
    return (
        loans_with_paid.withColumns(derived_columns)
        .withColumn("days_past_due", greatest(datediff(day, "next_due_date"), lit(0)))
        .withColumn("loan_status", status)
    )
