"""Loan stacking detection: loans originated while the borrower had other loans open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from ledgerlake.functions.dates import END_OF_TIME
from ledgerlake.loans.borrowers import with_borrower_key
from ledgerlake.operators.history import build_scd2_history
from ledgerlake.operators.joins import lookup_join
from ledgerlake.servicing.ledger import ACCOUNT_KEY, TERM_COLUMNS
from ledgerlake.servicing.state import DEFAULT, PAID_OFF, compute_status_checkpoints

_BORROWER_DAY_KEY = ["borrower_key", "origination_date"]


def find_stacked_loans(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return loans whose borrower had open loans from earlier days, with their count and recency.

    To avoid a self-join, each status interval adds 1 to its borrower's count when it starts and
    subtracts 1 when it ends, and these deltas are summed per day. A borrower's window partition
    therefore has at most one row per calendar day, however many loans share the borrower key.
    """
    keyed_loans = with_borrower_key(loans).select(
        *ACCOUNT_KEY, *TERM_COLUMNS, "borrower_key"
    )
    status_history = build_scd2_history(
        compute_status_checkpoints(keyed_loans, payments),
        [*ACCOUNT_KEY, *_BORROWER_DAY_KEY],
        "day",
        "loan_status",
    )

    running_window = Window.partitionBy("borrower_key").orderBy("day")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    is_origination = col("open_until").isNotNull()
    prior_originations = collect_list(
        when(is_origination, struct("day", "open_until"))
    ).over(preceding_window)
    open_originations = F.filter(
        prior_originations, lambda x: x["open_until"] > col("day")
    )
    exposure = (
        _compute_daily_deltas(status_history)
        .select(
            "borrower_key",
            col("day").alias("origination_date"),
            "open_until",
            F.sum("open_change").over(running_window).alias("open_loans"),
            F.sum("default_change").over(running_window).alias("defaulted_loans"),
            datediff("day", array_max(open_originations)["day"]).alias(
                "days_since_previous"
            ),
        )
        .filter(is_origination & (col("open_loans") > 0))
        .drop("open_until")
    )
    stacked_loans = lookup_join(
        keyed_loans.select("loan_id", *_BORROWER_DAY_KEY),
        exposure,
        _BORROWER_DAY_KEY,
        spread_by=["loan_id"],
    )
    return stacked_loans.select("loan_id", *exposure.columns)


def _compute_daily_deltas(status_history: DataFrame) -> DataFrame:
    """Return the changes in open and defaulted loan counts per borrower and day.

    ``open_until`` is the date until which any loan originated that day remains open.
    """
    end_date = coalesce("valid_to", lit(END_OF_TIME))
    is_open = col("loan_status") != PAID_OFF
    in_default = col("loan_status") == DEFAULT
    # A loan prepaid before its origination still counts as an origination, but is never open.
    open_until = when(is_open, end_date).otherwise(col("origination_date"))

    def build_delta(day: Column, step: int) -> Column:
        return struct(day.alias("day"), lit(step).alias("step"))

    deltas = array(
        build_delta(col("origination_date"), 0),
        # Loans originated on the same day do not count against each other.
        build_delta(greatest("valid_from", date_add("origination_date", 1)), 1),
        build_delta(end_date, -1),
    )
    return (
        status_history.select("*", inline(deltas))
        .groupBy("borrower_key", "day")
        .agg(
            F.sum(col("step") * is_open.cast("int")).alias("open_change"),
            F.sum(col("step") * in_default.cast("int")).alias("default_change"),
            F.max(when(col("step") == 0, open_until)).alias("open_until"),
        )
    )
