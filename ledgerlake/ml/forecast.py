"""Forecast daily cash collections.

The forecast has two components. Most cash is on-cycle, arriving within a few days of a due date:
the schedule gives its timing, and each loan's recent payment history gives the expected fraction of
its instalment. The rest, such as catch-up payments and payments for pooled or unknown loans,
arrives evenly and is projected at its recent run rate.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    least,
    lit,
    months_between,
    sequence,
    struct,
    when,
    zeroifnull,
)

from ledgerlake.functions.money import money_sum, ratio
from ledgerlake.marts.collections import aggregate_instalments_by_day
from ledgerlake.schemas import MONEY_TOTAL
from ledgerlake.servicing.ledger import (
    ACCOUNT_KEY,
    TERM_COLUMNS,
    select_settled_payments,
)
from ledgerlake.servicing.schedule import due_date, instalments_due_before, total_due
from ledgerlake.sources.storage import materialize

HORIZON_DAYS = 28

_ON_CYCLE_DAYS = 3
_HISTORY_DAYS = 91
# A loan with more payment days than this in the history window is not on a monthly cycle.
_STEADY_PAYER_DAYS = 26
# Each loan's collection rate is smoothed with this many instalments at the portfolio-wide rate.
_PRIOR_INSTALMENTS = 3


def forecast_collections(
    loans: DataFrame,
    payments: DataFrame,
    start: date,
    horizon_days: int = HORIZON_DAYS,
    max_instalments_met: float = 3.0,
) -> DataFrame:
    """Forecast daily collections per currency from ``start``, using only data dated before it.

    The output also includes actuals and a baseline, the mean of the previous ``horizon_days`` days.
    Each day in a loan's payment history is capped at ``max_instalments_met`` instalments, because
    larger amounts are payoffs or errors and do not predict the next instalment. Pass infinity to
    disable the cap.
    """
    day = col("payment_date")
    existing_loans = materialize(
        loans.filter(col("origination_date") < lit(start)).select(
            *ACCOUNT_KEY, *TERM_COLUMNS
        )
    )
    daily_cash = materialize(
        _aggregate_daily_cash(existing_loans, payments, max_instalments_met)
    )
    history = daily_cash.filter(day < lit(start))
    loan_stats = _summarize_payment_history(history, start, horizon_days)

    run_rate_cash = when(col("is_steady"), col("recent")).otherwise(
        col("recent_off_cycle")
    )
    horizon = sequence(lit(start), lit(start + timedelta(days=horizon_days - 1)))
    run_rates = (
        loan_stats.groupBy("currency")
        .agg(
            ratio(money_sum("recent"), lit(horizon_days)).alias("baseline_amount"),
            ratio(money_sum(run_rate_cash), lit(horizon_days)).alias("even_level"),
        )
        .withColumn("forecast_date", explode(horizon))
    )
    join_keys = ["currency", "forecast_date"]
    actuals = daily_cash.groupBy("currency", day.alias("forecast_date")).agg(
        F.sum("amount").alias("paid")
    )
    return (
        run_rates.join(
            _forecast_on_cycle_cash(existing_loans, history, loan_stats, start),
            join_keys,
            "left",
        )
        .join(actuals, join_keys, "left")
        .select(
            *join_keys,
            zeroifnull("paid").cast(MONEY_TOTAL).alias("actual_amount"),
            "baseline_amount",
            (zeroifnull("on_cycle") + col("even_level")).alias("forecast_amount"),
        )
    )


def _aggregate_daily_cash(
    loans: DataFrame, payments: DataFrame, max_instalments_met: float
) -> DataFrame:
    """Sum settled payments per loan and day; on-cycle rows get their ``lag`` from the due date."""
    nearest_instalment = F.round(months_between("payment_date", "origination_date"))
    lag = datediff("payment_date", due_date(nearest_instalment))
    is_on_cycle = nearest_instalment.between(1, col("term_months")) & (
        F.abs(lag) <= _ON_CYCLE_DAYS
    )
    instalments_met = least(
        ratio(col("amount"), col("monthly_emi")), lit(max_instalments_met)
    )
    return (
        select_settled_payments(payments)
        .groupBy(*ACCOUNT_KEY, "payment_date")
        .agg(money_sum("amount").alias("amount"))
        .join(loans, ACCOUNT_KEY, "left")
        .select(
            *ACCOUNT_KEY,
            "payment_date",
            "amount",
            when(is_on_cycle, lag).alias("lag"),
            when(is_on_cycle, instalments_met).alias("met"),
        )
    )


def _in_lookback_window(days: int, start: date) -> Column:
    return col("payment_date") >= lit(start - timedelta(days=days))


def _summarize_payment_history(
    history: DataFrame, start: date, recent_days: int
) -> DataFrame:
    """Aggregate each loan's total paid, instalments recently paid on time, and recent cash."""
    in_history_window = _in_lookback_window(_HISTORY_DAYS, start)
    recent_amount = when(_in_lookback_window(recent_days, start), col("amount"))
    return history.groupBy(*ACCOUNT_KEY).agg(
        money_sum("amount").alias("paid"),
        F.sum(when(in_history_window, col("met"))).alias("met"),
        (count_if(in_history_window) > _STEADY_PAYER_DAYS).alias("is_steady"),
        money_sum(recent_amount).alias("recent"),
        money_sum(when(col("lag").isNull(), recent_amount)).alias("recent_off_cycle"),
    )


def _forecast_on_cycle_cash(
    loans: DataFrame, history: DataFrame, loan_stats: DataFrame, start: date
) -> DataFrame:
    """Forecast the cash collected around due dates, per currency and day."""
    history_start = lit(start - timedelta(days=_HISTORY_DAYS))
    due_count = instalments_due_before(lit(start)) - instalments_due_before(
        history_start
    )

    on_cycle_cash = history.filter(
        _in_lookback_window(_HISTORY_DAYS, start) & col("lag").isNotNull()
    )
    met_by_lag = dict(on_cycle_cash.groupBy("lag").agg(F.sum("met")).collect())
    total_met = sum(met_by_lag.values())
    portfolio_rate = total_met / (loans.agg(F.sum(due_count)).first()[0] or 1)
    lag_distribution = [
        struct(lit(lag).alias("lag"), lit(met / (total_met or 1)).alias("share"))
        for lag, met in (met_by_lag or {0: 1.0}).items()
    ]

    smoothed_met = zeroifnull("met") + _PRIOR_INSTALMENTS * portfolio_rate
    is_off_schedule = col("is_steady") | (col("paid") >= total_due())
    loan_rate = when(is_off_schedule, 0.0).otherwise(
        smoothed_met / (due_count + _PRIOR_INSTALMENTS)
    )
    expected = loans.join(loan_stats, ACCOUNT_KEY, "left").withColumn(
        "monthly_emi", col("monthly_emi") * loan_rate
    )
    return (
        aggregate_instalments_by_day(expected)
        .select("*", inline(array(*lag_distribution)))
        .groupBy("currency", date_add("due_date", col("lag")).alias("forecast_date"))
        .agg(F.sum(col("expected_amount") * col("share")).alias("on_cycle"))
    )
