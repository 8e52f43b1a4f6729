"""Loan origination fact table and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    when,
)

from ledgerlake.functions.dates import date_key
from ledgerlake.loans.borrowers import with_borrower_key
from ledgerlake.marts.markets import with_market
from ledgerlake.rates.conversion import attach_rate, to_usd
from ledgerlake.servicing.schedule import total_due

ROLLUP_LABEL = "ALL"


def build_new_loans_fact(
    loans: DataFrame, calendar: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per loan with its dimension keys, terms, risk and USD principal at origination.

    Any loan columns named in ``extra_columns`` are passed through to the output.
    """
    facts = with_borrower_key(loans).select(
        "loan_id",
        "borrower_key",
        date_key("origination_date").alias("date_key"),
        "currency",
        "product_type",
        "principal_amount",
        "apr_pct",
        "term_months",
        "monthly_emi",
        total_due().alias("total_due"),
        "internal_credit_score",
        "risk_tier",
        "disbursement_method",
        "origination_date",
        *extra_columns,
    )
    return (
        attach_rate(facts, calendar, col("origination_date"), spread_by="loan_id")
        .withColumn("principal_usd", to_usd("principal_amount"))
        .drop("origination_date", "rate_date")
    )


def rollup_by_market(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roll up :func:`build_new_loans_fact` by market, currency and month, with a grand total."""
    date_str = col("date_key").cast("string")
    month = concat_ws("-", date_str.substr(1, 4), date_str.substr(5, 2)).alias(
        "origination_month"
    )
    enriched = with_market(
        facts.select("currency", month, "borrower_key", "principal_usd"), lookup
    )
    group_columns = ("market", "currency", "origination_month")
    level = (
        when(grouping("market") == 1, "total")
        .when(grouping("currency") == 1, "market")
        .when(grouping("origination_month") == 1, "currency")
        .otherwise("month")
    )
    rolled_up = enriched.rollup(*group_columns).agg(
        level.alias("rollup_level"),
        count("*").alias("loans"),
        count_distinct("borrower_key").alias("borrowers"),
        F.sum("principal_usd").alias("principal_usd"),
        count_if(col("principal_usd").isNull()).alias("unconverted_loans"),
    )
    # Each rollup level covers all loans, so the sum within a level is the grand total.
    total_loans = F.sum("loans").over(Window.partitionBy("rollup_level"))
    return rolled_up.select(
        "rollup_level",
        *(coalesce(name, lit(ROLLUP_LABEL)).alias(name) for name in group_columns),
        "loans",
        "borrowers",
        "principal_usd",
        "unconverted_loans",
        (col("loans") / total_loans).alias("loan_share"),
    )
