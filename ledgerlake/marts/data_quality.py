"""Data quality checks on feed deliveries and the silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, lit

from ledgerlake.functions.dates import parse_mixed_date, parse_utc_timestamp, utc_date
from ledgerlake.loans.policy import (
    APR_PERCENTS,
    CREDIT_SCORES,
    PRINCIPALS,
    RISK_TIERS,
    TERMS_IN_MONTHS,
)
from ledgerlake.operators.quality import Rule
from ledgerlake.operators.timeseries import explode_date_span
from ledgerlake.schemas import LINE_KEY

STANDARD_RULES = (
    Rule("loan_psn_not_null", "loans", "psn", "not_null"),
    Rule("loan_email_not_null", "loans", "email", "not_null"),
    Rule("loan_tier_accepted", "loans", "risk_tier", "accepted_values", RISK_TIERS),
    Rule(
        "loan_term_accepted", "loans", "term_months", "accepted_values", TERMS_IN_MONTHS
    ),
    Rule("loan_score_range", "loans", "internal_credit_score", "range", CREDIT_SCORES),
    Rule("loan_principal_range", "loans", "principal_amount", "range", PRINCIPALS),
    Rule("loan_apr_range", "loans", "apr_pct", "range", APR_PERCENTS),
    Rule(
        "loan_currency_known",
        "loans",
        "currency",
        "references",
        ("currencies", "currency"),
    ),
    Rule("payment_id_unique", "payments", "transaction_id", "unique"),
    Rule(
        "payment_loan_known",
        "payments",
        "loan_reference_id",
        "references",
        ("loans", "loan_id"),
    ),
    Rule("fx_rate_positive", "quotes", "exchange_rate", "positive"),
    Rule("fx_time_not_null", "quotes", "exchange_rate_timestamp", "not_null"),
)

# A record normally lands on the day after its business date.
EXPECTED_DELAY_DAYS = 1


def delivery_audit(loan_records: DataFrame, payment_records: DataFrame) -> DataFrame:
    """Count files, delivered rows, distinct lines and late lines per feed and landing date.

    A date with zero files indicates a missed delivery.
    """
    payment_date = utc_date(parse_utc_timestamp("transaction_timestamp"))
    delays = _compute_delivery_delays(
        loan_records, "loans", parse_mixed_date("origination_date")
    ).union(_compute_delivery_delays(payment_records, "payments", payment_date))
    group_cols = ["feed", "landing_date"]
    line_counts = delays.groupBy(*group_cols, *LINE_KEY, "delay").count()
    count_exprs = {
        "files": count_distinct("source_file"),
        "delivered_rows": F.sum("count"),
        "distinct_lines": count("*"),
        "late_lines": count_if(col("delay") > EXPECTED_DELAY_DAYS),
    }
    delivery_stats = line_counts.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max("delay").alias("max_delay_days"),
    )
    date_spine = explode_date_span(delays, ["feed"], "landing_date")
    return date_spine.join(delivery_stats, group_cols, "left").fillna(
        0, list(count_exprs)
    )


def _compute_delivery_delays(
    records: DataFrame, feed: str, business_date: Column
) -> DataFrame:
    landing_date = utc_date("landed_at")
    return records.select(
        lit(feed).alias("feed"),
        landing_date.alias("landing_date"),
        *LINE_KEY,
        datediff(landing_date, business_date).alias("delay"),
    )
