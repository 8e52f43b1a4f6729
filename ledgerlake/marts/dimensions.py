"""Conformed dimensions. The borrower dimension is in :mod:`ledgerlake.loans.borrowers`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofmonth,
    desc,
    explode,
    last_day,
    lit,
    max_by,
    month,
    quarter,
    year,
    zeroifnull,
)

from ledgerlake.functions.dates import date_key, utc_date
from ledgerlake.operators.ranking import deduplicate
from ledgerlake.operators.timeseries import explode_date_span
from ledgerlake.rates.daily import filter_usable_quotes
from ledgerlake.servicing.schedule import due_date

_SATURDAY = 6


def currency_dimension(lookup: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build one row per currency in the lookup or quoted against USD, with its latest rate."""
    dated_quotes = filter_usable_quotes(quotes).withColumn(
        "day", utc_date("exchange_rate_timestamp")
    )
    closing_quotes = deduplicate(
        dated_quotes,
        ["day", "target_currency"],
        [desc("exchange_rate_timestamp"), "exchange_rate"],
    )
    quote_stats = closing_quotes.groupBy(col("target_currency").alias("currency")).agg(
        F.min("day").alias("first_quote_date"),
        F.max("day").alias("last_quote_date"),
        count("*").alias("quoted_days"),
        max_by("exchange_rate", "day").alias("latest_rate"),
    )
    flagged_lookup = lookup.withColumn("listed", lit(True))
    return flagged_lookup.join(quote_stats, "currency", "full").select(
        "currency",
        col("listed").isNotNull().alias("in_lookup"),
        "customer_location",
        "market",
        "first_quote_date",
        "last_quote_date",
        zeroifnull("quoted_days").alias("quoted_days"),
        "latest_rate",
    )


def build_date_dimension(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Build a contiguous date dimension covering every origination, instalment and payment."""
    loan_date_bounds = array("origination_date", due_date(col("term_months")))
    return build_calendar(
        loans.select(explode(loan_date_bounds)).union(payments.select("payment_date"))
    )


def build_calendar(dates: DataFrame) -> DataFrame:
    """Build a contiguous calendar from the min to the max date of a single-column DataFrame."""
    day = col("calendar_date")
    weekday = F.weekday(day) + 1
    return explode_date_span(dates.toDF("calendar_date"), [], "calendar_date").select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("calendar_year"),
        quarter(day).alias("calendar_quarter"),
        month(day).alias("calendar_month"),
        dayofmonth(day).alias("day_of_month"),
        weekday.alias("iso_weekday"),
        (weekday >= _SATURDAY).alias("is_weekend"),
        (day == last_day(day)).alias("is_month_end"),
    )
