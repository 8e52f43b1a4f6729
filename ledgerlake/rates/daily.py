"""Daily exchange rates. A day's rate is its earliest quote, with ties broken by lowest rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lag,
    log,
    stddev_samp,
    unix_date,
)

from ledgerlake.operators.timeseries import (
    forward_fill,
    first_per_day,
    with_previous_and_change,
)

BASE_CURRENCY = "USD"
MAX_RATE_AGE_DAYS = 7
CURRENCY_PAIR_KEY = ("source_currency", "target_currency")

_PUBLISHED_DECIMAL_PLACES = 4


def filter_dated_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null source currency and timestamp."""
    return quotes.filter(
        col("source_currency").isNotNull() & col("exchange_rate_timestamp").isNotNull()
    )


def filter_usable_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes that are valid for conversion: timestamped, USD-based and positive."""
    return filter_dated_quotes(quotes).filter(
        (col("source_currency") == BASE_CURRENCY) & (col("exchange_rate") > 0)
    )


def get_first_daily_quotes(quotes: DataFrame) -> DataFrame:
    """Return the earliest quote for each currency pair and ``exchange_date``."""
    return first_per_day(
        quotes,
        CURRENCY_PAIR_KEY,
        "exchange_rate_timestamp",
        ["exchange_rate"],
        "exchange_date",
    )


def daily_rate_changes(quotes: DataFrame) -> DataFrame:
    """Compute each pair's daily rate and change from the previous quoted day, to four decimals.

    The change is computed from unrounded rates, so rounding alone never appears as a rate change.
    """
    daily_df = get_first_daily_quotes(filter_dated_quotes(quotes))
    return with_previous_and_change(
        daily_df, CURRENCY_PAIR_KEY, "exchange_date", "exchange_rate"
    ).select(
        "exchange_date",
        *CURRENCY_PAIR_KEY,
        F.round("exchange_rate", _PUBLISHED_DECIMAL_PLACES).alias("exchange_rate"),
        F.round("previous", _PUBLISHED_DECIMAL_PLACES).alias("previous_day_rate"),
        F.round("change", _PUBLISHED_DECIMAL_PLACES).alias("rate_variance"),
    )


def order_rates(daily_rates_df: DataFrame) -> DataFrame:
    """Sort by date descending, then by target and source currency."""
    return daily_rates_df.orderBy(
        desc("exchange_date"), "target_currency", "source_currency"
    )


def compute_usd_daily_rates(quotes: DataFrame) -> DataFrame:
    """Return the unrounded rate (units per USD) for each non-USD currency and quoted day."""
    non_usd_df = filter_usable_quotes(quotes).filter(
        col("target_currency") != BASE_CURRENCY
    )
    return get_first_daily_quotes(non_usd_df).select(
        col("target_currency").alias("currency"),
        col("exchange_rate").alias("rate"),
        col("exchange_date").alias("rate_date"),
    )


def rate_calendar(
    quotes: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS
) -> DataFrame:
    """Return the effective rate per currency and date, forward-filled up to ``max_age_days``."""
    filled_df = forward_fill(
        compute_usd_daily_rates(quotes),
        ["currency"],
        "rate_date",
        max_age_days,
        "calendar_date",
    )
    return filled_df.select("currency", "calendar_date", "rate", "rate_date")


def compute_volatility(quotes: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the rolling standard deviation of each currency's daily log returns."""
    currency_window = Window.partitionBy("currency").orderBy(unix_date("rate_date"))
    trailing_window = currency_window.rangeBetween(1 - window_days, Window.currentRow)
    log_return = log(col("rate") / lag("rate").over(currency_window))
    return (
        compute_usd_daily_rates(quotes)
        .withColumn("log_return", log_return)
        .select(
            "currency",
            "rate_date",
            "log_return",
            count("log_return").over(trailing_window).alias("observations"),
            stddev_samp("log_return").over(trailing_window).alias("volatility"),
            avg("rate").over(trailing_window).alias("mean_rate"),
        )
    )
