"""Data quality checks on the rate feed. One bad rate distorts every amount converted with it."""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    exists,
    floor,
    get,
    map_values,
    size,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from ledgerlake.functions.dates import from_epoch_seconds, utc_date
from ledgerlake.functions.json_text import parse_numeric_map
from ledgerlake.operators.timeseries import explode_date_span
from ledgerlake.rates.conversion import attach_rate
from ledgerlake.rates.daily import (
    BASE_CURRENCY,
    CURRENCY_PAIR_KEY,
    filter_dated_quotes,
    get_first_daily_quotes,
    compute_usd_daily_rates,
)
from ledgerlake.rates.payloads import LANDED, classify_responses, parse_payload_metadata


def compute_fetch_health(responses_df: DataFrame) -> DataFrame:
    """Count calls by outcome for every date of the feed, and add the latest quote's age in days.

    Successful responses do not guarantee new rates, so a payload only counts as a quote if it has
    a base currency, a positive rate and a date no later than its fetch date. The age keeps
    increasing during an outage and is null only before the first quote.
    """
    outcome = col("outcome")
    landing_date = col("landing_date")
    metadata = parse_payload_metadata("body")
    quote_date = utc_date(from_epoch_seconds(metadata["time_last_update_unix"]))
    has_rate = exists(
        map_values(parse_numeric_map("body", "rates")),
        lambda rate: (rate > 0) & (rate < inf),
    )
    is_valid_quote = (
        (outcome == LANDED)
        & metadata["base_code"].isNotNull()
        & (quote_date <= landing_date)
        & has_rate
    )
    count_exprs = {
        "calls": count("*"),
        "landed": count_if(outcome == LANDED),
        "http_errors": count_if(outcome == "http_error"),
        "bad_bodies": count_if(outcome == "bad_body"),
    }
    latest_quote_date = F.max(when(is_valid_quote, quote_date)).alias("newest")
    daily_stats_df = (
        classify_responses(responses_df)
        .groupBy(landing_date)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()), latest_quote_date
        )
    )
    fetch_dates_df = responses_df.select(utc_date("fetched_at").alias("landing_date"))
    # An unpartitioned window is safe here because there is only one row per calendar day.
    quote_age_days = datediff(
        landing_date, F.max("newest").over(Window.orderBy(landing_date))
    )
    return (
        explode_date_span(fetch_dates_df, [], "landing_date")
        .join(daily_stats_df, "landing_date", "left")
        .fillna(0, list(count_exprs))
        .select(landing_date, *count_exprs, quote_age_days.alias("quote_age_days"))
    )


def detect_rate_spikes(
    quotes: DataFrame, tolerance: float = 0.02, half_window_days: int = 7
) -> DataFrame:
    """Find daily USD rates whose relative deviation from the rolling median exceeds ``tolerance``.

    The window is centered on each day and excludes it. ``neighbours`` counts the rates in it.
    """
    currency_window = Window.partitionBy("currency").orderBy(unix_date("rate_date"))
    preceding_rates = collect_list("rate").over(
        currency_window.rangeBetween(-half_window_days, -1)
    )
    following_rates = collect_list("rate").over(
        currency_window.rangeBetween(1, half_window_days)
    )
    neighbour_count = size("around")
    median_low, median_high = (
        get("around", floor(n / 2).cast("int"))
        for n in (neighbour_count - 1, neighbour_count)
    )
    median_rate = median_low / 2 + median_high / 2
    return (
        compute_usd_daily_rates(quotes)
        .withColumn("around", sort_array(concat(preceding_rates, following_rates)))
        .select(
            "currency",
            "rate_date",
            "rate",
            median_rate.alias("usual_rate"),
            (try_divide("rate", median_rate) - 1).alias("deviation"),
            neighbour_count.alias("neighbours"),
        )
        .filter(F.abs("deviation") > tolerance)
    )


def compute_cross_rate_gaps(
    quotes: DataFrame, calendar: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare each daily rate with a non-USD base to the cross rate implied by the two USD rates.

    ``implied_rate``, ``gap`` and ``consistent`` are null when either USD rate is missing.
    """
    exchange_date = col("exchange_date")
    quoted_rate = col("exchange_rate")
    cross_quotes_df = filter_dated_quotes(quotes).filter(
        (col("source_currency") != BASE_CURRENCY) & (quoted_rate > 0)
    )
    rates_df = get_first_daily_quotes(cross_quotes_df).select(
        exchange_date, *CURRENCY_PAIR_KEY, quoted_rate
    )
    for currency_col in CURRENCY_PAIR_KEY:
        rates_df = attach_rate(
            rates_df,
            calendar,
            exchange_date,
            col(currency_col),
            name=f"{currency_col}_rate",
        )
    implied_rate = col("target_currency_rate") / col("source_currency_rate")
    gap = try_divide(quoted_rate, implied_rate) - 1
    return rates_df.select(
        exchange_date,
        *CURRENCY_PAIR_KEY,
        quoted_rate.alias("quoted_rate"),
        implied_rate.alias("implied_rate"),
        gap.alias("gap"),
        (F.abs(gap) <= tolerance).alias("consistent"),
    )
