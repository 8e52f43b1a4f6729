"""Streaming aggregation of daily exchange rate ranges per currency pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, unix_seconds

from ledgerlake.functions.dates import utc_date
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.rates.daily import CURRENCY_PAIR_KEY, filter_dated_quotes
from ledgerlake.rates.payloads import extract_quotes


def compute_daily_ranges(quotes: DataFrame) -> DataFrame:
    """Compute open, high, low and close per pair and day; timestamp ties use the lowest rate."""
    rate = col("exchange_rate")
    epoch_seconds = unix_seconds("exchange_rate_timestamp")
    return (
        filter_dated_quotes(quotes)
        .groupBy(
            utc_date("exchange_rate_timestamp").alias("exchange_date"),
            *CURRENCY_PAIR_KEY,
        )
        .agg(
            min_by(rate, struct(epoch_seconds, rate)).alias("open_rate"),
            min_by(rate, struct(-epoch_seconds, rate)).alias("close_rate"),
            F.min(rate).alias("low_rate"),
            F.max(rate).alias("high_rate"),
            count("*").alias("quotes"),
        )
    )


def track_daily_ranges(lake: Lakehouse, responses: DataFrame) -> DataFrame:
    """Upsert the daily ranges affected by a stream of responses and return the table.

    State is one entry per pair and day, so no watermark is needed and late quotes are never lost.
    Each batch contains full aggregates rather than increments, so replays are idempotent.
    """
    ranges_table = lake.open_for_update(tables.FX_DAILY_RANGES)
    ranges = compute_daily_ranges(extract_quotes(responses))
    return lake.follow(ranges, ranges_table, ranges_table.upsert, "update")
