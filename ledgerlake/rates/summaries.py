"""Incrementally maintained quote summaries per currency pair and day.

The daily rate uses a day's first quote, the rate calendar its first positive quote, and the
currency dimension its last positive quote. All three are min or max aggregates, so they tolerate
late, out-of-order and duplicate quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    inline,
    max_by,
    struct,
    when,
)

from ledgerlake.functions.dates import utc_date
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.rates.daily import CURRENCY_PAIR_KEY, filter_dated_quotes


def summarize_days(quotes: DataFrame) -> DataFrame:
    """Return the first, first positive and last positive quote per currency pair and day.

    Timestamp ties are broken by the lowest rate.
    """
    timestamp = col("exchange_rate_timestamp")
    rate = col("exchange_rate")
    quote = struct(timestamp, rate)
    return (
        filter_dated_quotes(quotes)
        .groupBy(utc_date(timestamp).alias("exchange_date"), *CURRENCY_PAIR_KEY)
        .agg(
            F.min(quote).alias("first"),
            F.min(when(rate > 0, quote)).alias("first_positive"),
            max_by(quote, when(rate > 0, struct(timestamp, -rate))).alias(
                "last_positive"
            ),
        )
    )


def summaries_to_quotes(summaries: DataFrame) -> DataFrame:
    """Explode summaries into quote rows, which yield the same daily results as the full data."""
    summary_quotes = array_compact(array("first", "first_positive", "last_positive"))
    return summaries.select(*CURRENCY_PAIR_KEY, inline(array_distinct(summary_quotes)))


def upsert_daily_summaries(lake: Lakehouse) -> DataFrame:
    """Merge new silver quotes into the stored summaries, and return the summaries as quote rows.

    Previously processed quotes are not reread, and only months with a changed summary are rewritten.
    """
    summary_table = lake.open_for_update(tables.FX_DAY_SUMMARIES)

    def merge_batch(quotes: DataFrame) -> None:
        summary_table.merge(
            summarize_days(quotes),
            lambda combined: summarize_days(summaries_to_quotes(combined)),
        )

    return summaries_to_quotes(
        lake.follow(
            lake.table(tables.FX_SILVER).read_stream(), summary_table, merge_batch
        )
    )
