"""Streaming jobs. Each processes all available feed data and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.book import get_table_provider
from ledgerlake.lakehouse import Lakehouse
from ledgerlake.servicing.ledger import ACCOUNT_KEY, TERM_COLUMNS
from ledgerlake.sources.feeds import stream_feed
from ledgerlake.sources.storage import materialize
from ledgerlake.streaming.balances import track_balances
from ledgerlake.streaming.channel_health import track_channel_health
from ledgerlake.streaming.daily_rates import track_daily_ranges
from ledgerlake.streaming.deduplication import DEFAULT_RETENTION, track_payment_reports
from ledgerlake.streaming.first_payment import track_first_payments
from ledgerlake.streaming.pending import track_pending
from ledgerlake.streaming.retry_sessions import track_sessions


def stream_payment_dedup(
    spark: SparkSession, source: str, retention: str = DEFAULT_RETENTION
) -> DataFrame:
    """Drop exact duplicates from the payment stream, across micro-batches and restarts."""
    return track_payment_reports(
        Lakehouse(spark), _stream_payment_records(spark, source), retention
    )


def stream_fx_daily_rates(spark: SparkSession, source: str) -> DataFrame:
    """Maintain each currency pair's daily open, high, low and close (OHLC) rates."""
    return track_daily_ranges(
        Lakehouse(spark), stream_feed(spark, source, "fx_responses")
    )


def stream_channel_health(spark: SparkSession, source: str) -> DataFrame:
    """Monitor failure rates per payment channel in sliding windows, and flag likely outages."""
    return track_channel_health(
        Lakehouse(spark), _stream_payment_records(spark, source)
    )


def stream_loan_balances(spark: SparkSession, source: str) -> DataFrame:
    """Maintain the balance of each loan with payments, handling duplicates and corrections."""
    loans_df = materialize(
        get_table_provider(spark, source).loans.select(*ACCOUNT_KEY, *TERM_COLUMNS)
    )
    return track_balances(
        Lakehouse(spark), _stream_payment_records(spark, source), loans_df
    )


def stream_pending_timeouts(spark: SparkSession, source: str) -> DataFrame:
    """Track pending payments, and flag those with no outcome within three days."""
    return track_pending(Lakehouse(spark), _stream_payment_records(spark, source))


def stream_retry_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each loan's payment attempts to measure how often borrowers retry."""
    return track_sessions(Lakehouse(spark), _stream_payment_records(spark, source))


def stream_first_payment(spark: SparkSession, source: str) -> DataFrame:
    """Join the loan and payment streams to detect loans with no payment in their first 45 days."""
    loans_df = stream_feed(spark, source, "loan_records")
    return track_first_payments(
        Lakehouse(spark), loans_df, _stream_payment_records(spark, source)
    )


def _stream_payment_records(spark: SparkSession, source: str) -> DataFrame:
    return stream_feed(spark, source, "payment_records")
