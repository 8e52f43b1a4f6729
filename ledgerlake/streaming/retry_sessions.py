"""Sessionization of payment attempts per loan."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, unix_seconds

from ledgerlake.functions.dates import utc_date
from ledgerlake.lakehouse import Lakehouse, Table, UpdatableTable, tables
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.sessions import with_session_start
from ledgerlake.operators.timeseries import collect_distinct_days, get_earliest_day
from ledgerlake.payments.cleaning import FAILED, PAYMENT_KEY, SETTLED, check_payments
from ledgerlake.sources.storage import cached

SESSION_GAP_SECONDS = 1_800

_LOAN_COLUMN = "loan_reference_id"
_EVENT_TIME_COLUMN = "transaction_timestamp"


def extract_attempts(records: DataFrame) -> DataFrame:
    """Return the valid reports with only the columns needed for sessionization."""
    return check_payments(records).valid.select(
        *PAYMENT_KEY, _EVENT_TIME_COLUMN, "payment_channel", "status"
    )


def sessionize_attempts(attempts: DataFrame) -> DataFrame:
    """Return one row per loan and session. A gap of more than 30 minutes starts a new session."""
    session_key = [_LOAN_COLUMN, "session_start"]
    is_attempt = col("transaction_id").isNotNull()
    # Pre-aggregate by transaction and by channel to spread a long session's distinct counts
    # across tasks.
    return (
        with_session_start(
            attempts, [_LOAN_COLUMN], _EVENT_TIME_COLUMN, SESSION_GAP_SECONDS
        )
        .groupingSets(
            [[*session_key, "transaction_id"], [*session_key, "payment_channel"]],
            *session_key,
            "transaction_id",
            "payment_channel",
        )
        .agg(
            F.max(_EVENT_TIME_COLUMN).alias("last"),
            bool_or(col("status") == FAILED).alias("failed"),
            bool_or(col("status") == SETTLED).alias("settled"),
        )
        .groupBy(*session_key)
        .agg(
            F.max("last").alias("session_end"),
            count_if(is_attempt).alias("attempts"),
            count_if(is_attempt & col("failed")).alias("failed_attempts"),
            count("payment_channel").alias("channels"),
            bool_or("settled").alias("any_settled"),
        )
    )


def track_sessions(lake: Lakehouse, records: DataFrame) -> DataFrame:
    """Update the sessions table from a payment stream and return it.

    Spark's built-in session windows require a watermark and delay the last session. This job lets
    an arbitrarily late row extend a session or merge two sessions.
    """
    attempts_table = lake.table(tables.PAYMENT_ATTEMPTS)
    sessions_table = lake.open_for_update(tables.RETRY_SESSIONS)

    def process_batch(batch: DataFrame) -> None:
        with cached(extract_attempts(batch).distinct()) as attempts:
            attempts_table.append(attempts)
            if sessions_table.exists():
                _recompute_affected_sessions(attempts, attempts_table, sessions_table)
            else:
                sessions_table.overwrite(sessionize_attempts(attempts_table.read()))

    return lake.follow(records, sessions_table, process_batch)


def _recompute_affected_sessions(
    new_attempts: DataFrame, attempts_table: Table, sessions_table: UpdatableTable
) -> None:
    """Recompute only the sessions within the session gap of each loan's range of new attempts."""
    new_ranges = new_attempts.groupBy(_LOAN_COLUMN).agg(
        F.min(_EVENT_TIME_COLUMN).alias("first"),
        F.max(_EVENT_TIME_COLUMN).alias("last"),
    )
    gap_seconds = greatest(
        unix_seconds("first") - unix_seconds("session_end"),
        unix_seconds("session_start") - unix_seconds("last"),
    )
    start_date = get_earliest_day(new_attempts, _EVENT_TIME_COLUMN) - timedelta(days=1)
    session_ranges = sessions_table.read_since(start_date).select(
        _LOAN_COLUMN, "session_start", "session_end"
    )
    affected_sessions = lookup_join(session_ranges, new_ranges, [_LOAN_COLUMN]).filter(
        gap_seconds <= SESSION_GAP_SECONDS
    )
    with cached(affected_sessions.select(*session_ranges.columns)) as stale_sessions:
        recompute_ranges = (
            new_ranges.union(stale_sessions)
            .groupBy(_LOAN_COLUMN)
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        affected_days = collect_distinct_days(
            recompute_ranges, utc_date("first"), utc_date("last")
        )
        attempts = (
            lookup_join(
                attempts_table.read_days(affected_days),
                recompute_ranges,
                [_LOAN_COLUMN],
            )
            .filter(col(_EVENT_TIME_COLUMN).between(col("first"), col("last")))
            .drop("first", "last")
        )
        sessions_table.replace_matching(stale_sessions, sessionize_attempts(attempts))
