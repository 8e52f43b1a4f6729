"""Strict date parsing and UTC calendar arithmetic, independent of the session's time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    lit,
    month,
    regexp_extract,
    regexp_replace,
    sequence,
    timestamp_seconds,
    transform,
    trim,
    unix_date,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
# Sentinel for "never", used where a missing date must sort after all real dates.
END_OF_TIME = date(9999, 12, 31)

# Dates are accepted from 1900 through 2099.
_YEAR_PATTERN = r"(?:19|20)\d\d"
_MAX_EPOCH_SECONDS = 4_102_444_799
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d?-\d\d?\z"
_SLASH_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d{4})\z"
_TIMESTAMP_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def yesterday() -> date:
    """Return the last complete UTC day."""
    return datetime.now(UTC).date() - timedelta(days=1)


def parse_mixed_date(
    text: Column | str, fallback: date | None = None, iso_only: bool = False
) -> Column:
    """Parse ``yyyy-M-d`` or, unless ``iso_only``, ``M/d/yyyy``; return ``fallback`` if invalid."""
    iso_text = (
        trim(text)
        if iso_only
        else regexp_replace(trim(text), _SLASH_DATE_PATTERN, "$3-$1-$2")
    )
    parsed = regexp_extract(iso_text, _ISO_DATE_PATTERN, 0).try_cast("date")
    return parsed if fallback is None else coalesce(parsed, lit(fallback))


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``; null if invalid."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_TIMESTAMP_PATTERN),
        concat(trimmed, lit("Z")).try_cast("timestamp"),
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside 1970-2099 (e.g. epoch milliseconds)."""
    return when(seconds.between(0, _MAX_EPOCH_SECONDS), timestamp_seconds(seconds))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole ``seconds``-long intervals from the epoch to a timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def month_index(day: Column | str) -> Column:
    """Return a sequential month number; subtracting two gives the difference in calendar months."""
    return year(day) * 12 + month(day)


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive; null if there are none."""
    return when(start <= end, sequence(start, end))


def month_end_range(start: Column, end: Column) -> Column:
    """Return an array of month ends from ``start`` to ``end`` inclusive; null if there are none."""
    num_months = month_index(date_add(end, 1)) - month_index(start)
    offsets = when(num_months > 0, sequence(lit(0), num_months - 1))
    return transform(offsets, lambda offset: last_day(add_months(start, offset)))
