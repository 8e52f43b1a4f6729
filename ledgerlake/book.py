"""Providers of cleaned tables, either read from a lakehouse or derived from raw feeds on demand."""

from __future__ import annotations

import os
from collections.abc import Collection
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, trim

from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.loans.cleaning import clean_loans
from ledgerlake.operators.joins import fits_broadcast
from ledgerlake.operators.timeseries import split_at_date
from ledgerlake.payments.cleaning import clean_payments
from ledgerlake.rates.daily import rate_calendar
from ledgerlake.rates.payloads import extract_quotes
from ledgerlake.schemas import LINE_KEY
from ledgerlake.sources.feeds import ARRIVAL_TIME_COLUMNS, read_feed
from ledgerlake.sources.storage import materialize


class TableProvider(Protocol):
    """Interface to the cleaned tables that all reports read."""

    @property
    def loans(self) -> DataFrame:
        """Cleaned loans, one row per loan."""

    @property
    def payments(self) -> DataFrame:
        """Cleaned payments, one row per transaction and loan."""

    @property
    def references(self) -> DataFrame:
        """The ``loan_reference_id`` of nearly every payment; a cheap way to detect skewed keys."""
        return self.payments.select("loan_reference_id")

    @property
    def quotes(self) -> DataFrame:
        """FX quotes, one row per rate payload and target currency."""

    @property
    def rates(self) -> DataFrame:
        """The effective US dollar rate for each currency and date."""

    @property
    def currencies(self) -> DataFrame:
        """The lending currencies, with their locations and markets."""


class RawFeedTableProvider(TableProvider):
    """Derives cleaned tables from raw feeds, optionally only rows ingested ``before`` a date."""

    def __init__(
        self, spark: SparkSession, source: str, before: date | None = None
    ) -> None:
        self.spark = spark
        self.source = source
        self.before = before

    def feed(self, name: str) -> DataFrame:
        """Read a raw feed, applying the ``before`` cutoff if one is set."""
        raw_df = read_feed(self.spark, self.source, name)
        return (
            split_at_date(raw_df, ARRIVAL_TIME_COLUMNS[name], self.before)[0]
            if self.before
            else raw_df
        )

    @cached_property
    def loans(self) -> DataFrame:
        return clean_loans(self.feed("loan_records"))

    @cached_property
    def payments(self) -> DataFrame:
        return clean_payments(self.feed("payment_records"))

    @cached_property
    def references(self) -> DataFrame:
        raw_df = self.feed("payment_records")
        return raw_df.select(trim("loan_reference_id").alias("loan_reference_id"))

    @cached_property
    def quotes(self) -> DataFrame:
        return extract_quotes(self.feed("fx_responses"))

    @cached_property
    def rates(self) -> DataFrame:
        # The optimizer estimates the calendar's size from the raw responses. Materializing it
        # gives accurate statistics, so it can be broadcast and joined without shuffling payments.
        calendar_df = rate_calendar(self.quotes)
        return calendar_df if fits_broadcast(calendar_df) else materialize(calendar_df)

    @cached_property
    def currencies(self) -> DataFrame:
        return read_feed(self.spark, self.source, "currency_lookup")


class StoredTableProvider(TableProvider):
    """Reads the cleaned tables stored in a lakehouse environment.

    Uses the central systems' tables by default or, with ``all_sources``, the combined tables that
    also include branch data.
    """

    def __init__(self, lake: Lakehouse, all_sources: bool = False) -> None:
        self.lake = lake
        self.specs = {
            "loans": tables.ALL_LOANS if all_sources else tables.LOANS_SILVER,
            "payments": tables.ALL_PAYMENTS if all_sources else tables.PAYMENTS_SILVER,
        }

    @property
    def loans(self) -> DataFrame:
        return self.with_retained_keys(
            self.lake.read(self.specs["loans"]).drop(*LINE_KEY)
        )

    @property
    def payments(self) -> DataFrame:
        return self.lake.read(self.specs["payments"]).drop(*LINE_KEY)

    @property
    def quotes(self) -> DataFrame:
        return self.lake.read(tables.FX_SILVER)

    @property
    def rates(self) -> DataFrame:
        return self.lake.read(tables.FX_RATE_CALENDAR)

    @property
    def currencies(self) -> DataFrame:
        return self.lake.read(tables.CURRENCY_LOOKUP)

    def with_retained_keys(self, loans: DataFrame) -> DataFrame:
        """Attach the original borrower key to loans whose personal data has been erased."""
        erased_table = self.lake.table(tables.ERASED_LOANS)
        if not erased_table.exists():
            return loans
        retained_key = struct("borrower_key", "key_basis").alias("retained")
        return loans.join(
            erased_table.read().select("loan_id", retained_key), "loan_id", "left"
        )

    def loans_of_days(self, days: Collection[date]) -> DataFrame:
        """Return loans originated on the given days, scanning only those partitions."""
        loans_df = self.lake.table(self.specs["loans"]).read_days(days)
        return self.with_retained_keys(loans_df.drop(*LINE_KEY))

    def store_rates(self, selected_quotes: DataFrame | None = None) -> None:
        """Rebuild the stored rate calendar from ``selected_quotes`` (default: stored quotes)."""
        quotes_df = self.quotes if selected_quotes is None else selected_quotes
        self.lake.store(tables.FX_RATE_CALENDAR, rate_calendar(quotes_df))


# Jobs that only need cleaned tables accept either a source directory or a TableProvider.
TableSource = str | TableProvider


def get_table_provider(spark: SparkSession, source: TableSource) -> TableProvider:
    """Return a raw feed provider for a source directory, or ``source`` if already a provider."""
    return (
        RawFeedTableProvider(spark, os.fspath(source))
        if isinstance(source, str | os.PathLike)
        else source
    )
