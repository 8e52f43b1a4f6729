"""An append-only journal of loan credits, in which corrections are posted as reversals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_add,
    greatest,
    ifnull,
    inline,
    lag,
    lit,
    struct,
    when,
)

from ledgerlake.functions.dates import utc_date
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.operators.joins import lookup_join
from ledgerlake.payments.cleaning import (
    PAYMENT_KEY,
    PENDING,
    SETTLED,
    check_payments,
    winning_reports,
)
from ledgerlake.schemas import DELIVERY_ORDER
from ledgerlake.servicing.ledger import ACCOUNT_KEY
from ledgerlake.sources.storage import scratch_space

CREDIT, REVERSAL = "credit", "reversal"

_CREDIT_FIELDS = ("currency", "amount", "transaction_timestamp")


def prepare_payment_reports(records: DataFrame) -> DataFrame:
    """Return the valid payment reports, with their landing date as ``posting_date``."""
    posting_date = utc_date("landed_at").alias("posting_date")
    report_columns = [*PAYMENT_KEY, "status", *_CREDIT_FIELDS, *DELIVERY_ORDER]
    return check_payments(records).valid.select(*report_columns, posting_date)


def get_end_of_day_versions(reports: DataFrame) -> DataFrame:
    """Return the reports that were their payment's current version at the end of ``posting_date``.

    Reports are first deduplicated per payment and day, so the window size is bounded by the number
    of days, however often a payment is redelivered.
    """
    priority = struct(col("status") != PENDING, *DELIVERY_ORDER)
    previous_max_priority = F.max(priority).over(
        _posting_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_version = ifnull(priority > previous_max_priority, lit(True))
    daily_reports = winning_reports(reports, "posting_date").withColumn(
        "_wins", is_new_version
    )
    return daily_reports.filter("_wins").drop("_wins")


def build_journal_entries(versions: DataFrame) -> DataFrame:
    """Build journal entries from successive payment versions, whether or not the loan is known.

    When the settled amount, timestamp or currency differs from the previous version, the previous
    credit is reversed with a positive amount and the new one is posted with a negative amount.
    """

    def build_entry(entry_type: str, credit: Column, amount: Column) -> Column:
        entry = struct(
            lit(entry_type).alias("entry_type"),
            credit["transaction_timestamp"].alias("event_time"),
            credit["currency"].alias("currency"),
            amount.alias("amount"),
        )
        return when(credit.isNotNull(), entry)

    old, new = col("old"), col("new")
    entries = array(
        build_entry(REVERSAL, old, old["amount"]),
        build_entry(CREDIT, new, -new["amount"]),
    )
    return (
        versions.withColumn(
            "new", when(col("status") == SETTLED, struct(*_CREDIT_FIELDS))
        )
        .withColumn("old", lag(new).over(_posting_date_window()))
        .filter(~old.eqNullSafe(new))
        .select(
            col("loan_reference_id").alias("loan_id"),
            "transaction_id",
            "posting_date",
            inline(array_compact(entries)),
        )
    )


def post(lake: Lakehouse, records: DataFrame, loans: DataFrame) -> DataFrame:
    """Append entries for newly landed payment records to the journal, and return the journal.

    Each payment's current version is upserted after its entries are written, so a retry adds only
    what a failed run missed. Posted entries are immutable, so a report dated on or before its
    payment's last posting date is moved to the day after that date.
    """
    journal = lake.open_for_update(tables.CREDIT_JOURNAL)
    posted_table = lake.open_for_update(tables.POSTED_PAYMENTS)
    key_columns = list(PAYMENT_KEY)
    posting_date = col("posting_date")
    with scratch_space(lake.spark) as scratch:
        reports = prepare_payment_reports(records)
        if posted_table.exists():
            reports = scratch.keep(reports)
            stored_versions = scratch.keep(
                posted_table.read_matching(reports.select(key_columns))
            )
            next_open_dates = stored_versions.select(
                *key_columns, date_add(posting_date, 1).alias("open_from")
            )
            # With a null posting date, a stored version sorts first and posts no entries of its own.
            reports = (
                reports.join(next_open_dates, key_columns, "left")
                .withColumn("posting_date", greatest(posting_date, "open_from"))
                .drop("open_from")
                .unionByName(stored_versions.withColumn("posting_date", lit(None)))
            )
        versions = scratch.keep(get_end_of_day_versions(reports))
        new_entries = build_journal_entries(versions).filter(posting_date.isNotNull())
        hot_key_candidates = versions.select(col("loan_reference_id").alias("loan_id"))
        matched_entries = lookup_join(
            new_entries,
            loans.select(*ACCOUNT_KEY),
            ACCOUNT_KEY,
            "left_semi",
            ["transaction_id"],
            hot_key_candidates,
        )
        journal.add_missing(matched_entries.select(new_entries.columns))
        posted_table.upsert(winning_reports(versions.filter(posting_date.isNotNull())))
    return journal.read()


def _posting_date_window() -> WindowSpec:
    return Window.partitionBy(*PAYMENT_KEY).orderBy("posting_date")
