"""Incremental maintenance of the borrower dimension from changed loans, without a full scan.

Min and max aggregates do not support retractions, but loan counts per borrower and day do. These
counts give the first loan date, last loan date and total after any retraction. They are bucketed
by borrower, so lookups do not shuffle them, and skew is bounded at one row per borrower and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from ledgerlake.book import StoredTableProvider
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.lakehouse.changes import WEIGHT, added
from ledgerlake.lakehouse.upkeep import StepContext
from ledgerlake.loans.borrowers import build_borrower_dimension, with_borrower_key
from ledgerlake.operators.timeseries import collect_distinct_days

TABLES = (tables.BORROWER_DAYS, tables.DIM_BORROWER)

_KEY, _DAY = tables.BORROWER_DAYS.key
_TOTAL_COLUMNS = ("first_loan_date", "loan_count")


def revise_borrowers(
    step: StepContext, book: StoredTableProvider, changes: DataFrame
) -> None:
    """Update the borrowers whose loans were added or retracted in the net ``changes``."""
    deltas = with_borrower_key(changes).select(
        _KEY, _DAY, col(WEIGHT).cast("long").alias("loans")
    )
    step.add(tables.BORROWER_DAYS, deltas)
    if step.is_fresh:
        step.revise(
            tables.DIM_BORROWER,
            deltas.select(_KEY),
            build_borrower_dimension(added(changes)),
        )
        return
    affected = step.scratch.keep(
        deltas.groupBy(_KEY, _DAY)
        .agg(count_if(col("loans") > 0).alias("loans"))
        .groupBy(_KEY)
        .agg(F.max(struct(_DAY, "loans")).alias("last_change"))
    )
    totals = step.scratch.keep(
        get_borrower_totals(book.lake, affected.select(_KEY)).join(affected, _KEY)
    )
    details = _get_latest_details(book, totals, added(changes))
    updated = details.join(totals.select(_KEY, *_TOTAL_COLUMNS), _KEY)
    step.revise(tables.DIM_BORROWER, affected.select(_KEY), updated)


def get_borrower_totals(lake: Lakehouse, borrowers: DataFrame) -> DataFrame:
    """Return totals and the ``last`` day's loan count for each given borrower that has loans."""
    daily_counts = lake.table(tables.BORROWER_DAYS).read_matching(borrowers)
    return daily_counts.groupBy(_KEY).agg(
        F.min(_DAY).alias("first_loan_date"),
        F.sum("loans").alias("loan_count"),
        F.max(struct(_DAY, "loans")).alias("last"),
    )


def _get_latest_details(
    book: StoredTableProvider, totals: DataFrame, added_loans: DataFrame
) -> DataFrame:
    """Return each borrower's attributes from their latest loan, using the cheapest source.

    If only earlier days changed, the stored attributes are still current. If all loans on the last
    day were just added, the latest is in ``added_loans``. Only the remaining cases read that day
    from the silver loans table.
    """
    last = col("last")
    last_change = col("last_change")
    is_current = last_change[_DAY] < last[_DAY]
    stored = book.lake.table(tables.DIM_BORROWER).read_matching(
        totals.filter(is_current).select(_KEY)
    )
    days_to_read = collect_distinct_days(
        totals.filter(~is_current & (last_change != last)), last[_DAY]
    )
    rebuilt = build_borrower_dimension(
        added_loans.unionByName(book.loans_of_days(days_to_read))
    )
    return stored.unionByName(
        rebuilt.join(totals.filter(~is_current), _KEY, "left_semi")
    ).drop(*_TOTAL_COLUMNS)
