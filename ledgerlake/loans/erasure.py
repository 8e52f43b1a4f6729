"""Erase the PII of borrowers whose retention period has ended.

Expired loans are first recorded in an erasure registry along with their borrower keys, which cannot
be recomputed after erasure. The raw tables are then rewritten and the derived tables rebuilt, so no
earlier row versions remain in their data files. Every step is idempotent.

This covers the central loan feed, branch uploads, the origination database replica and the
consolidated loans table. Landing files, exports and stored environment comparison diffs are out of
scope.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerlake.book import StoredTableProvider
from ledgerlake.concurrency import run_concurrently
from ledgerlake.lakehouse import Lakehouse, Table, tables
from ledgerlake.loans.borrowers import build_borrower_dimension, with_borrower_key
from ledgerlake.loans.personal_data import (
    redact_uploads,
    redact_records,
    redact_lines,
)
from ledgerlake.loans.pipeline import SILVER_LOAD
from ledgerlake.operators.joins import lookup_join
from ledgerlake.servicing.state import PAID_OFF, compute_loan_state
from ledgerlake.sources.storage import scratch_space

ERASED_TABLES = (
    tables.LOANS_BRONZE,
    tables.LOANS_QUARANTINE,
    tables.LOANS_SILVER,
    tables.DIM_BORROWER,
)
# Only present in environments with additional loan sources. Raw tables precede cleaned tables.
OTHER_PII_TABLES = (
    tables.LOANS_DATABASE_BRONZE,
    tables.LOAN_UPLOADS_BRONZE,
    tables.LOAN_UPLOAD_LINES,
    tables.LOAN_UPLOADS_QUARANTINE,
    tables.BRANCH_LOANS_BRONZE,
    tables.BRANCH_LOANS_QUARANTINE,
    tables.BRANCH_LOANS,
    tables.ALL_LOANS_QUARANTINE,
    tables.ALL_LOANS,
)

_log = logging.getLogger(__name__)


def find_expired_loans(
    loans: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Return the loan ids and keys of borrowers who had paid off all their loans by ``cutoff``."""
    statuses = compute_loan_state(loans, payments, cutoff).select(
        "loan_id", "loan_status"
    )
    keyed_loans = with_borrower_key(loans).select(
        "loan_id", "borrower_key", "key_basis"
    )
    is_open = ~col("loan_status").eqNullSafe(PAID_OFF)
    active_borrowers = (
        keyed_loans.join(statuses, "loan_id", "left")
        .filter(is_open)
        .select("borrower_key")
    )
    return lookup_join(
        keyed_loans,
        active_borrowers.distinct(),
        ["borrower_key"],
        "left_anti",
        ["loan_id"],
    )


def erase_expired(
    lake: Lakehouse, cutoff: date, all_sources: bool = False
) -> DataFrame:
    """Erase the PII of borrowers expired as of ``cutoff``, and return the erasure registry.

    An open loan in any source exempts its borrower, and erasure applies across all tables. With
    ``all_sources``, as in the daily run, branch cash payments count towards repayment and the
    borrower dimension includes branch loans.

    All rows, financial values and borrower keys are preserved. A previously erased loan that is
    redelivered in a later file is erased again.
    """
    target_tables = _get_tables_to_erase(lake)
    SILVER_LOAD.run(lake)
    provider = StoredTableProvider(lake, all_sources)
    registry = lake.open_for_update(tables.ERASED_LOANS)
    with scratch_space(lake.spark) as scratch:
        loans = provider.with_retained_keys(_load_loans_from_all_sources(lake))
        expired = scratch.keep(find_expired_loans(loans, provider.payments, cutoff))
        registry.add_missing(expired.withColumn("expired_on", lit(cutoff)))
    run_concurrently(
        lake.spark,
        [partial(_erase_from_table, table, registry.read()) for table in target_tables],
    )
    SILVER_LOAD.rebuild(lake)
    lake.store(tables.DIM_BORROWER, build_borrower_dimension(provider.loans))
    for spec in ERASED_TABLES + OTHER_PII_TABLES:
        for folder in lake.table(spec).leftovers():
            _log.warning(
                "%s is left from an interrupted write; have it removed", folder.path
            )
    return registry.read()


def _get_tables_to_erase(lake: Lakehouse) -> list[Table]:
    """Return the existing tables to rewrite, after completing any interrupted writes to them."""
    candidates = [
        lake.open_for_update(spec) if spec.dated_by else lake.table(spec)
        for spec in (tables.LOANS_BRONZE, *OTHER_PII_TABLES)
    ]
    for table in candidates:
        table.finish_rewrite()
    return [table for table in candidates if table.exists()]


def _load_loans_from_all_sources(lake: Lakehouse) -> DataFrame:
    """Return one cleaned row per loan, preferring the central feed over other sources."""
    loans = lake.read(tables.LOANS_SILVER)
    for table in map(lake.table, (tables.ALL_LOANS, tables.BRANCH_LOANS)):
        if table.exists():
            additional_loans = table.read().join(
                loans.select("loan_id"), "loan_id", "left_anti"
            )
            loans = loans.union(additional_loans.select(loans.columns))
    return loans


def _erase_from_table(table: Table, loan_ids: DataFrame) -> None:
    """Rewrite a table of loan records, parsed or corrupt lines, or files with PII redacted."""
    df = table.read()
    with scratch_space(table.spark) as scratch:
        if {"upload_id", "content"} <= set(df.columns):
            df = redact_uploads(df, loan_ids, scratch)
        if {"upload_id", "text"} <= set(df.columns):
            df = redact_lines(df, loan_ids)
        if "loan" in df.columns:
            df = redact_records(df, loan_ids, "loan.loan_id")
        if "loan_id" in map(str.lower, df.columns):
            df = redact_records(df, loan_ids)
        table.rewrite(df)
