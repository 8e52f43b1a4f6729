"""The effect of branch cash payments on loan status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from ledgerlake.book import StoredTableProvider
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.marts.dashboard import load_gold_tables
from ledgerlake.schemas import MONEY_TOTAL
from ledgerlake.servicing.state import snapshot_loans


def branch_cash_effect(lake: Lakehouse, as_of: date) -> DataFrame:
    """Compare each loan's stored state with the status computed from gateway payments only.

    The environment's marts must have been built from all sources for ``as_of``.
    """
    state, history, facts = load_gold_tables(
        lake, tables.LOAN_STATE, tables.LOAN_STATUS_HISTORY, tables.FCT_NEW_LOANS
    )
    book = StoredTableProvider(lake, all_sources=True)
    gateway_state = snapshot_loans(
        book.loans, book.payments.filter(isnull("upload_id")), as_of
    ).select(
        "loan_id",
        "source",
        col("paid").alias("gateway_paid"),
        col("loan_status").alias("gateway_status"),
    )
    return (
        state.join(
            history.filter("is_current").select("loan_id", "valid_from"), "loan_id"
        )
        .join(facts.select("loan_id", "principal_usd"), "loan_id")
        .join(gateway_state, "loan_id")
        .select(
            "loan_id",
            "source",
            "currency",
            "paid",
            (col("paid") - col("gateway_paid")).cast(MONEY_TOTAL).alias("branch_paid"),
            "outstanding",
            "days_past_due",
            "loan_status",
            "gateway_status",
            col("valid_from").alias("status_since"),
            "principal_usd",
        )
    )
