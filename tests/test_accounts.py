"""Tests that an account contains all the data needed to compute its loan's history."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from ledgerlake.book import RawFeedTableProvider
from ledgerlake.servicing import accounts
from ledgerlake.servicing.ledger import (
    ACCOUNT_KEY,
    TERM_COLUMNS,
    select_settled_payments,
)
from ledgerlake.servicing.state import compute_status_checkpoints
from ledgerlake.sources.storage import materialize
from tests.compare import rows


def test_status_checkpoints_are_computed_from_accounts_without_shuffle(
    spark, awkward_source, capsys
):
    provider = RawFeedTableProvider(spark, awkward_source)
    loans_df = materialize(provider.loans.select(*ACCOUNT_KEY, *TERM_COLUMNS))
    payments_df = materialize(provider.payments)
    settled_df = select_settled_payments(payments_df).withColumn("credits", lit(1))
    actual_df = accounts.get_account_status_checkpoints(
        materialize(accounts._build_accounts(loans_df, settled_df))
    )
    actual_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    string_columns = [col(name).cast("string") for name in actual_df.columns]
    expected = rows(
        compute_status_checkpoints(loans_df, payments_df).select(string_columns)
    )
    assert expected and rows(actual_df.select(string_columns)) == expected
