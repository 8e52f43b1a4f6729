"""Test that environments built only for comparison avoid unnecessary shuffles."""

from __future__ import annotations

from ledgerlake.lakehouse import Table
from ledgerlake.plans.marts.jobs import environment_diff
from tests.builders import make_loan, make_payment, utc, write_source
from tests.compare import rows
from tests.settings import spy_on_input_row_counts


def test_environment_diff_does_not_repartition_tables_by_date(
    spark, tmp_path, monkeypatch
):
    early_arrival = {"landed_at": utc("2024-03-01")}
    late_arrival = {"landed_at": utc("2024-07-05")}
    records = [
        make_payment(transaction_id="A") | early_arrival,
        make_payment(transaction_id="B", status="PENDING") | early_arrival,
        make_payment(transaction_id="B") | late_arrival,
        make_payment(transaction_id="C") | late_arrival,
    ]
    source = write_source(tmp_path, loan_records=[make_loan()], payment_records=records)
    shuffled_row_counts = spy_on_input_row_counts(monkeypatch, Table, "_dealt")
    status_diff_df = environment_diff(spark, source).filter(
        "table_name = 'int_payments_currency_adjusted' AND column_name = 'status'"
    )
    assert shuffled_row_counts == []
    assert rows(status_diff_df, "only_candidate", "paired_rows", "changed_values") == [
        (1, 2, 1)
    ]
