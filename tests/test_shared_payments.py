"""Test that the all-sources table build only shuffles payments that may be in both sources."""

from __future__ import annotations

from ledgerlake.payments import all_sources, pipeline
from tests.builders import (
    PAYMENT_HEADER,
    make_feed_df,
    make_payment,
    make_payment_csv_line,
    make_upload,
)
from tests.compare import rows
from tests.settings import spy_on_input_row_counts


def test_refresh_ranks_only_gateway_payments_also_reported_by_a_branch(
    spark, lake, monkeypatch
):
    records = [
        make_payment(transaction_id=f"T{n}", status="PENDING") for n in range(50)
    ]
    pipeline.SILVER_LOAD.merge(lake, make_feed_df(spark, "payment_records", records))
    upload = make_upload(
        "\n".join(
            [PAYMENT_HEADER, make_payment_csv_line("T7"), make_payment_csv_line("X")]
        )
    )
    pipeline.archive_uploads(lake, make_feed_df(spark, "payment_uploads", [upload]))
    ranked_row_counts = spy_on_input_row_counts(monkeypatch, all_sources, "winners")
    all_payments_df = all_sources.refresh(lake)
    assert ranked_row_counts == [1]
    assert all_payments_df.count() == 51
    assert rows(all_payments_df.filter("status = 'SETTLED'"), "transaction_id") == [
        ("T7",),
        ("X",),
    ]
    assert all(path.endswith(".zstd.parquet") for path in all_payments_df.inputFiles())
