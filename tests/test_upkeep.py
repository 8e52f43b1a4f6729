"""Test that incrementally updated marts and control totals always match a full rebuild."""

from __future__ import annotations

import re
from datetime import date
from functools import partial

import pytest

from ledgerlake import daily_run, end_of_day
from ledgerlake.book import RawFeedTableProvider, StoredTableProvider
from ledgerlake.concurrency import run_concurrently
from ledgerlake.lakehouse import RevisedTable, Table, tables
from ledgerlake.marts import controls
from ledgerlake.marts.data_quality import STANDARD_RULES
from ledgerlake.marts.pipeline import MARTS, build_marts
from ledgerlake.operators.quality import build_quality_report
from ledgerlake.servicing import accounts
from tests.awkward import awkward_feeds
from tests.builders import (
    make_balance,
    write_feed_file,
    make_loan,
    make_payment,
    make_quote_response,
    utc,
    write_source,
)
from tests.compare import assert_tables_equal, rows
from tests.settings import cut_off

PHP_PAYMENT_FIELDS = {
    "currency": "PHP",
    "customer_location": "Philippines",
    "market": "Local",
}
LATER = {"landed_at": utc("2024-05-01")}


def assert_marts_are_fresh(lake, source, as_of):
    def assert_matches_full_rebuild(spec):
        assert_tables_equal(
            lake.read(spec),
            MARTS[spec](RawFeedTableProvider(lake.spark, source), as_of).toArrow(),
        )

    run_concurrently(
        lake.spark, [partial(assert_matches_full_rebuild, spec) for spec in MARTS]
    )


def assert_control_totals_are_fresh(lake, source, as_of):
    provider = RawFeedTableProvider(lake.spark, source)
    input_dfs = {
        name: getattr(provider, name)
        for name in ("loans", "payments", "quotes", "currencies")
    }
    logged_totals = {
        row[1]: row[2:5]
        for row in rows(lake.table(tables.CONTROL_LOG).read_days([as_of]))
    }
    for name, checked_count, violation_count, _ in build_quality_report(
        input_dfs, STANDARD_RULES
    ).collect():
        assert logged_totals[name] == (checked_count, violation_count, None), name
    for spec in MARTS:
        mart_rows = lake.read(spec).toArrow().to_pylist()
        usd_amounts = [
            row[column]
            for row in mart_rows
            for column in row
            if column.endswith("_usd")
        ]
        usd_amounts = [amount for amount in usd_amounts if amount is not None]
        expected_total = pytest.approx(sum(usd_amounts)) if usd_amounts else None
        assert logged_totals[spec.name] == (
            len(mart_rows),
            0,
            expected_total,
        ), spec.name


def make_loan_payment(loan_id, at, amount="400", **fields):
    return make_payment(amount, f"{at} 10:00:00", loan_reference_id=loan_id, **fields)


@pytest.fixture
def recomputed(monkeypatch):
    """Record the set of loan IDs recomputed by each call to ``accounts.advance``."""
    loan_ids_per_call = []
    original_advance = accounts.advance

    def advance_spy(*args):
        changes_df = original_advance(*args)
        loan_ids_per_call.append(
            {loan_id for (loan_id,) in rows(changes_df, "loan_id")}
        )
        return changes_df

    monkeypatch.setattr(accounts, "advance", advance_spy)
    return loan_ids_per_call


def test_timers_trigger_status_changes_without_new_records(lake, tmp_path, recomputed):
    source = write_source(
        tmp_path,
        loan_records=[
            make_loan(loan_id) for loan_id in ("SLIPS", "CURED", "PAYS", "REPAID")
        ]
        + [make_loan("LATER", "2024-06-02")],
        payment_records=[
            make_loan_payment("CURED", "2024-06-10"),
            make_loan_payment("REPAID", "2024-02-01", "1200"),
        ],
    )
    daily_run.run(lake, source, date(2024, 5, 27))
    # This payment postpones a default that already has a timer scheduled.
    write_feed_file(
        source, "payment_records", [make_loan_payment("PAYS", "2024-05-28", "800")]
    )
    daily_run.run(lake, source, date(2024, 5, 28))
    assert rows(lake.read(tables.LOAN_STATE), "days_past_due") == [
        (0,),
        (28,),
        (89,),
        (89,),
    ]
    for as_of in (date(2024, 5, 29), date(2024, 6, 30)):
        build_marts(StoredTableProvider(lake), as_of)
    assert recomputed[1:] == [{"PAYS"}, {"SLIPS", "CURED"}, {"CURED", "LATER"}]
    assert_marts_are_fresh(lake, source, date(2024, 6, 30))
    history_df = lake.read(tables.LOAN_STATUS_HISTORY).filter("loan_id = 'CURED'")
    assert [status for _, status in rows(history_df, "version", "loan_status")] == [
        "Active",
        "Default",
        "Active",
        "Default",
    ]

    build_marts(StoredTableProvider(lake), date(2024, 3, 1))
    assert_marts_are_fresh(lake, source, date(2024, 3, 1))


def test_end_of_day_close_is_incremental_resumable_and_idempotent(
    lake, tmp_path, recomputed, monkeypatch, capsys
):
    source = write_source(
        tmp_path,
        loan_records=[
            make_loan("IDLE", "2024-01-05", psn="I"),
            make_loan("OLD", "2024-01-10", psn="A", email="old@example.org"),
            make_loan(
                "WRONG",
                "2024-02-10",
                psn="A",
                email="wrong@example.org",
                term_months=36,
            ),
            make_loan("REPRICED", "2024-01-20", psn="R"),
        ],
        payment_records=[
            make_loan_payment("IDLE", "2024-02-05"),
            make_loan_payment("OLD", "2024-02-11", transaction_id="REVERSED"),
            make_loan_payment("WRONG", "2024-03-10", transaction_id="TWICE"),
            make_loan_payment("LATE", "2024-04-20"),
        ],
        fx_responses=[
            make_quote_response("2024-01-05", {"PHP": 50}),
            make_quote_response("2024-04-25", {"PHP": 55}),
        ],
        trial_balances=[
            make_balance("IDLE", day, "800") for day in ("2024-02-29", "2024-03-31")
        ],
        currency_lookup=[PHP_PAYMENT_FIELDS],
    )
    end_of_day.close(lake, source, date(2024, 4, 28))

    corrected_loan = make_loan(
        "WRONG", "2024-02-12", psn="B", currency="EUR", monthly_emi=100.0, **LATER
    )
    write_feed_file(
        source,
        "loan_records",
        [corrected_loan, make_loan("LATE", "2024-03-20", psn="B", **LATER)],
    )
    reversal = make_loan_payment(
        "OLD", "2024-02-11", transaction_id="REVERSED", status="FAILED", **LATER
    )
    duplicate_id_payment = make_loan_payment(
        "OLD", "2024-04-29", transaction_id="TWICE"
    )
    write_feed_file(source, "payment_records", [reversal, duplicate_id_payment])
    write_feed_file(
        source,
        "fx_responses",
        [make_quote_response("2024-01-19", {"PHP": 40}, fetched_at="2024-04-30")],
    )
    as_of = date(2024, 4, 29)
    scanned_partitions = set()
    original_read_partitions = Table.read_partitions

    def read_partitions_spy(table, partitions):
        scanned_partitions.update((table.spec, day) for day in partitions)
        return original_read_partitions(table, partitions)

    def read_clean_tables_as_empty(table):
        full_df = table._scan().drop("partition_day", "partition_month")
        clean_specs = (*StoredTableProvider(lake).specs.values(), tables.FX_SILVER)
        return full_df.limit(0) if table.spec in clean_specs else full_df

    with monkeypatch.context() as patch:
        # Full scans of cleaned tables return no rows, so relying on one gives a wrong result.
        patch.setattr(Table, "read", read_clean_tables_as_empty)
        patch.setattr(Table, "read_partitions", read_partitions_spy)
        with cut_off(RevisedTable, "revise", tables.DAILY_TOTALS):
            end_of_day.close(lake, source, as_of)
        with cut_off(
            RevisedTable, "revise", controls._get_counts_table_spec(STANDARD_RULES[8])
        ):
            end_of_day.close(lake, source, as_of)
        log_rows = rows(end_of_day.close(lake, source, as_of))
    assert recomputed[1:] == [{"OLD", "WRONG", "LATE"}] * 2 + [set()]
    assert not {day for _, day in scanned_partitions} & {
        date(2024, 1, 5),
        date(2024, 2, 5),
    }
    assert_marts_are_fresh(lake, source, as_of)
    assert_control_totals_are_fresh(lake, source, as_of)
    assert rows(
        lake.read(tables.DIM_BORROWER), "first_loan_date", "email", "loan_count"
    ) == [
        (date(2024, 1, 5), None, 1),
        (date(2024, 1, 10), "old@example.org", 1),
        (date(2024, 1, 20), None, 1),
        (date(2024, 2, 12), None, 2),
    ]

    incremental_specs = [spec for spec in MARTS if spec.revised or spec.dated_by]
    files_before = [set(lake.read(spec).inputFiles()) for spec in incremental_specs]
    alerts_before = rows(lake.read(tables.CLOSING_ALERTS))
    assert rows(end_of_day.close(lake, source, as_of)) == log_rows
    assert [
        set(lake.read(spec).inputFiles()) for spec in incremental_specs
    ] == files_before
    assert rows(lake.read(tables.CLOSING_ALERTS)) == alerts_before

    end_of_day.reconcile_latest_closed_day(lake, as_of).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: .*= 2024-03-31", plan)
        and "payments_silver" not in plan
    )


@pytest.mark.usefixtures("as_if_large")
def test_out_of_order_edge_case_batches_match_full_rebuild(
    lake, tmp_path, awkward_definitions
):
    feeds = awkward_feeds()
    source = write_source(tmp_path, currency_lookup=feeds["currency_lookup"][:1])
    batch_slices = (slice(0, None, 3), slice(1, None, 3), slice(2, None, 3))
    for batch_slice, as_of in zip(
        batch_slices, (date(2024, 2, 1), date(2024, 5, 1), date(2024, 7, 28))
    ):
        for feed in ("fx_responses", "loan_records", "payment_records"):
            write_feed_file(source, feed, feeds[feed][batch_slice])
        if batch_slice.start == 1:
            write_feed_file(source, "currency_lookup", feeds["currency_lookup"][1:])
        end_of_day.close(lake, source, as_of)
    for spec in MARTS:
        assert_tables_equal(lake.read(spec), awkward_definitions[spec.name])
    assert_control_totals_are_fresh(lake, source, as_of)
