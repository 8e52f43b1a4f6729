"""Test PII erasure, environment diffs, branch data and loan matching. All data is synthetic."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlake import daily_run
from ledgerlake.cli import main
from ledgerlake.lakehouse import Lakehouse, Table, TableSpec, tables
from ledgerlake.loans.erasure import ERASED_TABLES, erase_expired
from ledgerlake.marts.branches import branch_cash_effect
from ledgerlake.marts.comparison import ColumnMismatch, compare_environments
from ledgerlake.marts.dashboard import MissingTable
from ledgerlake.marts.pipeline import MARTS
from ledgerlake.payments.orphans import suggest_loans
from ledgerlake.plans.marts.jobs import environment_diff
from ledgerlake.sources.feeds import ARRIVAL_TIME_COLUMNS
from tests.awkward import awkward_feeds
from tests.builders import (
    PAYMENT_HEADER,
    write_feed_file,
    make_loan,
    make_loan_ndjson,
    make_clean_loans_df,
    make_payment,
    make_payment_csv_line,
    make_clean_payments_df,
    make_upload,
    utc,
    write_source,
)
from tests.compare import SqlReference, rows

PRICES_SPEC = TableSpec("gold", "prices", ("id",))


def test_branch_cash_cures_default_until_upload_is_replaced(lake, tmp_path):
    def run_and_collect_cash_effect():
        daily_run.run(lake, source, as_of, all_sources=True)
        columns = (
            "loan_id",
            "source",
            "paid",
            "branch_paid",
            "loan_status",
            "gateway_status",
        )
        return rows(branch_cash_effect(lake, as_of), *columns)

    as_of = date(2024, 6, 1)
    source = write_source(
        tmp_path,
        loan_records=[make_loan(psn="P")],
        loan_uploads=[make_upload(make_loan_ndjson(make_loan("B1"), make_loan("B2")))],
        payment_records=[make_payment("1200", loan_reference_id="B1")],
        payment_uploads=[
            make_upload(f"{PAYMENT_HEADER}\n{make_payment_csv_line('CASH')}")
        ],
    )
    assert run_and_collect_cash_effect() == [
        ("B1", "branch", 1200, 0, "Paid Off", "Paid Off"),
        ("B2", "branch", 0, 0, "Default", "Default"),
        ("L1", "database", 400, 400, "Active", "Default"),
    ]
    write_feed_file(source, "payment_uploads", [make_upload(PAYMENT_HEADER, hour=10)])
    write_feed_file(
        source,
        "loan_uploads",
        [make_upload(make_loan_ndjson(make_loan("B1")), hour=10)],
    )
    assert run_and_collect_cash_effect() == [
        ("B1", "branch", 1200, 0, "Paid Off", "Paid Off"),
        ("L1", "database", 0, 0, "Default", "Default"),
    ]
    assert lake.table(tables.LOAN_STATE).revision().appended_rows == 2
    counts = {
        row[0]: row[2:]
        for row in rows(daily_run.get_row_counts(lake, all_sources=True))
    }
    assert (counts["all_loans"], counts["dim_borrower"]) == ((2, 0), (2, None))


def test_retrying_interrupted_erasure_removes_pii_from_all_files(
    spark, tmp_path, monkeypatch
):
    def dump_parquet_contents():
        files = Path(root).rglob("part-*.parquet")
        return " ".join(str(pq.ParquetFile(path).read().to_pylist()) for path in files)

    def truncate_bronze_and_fail(table, df):
        original_write_all(
            table, df.limit(0) if table.spec == tables.LOANS_BRONZE else df
        )
        if table.spec == tables.LOANS_BRONZE:
            raise OSError("cut off")

    root = str(tmp_path / "lake")
    original_write_all = Table._write_all
    as_of = date(2024, 7, 1)
    lake = Lakehouse(spark, root, "erased")
    source = write_source(
        tmp_path,
        loan_records=[
            make_loan("DONE", psn="secret-id", email="secret-old@example.org")
        ],
        payment_records=[
            make_payment("1200", loan_reference_id=loan_id)
            for loan_id in ("DONE", "FIRST")
        ],
    )
    daily_run.run(lake, source, as_of)
    new_loan_records = [
        make_loan(
            "DONE",
            psn="secret-id",
            phone="secret-phone",
            lat=1.0,
            landed_at=utc("2024-02-02"),
        ),
        make_loan(" DONE ", first_name="secret-name", term_months=0),
        make_loan("FIRST", psn="returning-id"),
        make_loan("NEXT", "2024-05-01", psn="returning-id"),
    ]
    write_feed_file(source, "loan_records", new_loan_records)
    daily_run.run(lake, source, as_of)
    borrowers_before = rows(
        lake.read(tables.DIM_BORROWER), "borrower_key", "key_basis", "loan_count"
    )
    assert "secret" in dump_parquet_contents()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_write_all", truncate_bronze_and_fail)
        erase_expired(lake, date(2024, 4, 30))
    main(["erase", "--root", root, "--environment", "erased", "--cutoff", "2024-04-30"])
    rows_after_erasure = [
        rows(lake.read(spec).selectExpr("to_json(struct(*))")) for spec in ERASED_TABLES
    ]
    assert list(map(len, rows_after_erasure)) == [5, 1, 3, 2]
    daily_run.run(lake, source, as_of)
    assert (
        "secret" not in dump_parquet_contents()
        and "returning-id" in dump_parquet_contents()
    )
    assert rows(erase_expired(lake, date(2024, 4, 30)), "loan_id") == [("DONE",)]
    assert rows_after_erasure == [
        rows(lake.read(spec).selectExpr("to_json(struct(*))")) for spec in ERASED_TABLES
    ]
    assert borrowers_before == rows(
        lake.read(tables.DIM_BORROWER), "borrower_key", "key_basis", "loan_count"
    )


def test_comparison_tolerates_only_rounding_and_reports_missing_tables_and_columns(
    spark,
):
    def make_lake_with_prices(*records):
        lake = Lakehouse(spark)
        lake.store(
            PRICES_SPEC,
            spark.createDataFrame(list(records), "id int, name string, price double"),
        )
        return lake

    baseline = make_lake_with_prices(
        (1, "a", 1.0), (2, None, math.nan), (3, "a", math.inf), (4, "a", 1.0)
    )
    candidate = make_lake_with_prices(
        (1, "a", 1 + 1e-10), (2, "", math.nan), (3, "A", 5.0), (5, None, None)
    )
    assert rows(compare_environments(baseline, candidate, [PRICES_SPEC])) == [
        ("prices", "name", 1, 1, 3, 2, 2),
        ("prices", "price", 1, 1, 3, 2, 1),
    ]
    assert rows(
        candidate.read(tables.GOLD_DIFFERENCES), "row_key", "outcome", "differences"
    ) == [
        ('{"id":2}', "changed", [("name", None, "")]),
        ('{"id":3}', "changed", [("name", "a", "A"), ("price", "Infinity", "5.0")]),
        ('{"id":4}', "only_baseline", None),
        ('{"id":5}', "only_candidate", None),
    ]
    with pytest.raises(MissingTable, match="prices"):
        compare_environments(baseline, Lakehouse(spark), [PRICES_SPEC])
    candidate.store(PRICES_SPEC, baseline.read(PRICES_SPEC).drop("price"))
    with pytest.raises(ColumnMismatch, match="prices differs in the columns price"):
        compare_environments(baseline, candidate, [PRICES_SPEC])


def test_environment_diff_matches_sql_reference(
    spark, tmp_path, awkward_source, awkward_definitions
):
    def values_differ(a, b):
        both_doubles = isinstance(a, float) and isinstance(b, float)
        return not math.isclose(a, b, rel_tol=1e-9) if both_doubles else a != b

    baseline_feeds = dict(awkward_feeds())
    for feed, column in ARRIVAL_TIME_COLUMNS.items():
        baseline_feeds[feed] = [
            record
            for record in baseline_feeds[feed]
            if record[column] < utc("2024-07-01")
        ]
    references = (
        SqlReference(write_source(tmp_path, **baseline_feeds)),
        awkward_definitions,
    )
    expected = []
    for spec in MARTS:
        baseline, candidate = (
            {
                tuple(map(row.pop, spec.key)): row
                for row in reference[spec.name].to_pylist()
            }
            for reference in references
        )
        row_diffs = [
            {
                col: values_differ(baseline[k][col], candidate[k][col])
                for col in baseline[k]
            }
            for k in baseline
            if k in candidate
        ]
        unmatched_counts = (
            len(baseline) - len(row_diffs),
            len(candidate) - len(row_diffs),
        )
        table_counts = (
            *unmatched_counts,
            len(row_diffs),
            sum(any(diff.values()) for diff in row_diffs),
        )
        expected += [
            (spec.name, col, *table_counts, sum(diff[col] for diff in row_diffs))
            for col in row_diffs[0]
        ]
    assert rows(environment_diff(spark, awkward_source)) == sorted(expected)


def test_suggest_loans_matches_case_insensitive_reference_then_amount_within_one_cent(
    spark,
):
    loans_df = make_clean_loans_df(
        spark,
        *(make_loan(loan_id, monthly_emi=100.01) for loan_id in ("b", "a")),
        make_loan("NEARER", "2024-01-27", monthly_emi=50.0),
        make_loan("NOT_DUE", "2024-01-15", monthly_emi=100.01),
        make_loan("ABC", "2023-01-10"),
    )
    cases = [
        ("abc", "50.00"),
        ("?", "50.00"),
        ("?", "50.01"),
        ("?", "100.02"),
        ("a", "50.00"),
    ]
    payments = [
        make_payment(
            amount,
            "2024-02-28 10:00:00",
            loan_reference_id=reference,
            transaction_id=f"T{n}",
        )
        for n, (reference, amount) in enumerate(cases)
    ]
    assert [
        row[4:]
        for row in rows(
            suggest_loans(make_clean_payments_df(spark, *payments), loans_df)
        )
    ] == [
        ("reference", 1, "ABC", 324),
        ("amount", 3, "NEARER", 1),
        ("amount", 2, "a", 1),
        ("none", 0, None, None),
    ]
