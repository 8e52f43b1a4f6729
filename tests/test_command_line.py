"""End-to-end CLI tests, from landed files to the marts."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.compute as pc
import pytest

from ledgerlake import daily_run
from ledgerlake.cli import main
from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.operators.quality import KeyViolation
from ledgerlake.plans.registry import JOBS
from ledgerlake.schemas import LOAN
from ledgerlake.sources.feeds import read_feed
from ledgerlake.stages import STAGES
from tests.builders import PAYMENT_HEADER, make_loan, make_quote_response, write_source
from tests.compare import assert_tables_equal, rows

PHP_PAYMENT_FIELDS = {
    "currency": "PHP",
    "customer_location": "Philippines",
    "market": "Local",
}


def build_payment_csv(*transaction_ids):
    lines = [
        f"{transaction_id},L1,400.0,PHP,,Wallet,SETTLED,2024-02-01 10:00:00"
        for transaction_id in transaction_ids
    ]
    return "\r\n".join([PAYMENT_HEADER, *lines, ""]).encode()


def test_daily_runs_load_landed_files_into_marts(spark, tmp_path):
    source = str(tmp_path / "source")
    root = str(tmp_path / "lake")
    loan_json = json.dumps({name: make_loan()[name] for name in LOAN.fieldNames()})
    landed_files = {
        "rates/landing_date=2024-01-31/a.json": make_quote_response(
            "2024-01-31", {"PHP": 50}
        )["body"].encode(),
        # The corrupt first line is synthetic test data.
        "loans/extract.json": f"not json\n{loan_json}\n".encode(),
        "payments/day1.csv": build_payment_csv("A", "B"),
    }
    for name, content in landed_files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)

    def run_daily_pipeline():
        for feed in ("rates", "loans", "payments"):
            main(["collect", feed, "--drops", str(tmp_path / feed), "--source", source])
        main(
            ["daily", "--source", source, "--root", root, "--environment", "day_by_day"]
        )
        return spark.sql(
            "SELECT paid, loan_status FROM day_by_day_gold.loan_state"
        ).collect()

    assert run_daily_pipeline() == [(800, "Default")]
    (tmp_path / "payments/day2.csv").write_bytes(build_payment_csv("B", "C"))
    assert run_daily_pipeline() == [(1200, "Paid Off")]

    lake = Lakehouse(spark, root, "day_by_day")
    counts = {
        name: row_counts
        for name, _, *row_counts in daily_run.get_row_counts(lake).collect()
    }
    assert (counts["payments_bronze"], counts["loans_silver"]) == ([4, None], [1, 1])
    assert counts["dim_currency"] == [15, None]
    assert rows(lake.read(tables.FCT_SETTLEMENTS), "settled_usd") == [(24,)]
    assert spark.sql("SELECT * FROM stg_payments").count() == 3


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "drops").mkdir()
    lines = [
        json.dumps({"loan_id": str(n), "status": "x" * 400}) for n in range(1, 5_001)
    ]
    (tmp_path / "drops/extract.json").write_text("\n".join(lines))
    main(
        [
            "collect",
            "loans",
            "--drops",
            str(tmp_path / "drops"),
            "--source",
            str(tmp_path),
        ]
    )
    records_df = read_feed(spark, str(tmp_path), "loan_records")
    assert records_df.filter("loan_id = string(line_number)").count() == 5_000


def test_each_stage_runs_standalone(
    spark, tmp_path, awkward_source, awkward_definitions
):
    location_args = [
        "--source",
        awkward_source,
        "--root",
        str(tmp_path),
        "--environment",
        "staged",
    ]
    for stage in STAGES:
        main(["stage", stage, *location_args, "--as-of", "2024-07-28"])
    lake = Lakehouse(spark, str(tmp_path), "staged")
    for spec in (
        tables.FX_GOLD,
        tables.FCT_COLLECTIONS_DAILY,
        tables.LOAN_STATUS_HISTORY,
    ):
        assert_tables_equal(lake.read(spec), awkward_definitions[spec.name])
    assert_tables_equal(
        lake.read(tables.RECONCILIATION), awkward_definitions["reconcile_balances"]
    )
    expected_backfill = awkward_definitions["payments_backfill"]
    uploaded_df = lake.read(tables.UPLOADED_PAYMENTS).select(
        *expected_backfill.column_names
    )
    assert_tables_equal(uploaded_df, expected_backfill, ignore=["reloaded"])
    expected_history = awkward_definitions["core_status_restatement"]
    expected_history = expected_history.filter(pc.field("change_type") != "deleted")
    assert_tables_equal(
        lake.read(tables.CORE_STATUS_HISTORY),
        expected_history,
        ["change_type", "checked_through"],
    )

    for command, name, reference_name in (
        ("job", "delinquency_aging", "delinquency_aging"),
        ("report", "dashboard", "gold_dashboard_report"),
    ):
        output = str(tmp_path / name)
        main(
            [
                command,
                name,
                *location_args[2:],
                "--as-of",
                "2024-07-28",
                "--output",
                output,
            ]
        )
        assert_tables_equal(
            spark.read.parquet(output), awkward_definitions[reference_name]
        )
    with pytest.raises(SystemExit, match="needs --source"):
        main(["job", "delivery_audit", *location_args[2:]])


def test_feed_failure_blocks_mart_builds(lake, tmp_path):
    source = write_source(
        tmp_path,
        loan_records=[make_loan()],
        currency_lookup=[PHP_PAYMENT_FIELDS, PHP_PAYMENT_FIELDS],
    )
    with pytest.raises(KeyViolation, match="currency list"):
        daily_run.run(lake, source, date(2024, 7, 28))
    assert lake.read(tables.LOANS_SILVER).count() == 1
    assert not lake.table(tables.DIM_BORROWER).exists()


@pytest.mark.parametrize("line", ["NA,Elsewhere,Global", " ,Nowhere,Global"])
def test_rejects_currency_file_with_duplicate_or_missing_code(lake, tmp_path, line):
    seed_path = tmp_path / "currency_lookup.csv"
    seed_path.write_text("currency,customer_location,market\nNA,null,Global\n")
    daily_run.load_currencies(lake, str(tmp_path))
    seed_path.write_text(seed_path.read_text() + line)
    with pytest.raises(KeyViolation):
        daily_run.load_currencies(lake, str(tmp_path))
    assert rows(lake.read(tables.CURRENCY_LOOKUP)) == [("NA", "null", "Global")]


def test_job_writes_result_for_as_of_date(spark, tmp_path):
    source = write_source(tmp_path, loan_records=[make_loan()])
    output = str(tmp_path / "result")
    main(
        [
            "job",
            "due_loans",
            "--source",
            source,
            "--as-of",
            "2024-02-29",
            "--output",
            output,
        ]
    )
    assert rows(spark.read.parquet(output), "age_days", "pool") == [(29, "due")]


def test_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)
