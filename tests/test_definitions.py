"""Tests that every job expressible in SQL matches its reference query."""

from __future__ import annotations

from concurrent.futures import Future

import duckdb
import pytest

from ledgerlake.plans.definitions import build_standalone_sql, statements
from ledgerlake.plans.registry import JOBS
from tests.compare import SqlReference, assert_tables_equal
from tests.settings import force_large_input_plans, run_concurrently

DEFINED_JOBS = [name for name in JOBS if name in statements()]

# Load timestamps, file paths and JSON formatting are covered by other tests.
UNCOMPARED_COLUMNS = (
    "ingestion_timestamp",
    "bronze_ingestion_timestamp",
    "silver_processing_timestamp",
    "source_path",
    "payload",
    "json_line",
)


def run_selected_jobs(request, spark, source) -> dict[str, Future]:
    return run_concurrently(request, lambda name: JOBS[name](spark, source).toArrow())


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_source):
    return run_selected_jobs(request, spark, sample_source("sf0.01"))


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_source):
    with force_large_input_plans(spark):
        return run_selected_jobs(request, spark, awkward_source)


@pytest.fixture(scope="module")
def sample_definitions(sample_source):
    return SqlReference(sample_source("sf0.01"))


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_reference_sql_on_sample_feeds(
    name, sample_results, sample_definitions
):
    assert_tables_equal(
        sample_results[name].result(),
        sample_definitions[name],
        ignore=UNCOMPARED_COLUMNS,
    )


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_reference_sql_on_edge_cases(
    name, awkward_results, awkward_definitions
):
    assert (
        awkward_definitions[name].num_rows > 0
    ), "the odd rows must give the job some work"
    assert_tables_equal(
        awkward_results[name].result(),
        awkward_definitions[name],
        ignore=UNCOMPARED_COLUMNS,
    )


def test_standalone_sql_depends_only_on_raw_feeds(sample_source, sample_definitions):
    connection = duckdb.connect()
    records = connection.read_parquet(f"{sample_source('sf0.01')}/loan_records.parquet")
    records.create_view("loan_records")
    actual = connection.sql(build_standalone_sql("dim_borrower")).to_arrow_table()
    assert_tables_equal(actual, sample_definitions["dim_borrower"])
