"""Helpers for comparing Spark results with their reference SQL definitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.plans.definitions import resolve_dependencies, statements
from ledgerlake.sources.feeds import FEED_SCHEMAS


class SqlReference:
    """Runs the SQL definitions on a source directory in DuckDB, materializing each one once."""

    def __init__(self, source: str) -> None:
        self.database = duckdb.connect()
        for feed in FEED_SCHEMAS:
            path = Path(source, f"{feed}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self.database.read_parquet(str(files)).create_view(feed)

    def __getitem__(self, name: str) -> pa.Table:
        for table_name in [*resolve_dependencies(name), name]:
            self.database.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS {statements()[table_name]}"
            )
        return self.database.table(name).to_arrow_table()


def assert_tables_equal(
    result: DataFrame | pa.Table, expected: pa.Table, ignore: Sequence[str] = ()
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        _to_naive_utc(
            table.select([name for name in table.column_names if name not in ignore])
        )
        for table in (
            result.toArrow() if isinstance(result, DataFrame) else result,
            expected,
        )
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as plain tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _to_naive_utc(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def find_shuffled_scans(df: DataFrame) -> str:
    """Return the names of scans in the physical plan that feed an exchange before any join."""

    def collect_scans(node, is_shuffled: bool) -> list[str]:
        name, children = node.nodeName(), node.children()
        is_shuffled = "Exchange" in name or (is_shuffled and "Join" not in name)
        child_scans = [
            collect_scans(children.apply(i), is_shuffled)
            for i in range(children.size())
        ]
        return sum(child_scans, []) if child_scans else [name] * is_shuffled

    plan = df._jdf.queryExecution().executedPlan()
    is_adaptive = plan.nodeName() == "AdaptiveSparkPlan"
    return " ".join(collect_scans(plan.executedPlan() if is_adaptive else plan, False))
