"""Test helpers for Spark config overrides, fault injection, spies and concurrent runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.lakehouse import Table, TableSpec


def force_large_input_plans(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable auto-broadcast joins and partition coalescing to plan small inputs like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Set Spark session configs for the duration of the block and unset them on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def cut_off(kind: type[Table], method: str, spec: TableSpec) -> Iterator[None]:
    """Simulate a crash when ``method`` is called on the ``spec`` table; expect the block to fail."""
    original = getattr(kind, method)

    def fail_on_target_table(table: Table, *args, **kwargs):
        if table.spec == spec:
            raise OSError("cut off")
        return original(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="cut off"
    ):
        monkeypatch.setattr(kind, method, fail_on_target_table)
        yield


def spy_on_input_row_counts(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str
) -> list[int]:
    """Patch a function and return a list that records each call's first DataFrame's row count."""
    counts, original = [], getattr(target, name)

    def record_row_count(*args, **kwargs):
        counts.append(next(arg for arg in args if isinstance(arg, DataFrame)).count())
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, record_row_count)
    return counts


def run_concurrently(request, run_job: Callable[[str], object]) -> dict[str, Future]:
    """Call ``run_job`` with the ``name`` parameter of each selected test using the calling fixture.

    Returns futures keyed by name. Jobs run concurrently because small ones leave most cores idle.
    """
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in selected_names}
