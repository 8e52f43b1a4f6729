"""Run independent stages concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, stages: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run all stages to completion, then return their results or raise the first error."""
    targets = [inheritable_thread_target(spark)(stage) for stage in stages]
    with ThreadPoolExecutor(max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
