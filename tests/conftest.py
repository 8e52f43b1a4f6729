"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerlake.lakehouse import Lakehouse
from ledgerlake.session import build_session
from tests.awkward import awkward_feeds
from tests.builders import write_source
from tests.compare import SqlReference
from tests.settings import force_large_input_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC time zone, since results must not depend on the time zone."""
    return build_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 "
                "-XX:ReservedCodeCacheSize=400m "
                "-Dderby.stream.error.method=java.io.OutputStream.nullOutputStream"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def sample_source() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as ``sf0.01`` to its sample directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case feeds and return their source directory."""
    return write_source(tmp_path_factory.mktemp("awkward"), **awkward_feeds())


@pytest.fixture(scope="session")
def awkward_definitions(awkward_source: str) -> SqlReference:
    return SqlReference(awkward_source)


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse."""
    return Lakehouse(spark)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the query plans used for large inputs on this test's small inputs."""
    with force_large_input_plans(spark):
        yield
