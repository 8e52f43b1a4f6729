"""Tests that an upsert shuffles only the changed rows."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerlake.lakehouse import Table, TableSpec
from tests.compare import rows
from tests.settings import spy_on_input_row_counts


@pytest.mark.usefixtures("as_if_large")
def test_unchanged_rows_in_rewritten_partition_are_not_shuffled(
    spark, lake, monkeypatch
):
    day = date(2024, 3, 1)
    schema = "id long, day date, value string"
    table = lake.open_for_update(
        TableSpec("silver", "notes", ("id",), "day", daily=True)
    )
    table.upsert(
        spark.createDataFrame([(n, day, "old") for n in (None, *range(99))], schema)
    )
    shuffled_row_counts = spy_on_input_row_counts(monkeypatch, Table, "_dealt")
    table.upsert(spark.createDataFrame([(n, day, "new") for n in (None, 5)], schema))
    assert shuffled_row_counts == [2]
    assert rows(table.read().groupBy("value").count()) == [("new", 2), ("old", 98)]
