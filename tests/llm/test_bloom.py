"""Tests that the Bloom filter has no false negatives and few false positives."""

from __future__ import annotations

import pytest

from ledgerlake.llm.bloom import split_by_keys
from tests.compare import rows


@pytest.mark.parametrize(
    ("words", "most_passing"), [(1, 40_000), (500, 5_600), (1 << 20, 4_005)]
)
def test_no_false_negatives_at_any_filter_saturation(spark, words, most_passing):
    splits = split_by_keys(spark.range(40_000), spark.range(0, 40_000, 10), "id", words)
    candidate_ids, non_matching_ids = (df.toArrow()["id"].to_pylist() for df in splits)
    assert sorted(candidate_ids + non_matching_ids) == list(range(40_000))
    assert (
        all(key % 10 for key in non_matching_ids) and len(candidate_ids) <= most_passing
    )


def test_handles_nulls_duplicates_empty_keys_and_type_mismatch(spark):
    df = spark.createDataFrame([(None,), (1,), (1,), (2,)], "id long")
    candidates_df, non_matching_df = split_by_keys(
        df, df.filter("id IS DISTINCT FROM 2"), "id", 64
    )
    assert (rows(candidates_df), rows(non_matching_df)) == (
        [(None,), (1,), (1,)],
        [(2,)],
    )
    assert [
        split_df.count() for split_df in split_by_keys(df, df.limit(0), "id", 64)
    ] == [0, 4]
    with pytest.raises(TypeError, match="same type"):
        split_by_keys(df, df.selectExpr("int(id) AS id"), "id", 64)
