"""Fuzzy joins on edit distance, using blocking to avoid comparing all pairs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    from_json,
    length,
    levenshtein,
    lit,
    xxhash64,
)

from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.storage import materialize

_MAX_EDITS = 2
_NUM_SEGMENTS = 5
# All length changes that up to two edits can cause in a pair of segments.
_LENGTH_DELTAS = [
    pair
    for pair in product(range(-_MAX_EDITS, _MAX_EDITS + 1), repeat=2)
    if sum(map(abs, pair)) <= _MAX_EDITS
]
# Blocks with more right-side strings than this are split again.
_CROWDING_THRESHOLD = 2
_BLOCK, _REST = "_block", "_rest"


def join_within_two_edits(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Return distinct row pairs that match on ``on`` and whose strings are within two edits.

    There are no false negatives. Pass the smaller input as ``left``. Adds the Levenshtein
    ``distance``.
    """
    return (
        generate_candidate_pairs(left, right, on, left_col, right_col)
        .withColumn("distance", levenshtein(left_col, right_col, _MAX_EDITS))
        .filter(col("distance") >= 0)
        .distinct()
    )


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Return a superset of the row pairs within two edits, possibly with duplicates.

    If a right-side string is split into five segments, two edits leave at least three unchanged.
    Both sides are therefore blocked on what remains after removing any two segments, with the left
    side expanded for every length those two could have after editing. The removed parts of two
    matching strings are also within two edits, so an oversized block (such as names with a common
    prefix) is split recursively by the same rule. Splitting stops at the latest when a block's
    strings differ in only two characters.
    """
    probe_df = left.withColumns({_BLOCK: xxhash64(*on), _REST: col(left_col)})
    index_df = right.withColumns({_BLOCK: xxhash64(*on), _REST: col(right_col)})
    candidate_dfs = []
    while True:
        probe_df, index_df = _explode_segment_keys(
            probe_df, _LENGTH_DELTAS
        ), _explode_segment_keys(index_df, [(0, 0)])
        block_sizes = (
            index_df.filter(length(_REST) > _MAX_EDITS).groupBy(_BLOCK).count()
        )
        oversized_blocks = materialize(
            block_sizes.filter(col("count") > _CROWDING_THRESHOLD).select(_BLOCK)
        )
        is_last_pass = oversized_blocks.isEmpty()
        joinable_df = (
            index_df
            if is_last_pass
            else lookup_join(index_df, oversized_blocks, [_BLOCK], "left_anti")
        )
        # Force a sort-merge join: size estimates ignore the explode, so broadcasting is unsafe.
        candidate_dfs.append(
            probe_df.drop(_REST).join(
                joinable_df.drop(_REST).hint("merge"), [*on, _BLOCK]
            )
        )
        if is_last_pass:
            return reduce(DataFrame.unionByName, candidate_dfs).drop(_BLOCK)
        probe_df, index_df = (
            materialize(
                lookup_join(df, oversized_blocks, [_BLOCK], "left_semi").distinct()
            )
            for df in (probe_df, index_df)
        )


def _explode_segment_keys(
    df: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Emit a blocking key for each combination of two removed segments and their length deltas."""
    variants = [
        (*pair, *deltas)
        for pair in combinations(range(_NUM_SEGMENTS), 2)
        for deltas in length_deltas
    ]
    first, second, first_delta, second_delta = (col("_cut")[i] for i in range(4))
    original_length = length(_REST) - first_delta - second_delta

    def segment_start(segment: Column) -> Column:
        return floor(segment * original_length / _NUM_SEGMENTS).cast("int")

    boundaries = [
        lit(0),
        segment_start(first),
        segment_start(first + 1) + first_delta,
        segment_start(second) + first_delta,
        segment_start(second + 1) + first_delta + second_delta,
        length(_REST),
    ]
    substrings = [
        col(_REST).substr(start + 1, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    ]
    block_columns = {
        _BLOCK: xxhash64(_BLOCK, original_length, first, second, *substrings[::2]),
        _REST: concat(*substrings[1::2]),
    }
    exploded_variants = explode(
        from_json(lit(json.dumps(variants)), "array<array<int>>")
    )
    return (
        df.withColumn("_cut", exploded_variants).withColumns(block_columns).drop("_cut")
    )
