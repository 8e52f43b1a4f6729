"""A Bloom filter built from Spark expressions, used to prune non-matching rows before a shuffle.

Each key sets four bits in one 64-bit word. The filter is a table of the non-zero words, so it is
built with partial aggregation and its row count is bounded regardless of input size.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_BITS_PER_KEY = 4
_NUM_WORDS = 1 << 20
_HASH_COLUMN = "_key_hash"


def key_hash(columns: Collection[str]) -> Column:
    """Return a 64-bit hash of the columns, cast to strings so that type width does not affect it."""
    return xxhash64(*(col(name).cast("string") for name in columns)).alias(_HASH_COLUMN)


def split_by_hashes(
    rows: DataFrame, columns: Collection[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`split_by_keys`, but for keys over any columns, given as :func:`key_hash` values."""
    candidates, unmatched = split_by_keys(
        rows.select("*", key_hash(columns)), hashes, _HASH_COLUMN, _NUM_WORDS
    )
    return candidates.drop(_HASH_COLUMN), unmatched.drop(_HASH_COLUMN)


def split_by_scope(rows: DataFrame, scope: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on all columns of ``scope``."""
    return split_by_hashes(rows, scope.columns, scope.select(key_hash(scope.columns)))


def split_by_keys(
    rows: DataFrame, keys: DataFrame, column: str, words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``column`` may be in ``keys`` and those where it definitely is not.

    Each row goes to exactly one output, and ``rows`` is not shuffled. At most ``words`` rows are
    broadcast. The false positive rate is about 1 in 30 at eight keys per word, and approaches 100%
    as the filter saturates. Null is treated as a regular key.
    """
    if rows.select(column).dtypes != keys.select(column).dtypes:
        raise TypeError(f"{column} must have the same type on both sides to hash alike")
    word_index = pmod(xxhash64(column), lit(words))
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), _bit_masks(F.hash(column)))
    bloom = keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    bloom = broadcast(bloom.toDF(f"{column}_word", f"{column}_bits"))
    might_contain = (bloom[0] == word_index) & (bloom[1].bitwiseAND(mask) == mask)
    return rows.join(bloom, might_contain, "left_semi"), rows.join(
        bloom, might_contain, "left_anti"
    )


def _bit_masks(hash_value: Column) -> list[Column]:
    positions = (
        shiftright(hash_value, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
