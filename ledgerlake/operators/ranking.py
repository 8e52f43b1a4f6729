"""Top-N per group and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.operators.bloom import key_hash, split_by_hashes
from ledgerlake.sources.storage import cached, scratch_space

SortOrder = Sequence[Column | str]


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies a row number limit before the shuffle (by default for limits up to 1,000),
    so each task shuffles at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def deduplicate(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Keep the first row for each key, sorted by ``order``."""
    return top_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates."""
    return deduplicate(rows, keys, keys)


@contextmanager
def resolving_repeats(
    rows: DataFrame, keys: Sequence[str], pick: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the equivalent of ``pick(rows)``, where ``pick`` keeps one unmodified row per key.

    Rows with a unique key need no deduplication, so only the key hashes are shuffled, followed by
    the rows whose hash may be duplicated.
    """
    with scratch_space(rows.sparkSession) as scratch, cached(rows):
        counts_df = rows.groupBy(key_hash(keys)).count()
        duplicate_hashes = scratch.keep(
            counts_df.filter(col("count") > 1).drop("count")
        )
        candidates_df, unique_df = split_by_hashes(rows, keys, duplicate_hashes)
        yield unique_df.unionByName(pick(candidates_df))


def filter_latest_extract(rows: DataFrame, extract_column: str) -> DataFrame:
    """Return the rows of the extract whose name sorts last, without shuffling the rows."""
    latest_extract = rows.agg(F.max(extract_column)).scalar()
    return rows.filter(col(extract_column) == latest_extract)
