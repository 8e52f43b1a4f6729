"""Many-to-one joins that handle key skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit, pmod, sequence, when

from ledgerlake.operators.frequent import count_top_values
from ledgerlake.session import get_shuffle_partitions

# Keeps any unsalted key below a quarter of the rows of an average partition.
_HOT_KEYS_PER_PARTITION = 4
_SALT_BUCKETS_PER_PARTITION = 16
_SAMPLE_FRACTION = 0.01
# Sample counts at or below this may be sampling noise rather than skew.
_SAMPLE_NOISE_COUNT = 5


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    likely_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per join key.

    A small lookup table is left for Spark to broadcast. Otherwise hot keys are salted: their rows
    are split into buckets much smaller than a shuffle partition, and their lookup rows are
    replicated for each bucket. The salt is a hash of ``spread_by`` (by default all columns without
    maps), so it is deterministic across task retries.

    Hot keys are detected from a sample, which affects only partitioning and never the result. If
    ``df`` is expensive to compute, pass ``likely_keys`` to be sampled instead: a cheap DataFrame
    with some of the join key columns and the same hot values.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join keeps no unmatched lookup rows, so it cannot be {how!r}"
        )
    if df.select(*on).dtypes != lookup_df.select(*on).dtypes:
        raise TypeError(
            f"{', '.join(on)} must have the same types on both sides to hash alike"
        )
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(on), how)
    hashable_cols = [
        df[i] for i, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
    ]
    row_hash = F.hash(*(spread_by or hashable_cols))
    if likely_keys is None:
        # Sample with a hash filter so the optimizer can push it down below upstream shuffles.
        sample_df = df.filter(
            row_hash.between(0, int(_SAMPLE_FRACTION * 2**32))
        ).select(*on)
    else:
        sample_df = likely_keys.sample(_SAMPLE_FRACTION, seed=0)
    num_buckets = _salt_bucket_count(sample_df)
    salt_col = "_salt".ljust(max(map(len, df.columns + lookup_df.columns)) + 1, "_")
    salted_df = df.withColumn(salt_col, pmod(row_hash, num_buckets))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def _salt_bucket_count(sample_df: DataFrame) -> Column:
    """Return each key's salt bucket count: proportional to its frequency, and 1 for most keys."""
    num_partitions = get_shuffle_partitions(sample_df.sparkSession)
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in sample_df.columns)})"
    counts, total = count_top_values(
        sample_df, expr(hash_sql), num_partitions * _HOT_KEYS_PER_PARTITION
    )
    bucket_size = max(total / (num_partitions * _SALT_BUCKETS_PER_PARTITION), 1)
    # Round up to powers of two so each row needs only a few set lookups for any number of keys.
    hot_keys: dict[int, list[str]] = {}
    for hash_value, count in counts.items():
        if count > max(bucket_size, _SAMPLE_NOISE_COUNT):
            hot_keys.setdefault(2 ** ceil(log2(count / bucket_size)), []).append(
                f"{hash_value}L"
            )
    cases = [
        when(expr(f"{hash_sql} IN ({', '.join(hashes)})"), num_buckets)
        for num_buckets, hashes in hot_keys.items()
    ]
    return coalesce(*cases, lit(1))
