"""Detection of frequent values (heavy hitters) in a column."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

# Hash buckets per possible frequent value; enough that few reach the threshold on rare values.
_COUNTERS_PER_RESULT = 16


def count_top_values(df: DataFrame, value: Column, limit: int) -> tuple[dict, int]:
    """Return the counts of the ``limit`` most frequent values, and the total row count.

    ``value`` must never be null.
    """
    counts_df = df.select(value.alias("value")).rollup("value").count()
    counts = dict(counts_df.orderBy(desc("count")).limit(limit + 1).collect())
    return counts, counts.pop(None, 0)


def find_frequent_values(df: DataFrame, column: str, min_share: Fraction) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column's non-null values.

    The result has each value's count in ``rows`` and the non-null total in ``total_rows``.

    The first pass counts rows in a fixed number of hash buckets, so shuffle size does not grow
    with cardinality. A frequent value can only be in a bucket that reaches the threshold, and at
    most 1 / ``min_share`` buckets do. The second pass computes exact counts for just their values.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    values_df = df.select(column).dropna()
    bucket = pmod(xxhash64(column), lit(ceil(_COUNTERS_PER_RESULT / min_share)))
    bucket_counts, total = count_top_values(values_df, bucket, ceil(1 / min_share))
    min_count = ceil(min_share * total)
    return (
        values_df.filter(
            bucket.isin(
                [
                    bucket_id
                    for bucket_id, count in bucket_counts.items()
                    if count >= min_count
                ]
            )
        )
        .groupBy(column)
        .agg(F.count("*").alias("rows"))
        .filter(col("rows") >= min_count)
        .withColumn("total_rows", lit(total).cast("long"))
    )
