"""Test that block-based nearest-neighbour search exactly matches brute-force search."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ledgerlake.llm import neighbours
from ledgerlake.llm.definitions import EMBEDDING_NEIGHBOURS_SQL
from ledgerlake.llm.jobs import find_embedding_neighbours
from ledgerlake.llm.neighbours import find_nearest_neighbours
from tests.compare import assert_tables_equal, rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        ranked = sorted(
            (-score, n) for n, score in enumerate(scores.tolist()) if n != query_id
        )
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], start=1)
        ]
    return results


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_values", [1 << 19, 256])
def test_full_recall_with_duplicates_near_duplicates_and_mixed_scales(
    spark, block_values
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 16))
    vectors[:300] = vectors[0]
    vectors[300:400] = vectors[300] + 1e-4 * rng.normal(size=(100, 16))
    vectors[400:420] *= 10.0 ** rng.integers(-30, 30, (20, 1))
    vectors[420:430, 0] *= 1000
    vectors = rng.permutation(vectors).astype(np.float32)
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 20, block_values=block_values
    )
    assert rows(result_df) == brute_force_neighbours(vectors, range(0, 900, 50), 20)


def test_error_bounds_prune_most_candidate_pairs():
    vectors = np.random.default_rng(1).normal(size=(4000, 64)).astype(np.float32)
    columns = {
        "id": range(4000),
        "vector": list(vectors),
        "dim": [64] * 4000,
        "block": [0] * 4000,
    }
    block = neighbours._QuantizedBlock.unpack(
        neighbours._pack_block(pa.table(columns), None)
    )
    query_indices, _ = neighbours._prune_candidates(block, slice(0, 100), block, 10)
    assert 100 * 10 <= len(query_indices) < 100 * 30


def test_handles_invalid_vectors_duplicates_mixed_dimensions_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 5.0]),
        (2, [-2.0, 5.0]),
        (3, [-2.0, 0.0]),
        (4, [1.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors, 10), *valid_rows, (None, [9.0, 9.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["id", "dim", "block", "score"], lit("x"))
    )
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (2, 3)"), vectors_df
    )
    assert rows(result_df) == [(1, 1, 2, -2.0), (1, 2, 3, -2.0)]
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).count() == 0
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).count() == 0


def test_sample_neighbours_match_reference_sql(spark, sample_source):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_source('sf0.1')}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = conn.sql(EMBEDDING_NEIGHBOURS_SQL).to_arrow_table()
    assert_tables_equal(
        find_embedding_neighbours(spark, sample_source("sf0.1")), expected
    )
