"""Exact top-k inner product search, implemented as a block matrix join over int8-quantized vectors.

Queries and candidates are packed into blocks of bounded size, and each query block is paired with
each candidate block to form a tile. Within a tile, the product of the int8 codes approximates every
score with a known error bound. Only pairs that could still reach a query's top k are rescored in
double precision, and the sorted per-tile results are combined with a heap merge. The error bounds
are rigorous, so recall is 1.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    explode,
    floor,
    forall,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    size,
    try_element_at,
    xxhash64,
)

from ledgerlake.llm.kernels import (
    to_list_array,
    sizes_to_offsets,
    limit_arrow_batch_size,
    ranges,
    chunk_by_size,
)
from ledgerlake.session import get_shuffle_partitions

_BLOCK_SCHEMA = (
    "dim int, block int, ids binary, vectors binary, codes binary, scales binary"
)
_TOP_K_SCHEMA = "dim int, query_block int, part int, query_id long, ids array<long>, scores array<double>"
_TILE_KEY = ["dim", "query_block", "part"]

# Maximum number of sorted lists per heap merge; more lists are merged in multiple rounds.
_FAN_IN = 32
# Number of approximate scores, or element-wise products for exact scores, a task holds in memory.
_VALUES_AT_ONCE = 1 << 20


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all if there are fewer.

    The result has ``query_id``, a 1-based ``rank``, the candidate's integer id and the ``score``.
    Ties are broken by the smaller id, and a candidate with the same id as the query is excluded.
    Each block holds about ``block_values`` vector components. Neither side is broadcast or
    collected.

    Rows are dropped if the id is null or the vector is null, empty, all zeros or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by
    id and dimension, keeping the lexicographically smallest vector. Other columns are ignored. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    limit_arrow_batch_size(spark)
    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector) for df in (queries, candidates)
    )
    query_block_counts = _count_blocks_by_dim(queries, block_values, 4 * k)
    candidate_block_counts = _count_blocks_by_dim(candidates, block_values, 16)

    def replicate_to_tiles(
        blocks_df: DataFrame,
        block_column: str,
        other_column: str,
        other_counts: dict[int, int],
    ) -> DataFrame:
        other_block_ids = sequence(lit(0), _lookup_by_dim(other_counts) - 1)
        replicated_df = blocks_df.withColumnRenamed("block", block_column).withColumn(
            other_column, explode(other_block_ids)
        )
        # Tiles are small but compute-heavy, so partitions must not be coalesced by size.
        return replicated_df.repartition(
            get_shuffle_partitions(spark), *_TILE_KEY
        ).groupBy(*_TILE_KEY)

    top_k_df = (
        replicate_to_tiles(
            _pack_vectors(queries, query_block_counts),
            "query_block",
            "part",
            candidate_block_counts,
        )
        .cogroup(
            replicate_to_tiles(
                _pack_vectors(candidates, candidate_block_counts, k + 1),
                "part",
                "query_block",
                query_block_counts,
            )
        )
        .applyInArrow(
            lambda tile_key, left, right: _tile_top_k(tile_key, left, right, k),
            _TOP_K_SCHEMA,
        )
    )
    num_lists = max(candidate_block_counts.values(), default=1)
    while num_lists > 1:
        merge_input_df = top_k_df.withColumn(
            "part", floor(col("part") / _FAN_IN).cast("int")
        )
        top_k_df = merge_input_df.groupBy(*_TILE_KEY).applyInArrow(
            lambda tile_key, table: _merge_top_k(tile_key, table, k), _TOP_K_SCHEMA
        )
        num_lists = ceil(num_lists / _FAN_IN)
    exploded_df = top_k_df.select("query_id", posexplode(arrays_zip("ids", "scores")))
    return exploded_df.select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.ids").alias(id_column),
        col("col.scores").alias("score"),
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    values = col("vector")
    is_finite = forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        df.select(
            col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
        )
        .filter(
            col("id").isNotNull() & is_finite & exists(values, lambda value: value != 0)
        )
        .withColumn("dim", size(values))
    )


def _count_blocks_by_dim(
    df: DataFrame, block_values: int, min_values_per_row: int
) -> dict[int, int]:
    """Return the number of blocks needed per vector dimension (normally there is only one)."""
    return {
        dim: min(count, ceil(count * max(dim, min_values_per_row) / block_values))
        for dim, count in df.groupBy("dim").count().collect()
    }


def _lookup_by_dim(block_counts: dict[int, int]) -> Column:
    dims, counts = (
        lit(list(items)).cast("array<int>")
        for items in (block_counts, block_counts.values())
    )
    return try_element_at(map_from_arrays(dims, counts), col("dim"))


def _pack_vectors(
    df: DataFrame, block_counts: dict[int, int], max_copies: int | None = None
) -> DataFrame:
    blocked_df = df.withColumn(
        "block", pmod(xxhash64("id"), _lookup_by_dim(block_counts)).cast("int")
    )
    return blocked_df.groupBy("dim", "block").applyInArrow(
        lambda block: _pack_block(block, max_copies), _BLOCK_SCHEMA
    )


def _pack_block(table: pa.Table, max_copies: int | None) -> pa.Table:
    """Serialize a block's ids, vectors, int8 codes and scales into a single row.

    Duplicate vectors tie for every query, so only their ``max_copies`` smallest ids can reach the
    top k and the rest are dropped.
    """
    ids = table["id"].to_numpy()
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    if vectors.dtype != np.float32:
        vectors = vectors.astype(np.float64)
    group_ids = np.unique(vectors, axis=0, return_inverse=True)[1].reshape(-1)
    order = np.lexsort((ids, group_ids))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    if max_copies:
        duplicate_rank = np.arange(len(order)) - np.searchsorted(
            group_ids[order], group_ids[order]
        )
        order = order[duplicate_rank < max_copies]
    ids, vectors = ids[order], vectors[order]

    scales = np.abs(vectors).max(axis=1).astype(np.float64) / 127
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    packed = table.select(["dim", "block"]).slice(0, 1)
    for name, values in {
        "ids": ids,
        "vectors": vectors,
        "codes": codes,
        "scales": scales,
    }.items():
        packed = packed.append_column(name, pa.array([values.tobytes()], pa.binary()))
    return packed


@dataclass(frozen=True)
class _QuantizedBlock:
    """A deserialized block, where each vector equals ``scale * (code + residual)``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    code_norms: np.ndarray
    residual_norms: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Table) -> _QuantizedBlock:
        (row,) = packed.to_pylist()
        ids = np.frombuffer(row["ids"], np.int64)
        scales = np.frombuffer(row["scales"], np.float64)
        shape = (len(ids), row["dim"])
        itemsize = len(row["vectors"]) // len(row["codes"])
        vectors = (
            np.frombuffer(row["vectors"], f"f{itemsize}")
            .reshape(shape)
            .astype(np.float64)
        )
        codes = np.frombuffer(row["codes"], np.int8).reshape(shape).astype(np.float64)
        residuals = vectors / scales[:, None] - codes
        # Use floats for BLAS speed, with enough precision to hold sums of int8 products exactly.
        code_dtype = np.float32 if 127**2 * row["dim"] < 2**24 else np.float64
        norms = (np.linalg.norm(values, axis=1) for values in (codes, residuals))
        return cls(ids, vectors, codes.astype(code_dtype), scales, *norms)


def _prune_candidates(
    queries: _QuantizedBlock, batch: slice, candidates: _QuantizedBlock, k: int
) -> tuple[np.ndarray, ...]:
    """Return the index pairs whose upper bound is at least the query's ``k``-th largest lower bound.

    With codes a, b and residuals r, s, the product (a + r)(b + s) differs from ab by at most
    |a||s| + |r|(|b| + |s|). The query's scale does not affect the ranking and is omitted.
    """
    approx_scores = (queries.codes[batch] @ candidates.codes.T) * candidates.scales
    # Add a small tolerance for rounding error in the bounds and in the exact scores.
    residual_bounds = queries.residual_norms[batch] + 1e-9 * queries.code_norms[batch]
    candidate_norms = np.stack(
        [candidates.residual_norms, candidates.code_norms + candidates.residual_norms]
    )
    error_bounds = np.stack([queries.code_norms[batch], residual_bounds], axis=1) @ (
        candidate_norms * candidates.scales
    )
    is_not_self = queries.ids[batch, None] != candidates.ids
    lower_bounds = np.where(is_not_self, approx_scores - error_bounds, -np.inf)
    kth_index = max(len(candidates.ids) - k, 0)
    thresholds = np.partition(lower_bounds, kth_index, axis=1)[:, kth_index, None]
    query_indices, candidate_indices = np.nonzero(
        is_not_self & (approx_scores + error_bounds >= thresholds)
    )
    return query_indices + batch.start, candidate_indices


def _exact_scores(
    queries: _QuantizedBlock,
    query_indices: np.ndarray,
    candidates: _QuantizedBlock,
    candidate_indices: np.ndarray,
) -> np.ndarray:
    """Compute inner products, summing left to right so that equal vectors get identical scores."""
    scores = np.zeros(len(query_indices))
    for batch in chunk_by_size(
        np.full(len(query_indices), queries.vectors.shape[1]), _VALUES_AT_ONCE
    ):
        products = (
            queries.vectors[query_indices[batch]]
            * candidates.vectors[candidate_indices[batch]]
        )
        scores[batch] += np.cumsum(products, axis=1)[:, -1]
    return scores


def _tile_top_k(
    tile_key: tuple, query_table: pa.Table, candidate_table: pa.Table, k: int
) -> pa.Table:
    """Return each query's top ``k`` matches within a single candidate block."""
    if not query_table.num_rows or not candidate_table.num_rows:
        return _build_top_k_table(tile_key, [], [], [], [])
    queries = _QuantizedBlock.unpack(query_table)
    candidates = _QuantizedBlock.unpack(candidate_table)
    lengths, ids, scores = [], [], []
    for batch in chunk_by_size(
        np.full(len(queries.ids), len(candidates.ids)), _VALUES_AT_ONCE
    ):
        query_indices, candidate_indices = _prune_candidates(
            queries, batch, candidates, k
        )
        exact_scores = _exact_scores(
            queries, query_indices, candidates, candidate_indices
        )
        counts = np.bincount(
            query_indices - batch.start, minlength=batch.stop - batch.start
        )
        lengths.append(np.minimum(counts, k))
        order = np.lexsort(
            (candidates.ids[candidate_indices], -exact_scores, query_indices)
        )
        top_indices = order[ranges(sizes_to_offsets(counts)[:-1], lengths[-1])]
        ids.append(candidates.ids[candidate_indices[top_indices]])
        scores.append(exact_scores[top_indices])
    return _build_top_k_table(
        tile_key, queries.ids, *map(np.concatenate, (lengths, ids, scores))
    )


def _merge_top_k(tile_key: tuple, table: pa.Table, k: int) -> pa.Table:
    """Heap-merge each query's sorted lists, stopping after ``k`` entries."""
    table = table.sort_by("query_id")
    ids, scores = (table[name].combine_chunks() for name in ("ids", "scores"))
    offsets = sizes_to_offsets(ids.value_lengths().to_numpy()).tolist()
    ids, neg_scores = ids.flatten().to_numpy(), -scores.flatten().to_numpy()
    sorted_lists = (
        zip(neg_scores[start:end].tolist(), ids[start:end].tolist())
        for start, end in zip(offsets, offsets[1:])
    )
    query_ids, counts = np.unique(table["query_id"].to_numpy(), return_counts=True)
    merged = [
        list(islice(heapq.merge(*islice(sorted_lists, count)), k))
        for count in counts.tolist()
    ]
    entries = [entry for top_k in merged for entry in top_k]
    return _build_top_k_table(
        tile_key,
        query_ids,
        [len(top_k) for top_k in merged],
        [candidate_id for _, candidate_id in entries],
        [-neg_score for neg_score, _ in entries],
    )


def _build_top_k_table(tile_key: tuple, query_ids, lengths, ids, scores) -> pa.Table:
    offsets = sizes_to_offsets(lengths)
    return pa.table(
        {
            name: pa.repeat(value, len(query_ids))
            for name, value in zip(_TILE_KEY, tile_key)
        }
        | {
            "query_id": pa.array(query_ids, pa.int64()),
            "ids": to_list_array(offsets, pa.array(ids, pa.int64())),
            "scores": to_list_array(offsets, pa.array(scores, pa.float64())),
        }
    )
