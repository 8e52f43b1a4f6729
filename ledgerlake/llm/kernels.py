"""Utilities for running vectorised NumPy and Arrow kernels in Spark tasks with bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Kernel = Callable[[pa.Array], pa.Array]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session sets one. Does not affect results.

    Each task on an executor holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(MAX_BATCH_BYTES))


def apply_kernel(
    spark: SparkSession,
    kernel_factory: Callable[[], Kernel],
    column: Column,
    result_type: str,
) -> Column:
    """Apply a kernel to a column as an Arrow UDF, calling ``kernel_factory`` once per task.

    The kernel receives batches of bounded size and must return one result per input value.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk in _split_oversized_batch(batch):
                yield kernel(chunk)

    limit_arrow_batch_size(spark)
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in filters on its result.
    return arrow_udf(run, result_type).asNondeterministic()(column)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def _split_oversized_batch(batch: pa.Array) -> Iterator[pa.Array]:
    if len(batch) > 1 and batch.nbytes > 2 * MAX_BATCH_BYTES:
        yield from _split_oversized_batch(batch[: len(batch) // 2])
        yield from _split_oversized_batch(batch[len(batch) // 2 :])
    else:
        yield batch


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size is at most ``limit`` plus one item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all words in order and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = np.diff(sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    return (tokens if is_word.all() else tokens.filter(is_word)), counts


class CachedWordKernel:
    """Memoize a kernel per distinct word, evicting entries once the cache exceeds ``max_bytes``."""

    def __init__(self, compute: Kernel, max_bytes: int = 32 << 20) -> None:
        self.compute = compute
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.string())
        self.results = compute(self.words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the cached results and each word's index into them, computing any cache misses."""
        if self.words.nbytes + self.results.nbytes > self.max_bytes:
            # Evict the newer half, since frequent words tend to be seen early.
            half = len(self.words) // 2
            self.words, self.results = self.words[:half], self.results[:half]
        encoded = pc.dictionary_encode(words.cast(pa.string()))
        dict_indices = (
            pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.words = pa.concat_arrays([self.words, new_words])
        self.results = pa.concat_arrays([self.results, self.compute(new_words)])
        return self.results, cache_indices[encoded.indices.to_numpy()]
