"""Vectorized shingling and SuperMinHash signatures for batches of documents.

Signatures follow Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard
Similarity Estimation" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerlake.llm.kernels import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    split_words,
)

SKETCH_TYPE = "struct<n_shingles:long,fingerprint:binary,bands:array<long>>"

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
# Number of elements whose permutations are held in memory at once.
_CHUNK_SIZE = 1 << 14


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, and their count.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle
    of all its words, and a text with no words yields none.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(words)
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so shingles never span two texts and short texts still fill one shingle.
    starts = sizes_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], word_counts)] = word_hashes[encoded.indices.to_numpy()]
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingles = splitmix64(shingles + padded[offset : offset + len(shingles)])

    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = shingles[ranges(starts[:-1], sizes)]
    bounds = sizes_to_offsets(sizes)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[bounds[:-1][sizes > 0]] = True
    return shingles[is_first], np.diff(sizes_to_offsets(is_first)[bounds])


def signatures(elements: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``length`` values for each set.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each element seeds
    its own permutation of the slots and generates the candidate ``rank + fraction`` for the slot
    at each rank. Each slot keeps its minimum. An element has a low rank in only a few slots, so
    the estimate has lower variance than with independent hashes.
    """
    min_values = np.full((len(sizes), length), length << 32, np.int64)
    set_ids = sizes_to_segment_ids(sizes)
    for start in range(0, len(elements), _CHUNK_SIZE):
        chunk_ids = set_ids[start : start + _CHUNK_SIZE]
        _update_signatures(
            min_values[chunk_ids[0] : chunk_ids[-1] + 1],
            elements[start : start + _CHUNK_SIZE],
            chunk_ids - chunk_ids[0],
        )
    return min_values


def random_bits(elements: np.ndarray, rank: int) -> np.ndarray:
    """Return each element's random bits at a rank: 31 for the permutation, 32 for the fraction."""
    return (splitmix64(elements + (rank + 1) * _GOLDEN_RATIO % 2**64) >> 1).view(
        np.int64
    )


def _update_signatures(
    min_values: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Run all elements' Fisher-Yates shuffles in lockstep, updating ``min_values`` in place."""
    length = min_values.shape[1]
    n_elements = len(elements)
    # Each permutation is stored as its offset from the identity at every position.
    displacements = np.zeros(length * n_elements, np.int16)
    active = np.arange(n_elements)
    for rank in range(length):
        # Early stopping: a signature whose values are all below this rank can no longer change.
        active = active[(min_values.max(axis=1) >> 32 >= rank)[set_ids[active]]]
        if not len(active):
            return
        bits = random_bits(elements[active], rank)
        swap_pos = rank + ((bits >> 32) * (length - rank) >> 31)
        flat_index = swap_pos * n_elements + active
        slot = swap_pos + displacements[flat_index]
        displacements[flat_index] = (
            rank + displacements[rank * n_elements + active] - swap_pos
        )
        candidate = (bits & 0xFFFFFFFF) + (rank << 32)
        np.minimum.at(
            min_values.reshape(-1), set_ids[active] * length + slot, candidate
        )


@dataclass(frozen=True)
class LshBanding:
    """LSH scheme of ``bands`` bands of ``rows`` values. Sets matching in a band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, false_negative_rate: float, max_length: int = 288
    ) -> LshBanding:
        """Return the most selective banding that meets the false negative rate at the threshold."""
        for rows in range(32, 0, -1):
            match_prob = threshold**rows
            bands = (
                1
                if match_prob == 1
                else ceil(log(false_negative_rate) / log1p(-match_prob))
            )
            if bands * rows <= max_length:
                return cls(bands, rows)
        raise ValueError(
            f"a threshold of {threshold} needs more than {max_length} hash values"
        )

    def keys(self, elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a row of bucket keys for each set, one key per band."""
        values = signatures(elements, sizes, self.bands * self.rows).view(np.uint64)
        keys = splitmix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.rows):
            keys = splitmix64(keys + values[:, row :: self.rows])
        return keys.view(np.int64)


def sketch(texts: pa.Array, width: int, banding: LshBanding) -> pa.StructArray:
    """Return each text's distinct shingle count, 128-bit shingle set fingerprint and band keys."""
    shingles, sizes = hash_shingles(texts, width)
    bounds = sizes_to_offsets(sizes).tolist()
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(bounds, bounds[1:])
    ]
    band_keys = banding.keys(shingles, sizes).reshape(-1)
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            pa.array(fingerprints, pa.binary()),
            to_list_array(np.arange(len(sizes) + 1) * banding.bands, band_keys),
        ],
        ["n_shingles", "fingerprint", "bands"],
    )
