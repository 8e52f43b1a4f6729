"""Pivotal prefix filter for word pairs at edit distance 1 (Deng, Li and Feng, SIGMOD 2014).

Bigrams are ranked by ascending frequency. A word's *prefix* is its three rarest bigram occurrences,
and its *pivots* are two of those that do not overlap. A single edit changes at most one pivot. So
for any matching pair, the word whose last prefix bigram is rarer has a pivot that appears in the
other word's prefix, at the same offset from either the start or the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.kernels import (
    to_list_array,
    sizes_to_offsets,
    ranges,
    chunk_by_size,
)
from ledgerlake.llm.pieces import group_indices_by_level

# Latin-1 bigrams have unique codes. Others may collide, which only merges two posting lists.
NUM_GRAM_CODES = 1 << 16
PREFIX_GRAMS = 3
SIGNATURE_TYPE = "struct<prefix:array<int>,first_pivot:int,second_pivot:int>"

# Groups of words that are identical outside a span are split before pairing if larger than this.
_SMALL_GROUP_SIZE = 12
_CHARS_PER_BATCH = 1 << 21


def count_grams(words: pa.Array) -> np.ndarray:
    """Count the occurrences of each bigram code in the words."""
    counts = np.zeros(NUM_GRAM_CODES, np.int64)
    for _, chars in _group_by_length(words):
        counts += np.bincount(_gram_codes(chars).ravel(), minlength=NUM_GRAM_CODES)
    return counts


class GramOrder:
    """Ranks bigram codes by ascending frequency, breaking ties by code."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        self.ranks = np.argsort(np.argsort(counts, kind="stable")).astype(np.int32)

    def signatures(self, words: pa.Array) -> pa.StructArray:
        """Return each word's prefix ranks and pivot offsets. Words must have at least 4 characters."""
        prefixes = np.zeros((len(words), PREFIX_GRAMS), np.int32)
        pivots = np.zeros((2, len(words)), np.int32)
        for rows, chars in _group_by_length(words):
            codes = _gram_codes(chars)
            prefixes[rows] = np.sort(self.ranks[codes])[:, :PREFIX_GRAMS]
            in_prefix = self.ranks[codes] <= prefixes[rows, -1:]
            pivots[:, rows] = select_min_cost_disjoint_grams(
                np.where(in_prefix, self.counts[codes], np.inf), 2
            )
        prefix_array = to_list_array(
            np.arange(len(words) + 1) * PREFIX_GRAMS, prefixes.ravel()
        )
        return pa.StructArray.from_arrays(
            [prefix_array, *pivots], ["prefix", "first_pivot", "second_pivot"]
        )


def select_min_cost_disjoint_grams(costs: np.ndarray, num_grams: int) -> np.ndarray:
    """Return, for each row, the positions of ``num_grams`` disjoint bigrams of minimum total cost.

    Uses dynamic programming: ``dp_tables[k][:, i]`` is the minimum cost of k + 1 disjoint bigrams
    where the last one starts at i.
    """
    dp_tables = [costs]
    for _ in range(num_grams - 1):
        running_min = np.minimum.accumulate(dp_tables[-1], axis=1)[:, :-2]
        dp_tables.append(
            costs + np.pad(running_min, ((0, 0), (2, 0)), constant_values=np.inf)
        )
    positions = []
    max_start = np.full(len(costs), costs.shape[1])
    for table in reversed(dp_tables):
        is_allowed = np.arange(costs.shape[1]) <= max_start[:, None]
        positions.insert(0, np.where(is_allowed, table, np.inf).argmin(axis=1))
        max_start = positions[0] - 2
    return np.array(positions)


def tally_near_words(cell: pa.Table, order: GramOrder) -> pa.Table:
    """Return each word's match count and most frequent match within one cell of the index.

    Every pair at edit distance 1 is counted in exactly one cell, so counts can be summed across
    cells.
    """
    cell = cell.sort_by([("n", "descending"), ("word", "ascending")])
    postings = _Postings(cell, order)
    match_counts = np.zeros(len(cell), np.int64)
    best_match = np.full(len(cell), len(cell))
    span = cell["low"][0].as_py(), cell["high"][0].as_py()
    for pairs in postings.near_pairs(np.arange(len(cell)), *span):
        for word_rows, match_rows in (pairs, pairs[::-1]):
            np.add.at(match_counts, word_rows, 1)
            np.minimum.at(best_match, word_rows, match_rows)
    matched_rows = np.flatnonzero(match_counts)
    nearest = cell.select(["word", "n"]).take(best_match[matched_rows])
    return pa.table(
        [cell["word"].take(matched_rows), match_counts[matched_rows], *nearest.columns],
        ["word", "n_near", "nearest", "nearest_n"],
    )


class _Postings:
    """Posting list of the words of length ``width`` or ``width - 1`` that share a prefix bigram."""

    def __init__(self, cell: pa.Table, order: GramOrder) -> None:
        self.width = cell["width"][0].as_py()
        # Left-aligned and right-aligned copies of each word's code points.
        self.heads, self.tails = np.full((2, len(cell), self.width), -1, np.int32)
        self.shortfall = np.zeros(len(cell), np.int32)
        for rows, chars in _group_by_length(cell["word"].combine_chunks()):
            self.shortfall[rows] = self.width - chars.shape[1]
            self.heads[rows, : chars.shape[1]] = self.tails[rows, -chars.shape[1] :] = (
                chars
            )
        self.pivots = [
            cell[name].to_numpy() for name in ("first_pivot", "second_pivot")
        ]
        ranks, rows = order.ranks[_gram_codes(self.heads)], np.arange(len(cell))
        self.is_indexed = [
            ranks[rows, pivot] == cell["gram"][0].as_py() for pivot in self.pivots
        ]
        # Sort key: in each pair, the word with the smaller key supplies the pivot.
        self.turn = cell["last_rank"].to_numpy().astype(np.int64) * len(cell) + rows

    def near_pairs(self, rows: np.ndarray, low: int, high: int) -> Iterator[tuple]:
        """Yield the row pairs at edit distance 1 whose first mismatch is in ``[low, high)``.

        Such words are identical outside that span. For oversized groups, each half of the span is
        searched recursively, which groups the words by more characters without missing any pair.
        """
        rows, sizes = self._alike_outside(rows, low, high)
        is_small = (sizes <= _SMALL_GROUP_SIZE) | (high - low == 1)
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        has_pivot = self.is_indexed[0][rows] | self.is_indexed[1][rows]
        probes = np.flatnonzero(has_pivot & (is_small & (sizes > 1))[group_ids])
        group_starts = sizes_to_offsets(sizes)[group_ids[probes]]
        group_sizes = sizes[group_ids[probes]]
        for batch in (
            chunk_by_size(group_sizes * self.width, _CHARS_PER_BATCH)
            if len(probes)
            else ()
        ):
            left = rows[np.repeat(probes[batch], group_sizes[batch])]
            right = rows[ranges(group_starts[batch], group_sizes[batch])]
            yield self._verified(*self._candidates(left, right), low, high)
        if not is_small.all():
            large_group_rows = rows[~is_small[group_ids]]
            middle = (low + high) // 2
            yield from self.near_pairs(large_group_rows, low, middle)
            yield from self.near_pairs(large_group_rows, middle, high)

    def _alike_outside(self, rows: np.ndarray, low: int, high: int) -> tuple:
        """Group rows by their characters outside a span; return the sorted rows and group sizes."""
        if high - low == self.width:
            return rows, np.array([len(rows)])
        outside_chars = np.hstack([self.heads[rows, :low], self.tails[rows, high:]])
        key_type = pa.binary(outside_chars.itemsize * outside_chars.shape[1])
        keys = pa.Array.from_buffers(
            key_type, len(rows), [None, pa.py_buffer(outside_chars.tobytes())]
        )
        group_ids = keys.dictionary_encode().indices.to_numpy()
        return rows[np.argsort(group_ids)], np.bincount(group_ids)

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> tuple:
        """Keep the pairs where the first aligned pivot of ``left`` is this posting list's bigram."""
        is_eligible = (self.turn[left] < self.turn[right]) & (
            self.shortfall[left] + self.shortfall[right] < 2
        )
        left, right = left[is_eligible], right[is_eligible]
        first_aligned, second_aligned = (
            self._in_place(left, right, pivot[left]) for pivot in self.pivots
        )
        is_candidate = np.where(
            first_aligned,
            self.is_indexed[0][left],
            second_aligned & self.is_indexed[1][left],
        )
        return left[is_candidate], right[is_candidate]

    def _in_place(
        self, left: np.ndarray, right: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Check whether ``right`` has a bigram of ``left`` at the same offset from the start or end."""

        def bigrams_match(chars: np.ndarray, offset: np.ndarray) -> np.ndarray:
            first_char_matches = chars[left, offset] == chars[right, offset]
            return first_char_matches & (
                chars[left, offset + 1] == chars[right, offset + 1]
            )

        return bigrams_match(self.heads, start) | bigrams_match(
            self.tails, start + self.shortfall[left]
        )

    def _verified(
        self, left: np.ndarray, right: np.ndarray, low: int, high: int
    ) -> tuple:
        """Keep the pairs at edit distance 1 whose first mismatch is in ``[low, high)``."""
        common_prefix_len = (self.heads[left] != self.heads[right]).argmax(axis=1)
        common_suffix_len = (self.tails[left] != self.tails[right])[:, ::-1].argmax(
            axis=1
        )
        is_match = (
            (common_prefix_len + common_suffix_len >= self.width - 1)
            & (low <= common_prefix_len)
            & (common_prefix_len < high)
        )
        return left[is_match], right[is_match]


def _group_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and code point matrix for the words of each length."""
    for rows in group_indices_by_level(pc.utf8_length(words).to_numpy()):
        joined = pc.binary_join(to_list_array([0, len(rows)], words.take(rows)), "")[
            0
        ].as_py()
        yield rows, np.frombuffer(joined.encode("utf-32-le"), np.int32).reshape(
            len(rows), -1
        )


def _gram_codes(chars: np.ndarray) -> np.ndarray:
    return (chars[:, :-1] * 256 + chars[:, 1:]) % NUM_GRAM_CODES
