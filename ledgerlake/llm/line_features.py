"""Vectorized extraction of numeric line-level features from a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.kernels import (
    CachedWordKernel,
    sizes_to_offsets,
    sizes_to_segment_ids,
    split_words,
)

# Each pattern defines one feature: the fraction of a line's words that match it.
_WORD_SHAPE_PATTERNS = {
    "letterless": r"^\PL+$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}{2}",
    "numeric": r"\pN",
    "with_symbol": r"[\pS#*%&@_\\{}\[\]]",
    "with_mark_run": r"[\pP\pS]{2}",
    "ends_sentence": r"[.!?。]\pP?$",
    "ends_clause": r"[,;:]$",
    "short": r"^\pL{1,3}$",
    "overlong": r".{20}",
}
FEATURES = (
    *_WORD_SHAPE_PATTERNS,
    "echoed_words",
    "repeated_words",
    "repeated_phrases",
    "starts_sentence",
    "closes_sentence",
    "word_length",
    "line_length",
    "brevity",
    "text_brevity",
)
_NGRAM_SIZE = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LineBatch:
    """The non-blank lines of a batch of texts, flattened in text order."""

    # One row per line, one column per name in FEATURES.
    features: np.ndarray
    # Total number of characters in each line's words.
    lengths: np.ndarray
    # Number of lines in each text.
    counts: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of the text that each line belongs to."""
        return sizes_to_segment_ids(self.counts)

    @property
    def shares(self) -> np.ndarray:
        """Each line's length as a fraction of its text's length."""
        return self.lengths / self.per_text(self.lengths)[self.text]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values, grouped by text."""
        return np.bincount(self.text, values, len(self.counts))


class LineFeatureExtractor:
    """Computes line features, caching the shape of each distinct word."""

    def __init__(self) -> None:
        self.memo = CachedWordKernel(_encode_word_features)

    def read(self, texts: pa.Array) -> tuple[LineBatch, np.ndarray]:
        """Return the non-blank lines and their zero-based line numbers in the original texts."""
        raw_lines = pc.split_pattern(texts.fill_null(""), "\n")
        words, word_counts = split_words(raw_lines.flatten())
        non_blank_idx = np.flatnonzero(word_counts)
        line_offsets = raw_lines.offsets.to_numpy()
        text_ids = np.searchsorted(line_offsets, non_blank_idx, side="right") - 1
        word_counts = word_counts[non_blank_idx]
        word_offsets = sizes_to_offsets(word_counts)
        line_ids = sizes_to_segment_ids(word_counts)

        def mean_per_line(values: np.ndarray) -> np.ndarray:
            return (
                np.add.reduceat(values, word_offsets[:-1], dtype=np.int64) / word_counts
            )

        cached_features, codes = self.memo.look_up(words)
        packed_features = cached_features.to_numpy()[codes]
        shape_masks = {
            name: packed_features & (1 << bit) > 0
            for bit, name in enumerate(_WORD_SHAPE_PATTERNS)
        }
        avg_word_length = mean_per_line(packed_features >> len(_WORD_SHAPE_PATTERNS))
        features = [
            *map(mean_per_line, shape_masks.values()),
            mean_per_line(
                (np.diff(codes, prepend=-1) == 0) & (np.diff(line_ids, prepend=-1) == 0)
            ),
            mean_per_line(_is_repeated_ngram(codes, line_ids, 1)),
            mean_per_line(_is_repeated_ngram(codes, text_ids[line_ids], _NGRAM_SIZE)),
            shape_masks["capitalised"][word_offsets[:-1]],
            shape_masks["ends_sentence"][word_offsets[1:] - 1],
            avg_word_length / (avg_word_length + 5),
            word_counts / (word_counts + 50),
            1 / word_counts,
            20 / (np.bincount(text_ids, word_counts)[text_ids] + 20),
        ]
        line_counts = np.bincount(text_ids, minlength=len(texts))
        batch = LineBatch(
            np.stack(features, axis=1, dtype=np.float32),
            avg_word_length * word_counts,
            line_counts,
        )
        return batch, non_blank_idx - line_offsets[text_ids]


def _encode_word_features(words: pa.Array) -> pa.Array:
    """Pack each word into an integer: shape flags in the low bits, word length in the high bits."""
    packed_features = pc.utf8_length(words).to_numpy().astype(np.int64) << len(
        _WORD_SHAPE_PATTERNS
    )
    for bit, pattern in enumerate(_WORD_SHAPE_PATTERNS.values()):
        packed_features |= (
            np.asarray(pc.match_substring_regex(words, pattern)).astype(np.int64) << bit
        )
    return pa.array(packed_features)


def _is_repeated_ngram(
    codes: np.ndarray, group_ids: np.ndarray, width: int
) -> np.ndarray:
    """Flag each word that ends an n-gram of ``width`` words seen earlier in the same group."""
    num_ngrams = max(len(codes) - width + 1, 0)
    hashes = group_ids[:num_ngrams].astype(np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_MULTIPLIER + codes[offset : offset + num_ngrams].astype(
            np.uint64
        )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[width - 1 :] = pd.Index(hashes).duplicated() & (
        group_ids[:num_ngrams] == group_ids[width - 1 :]
    )
    return is_repeated
