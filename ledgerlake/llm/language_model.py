"""Unigram language models over a fixed subword vocabulary, marginalised over segmentations.

A word's probability is the sum, over all of its segmentations, of the product of the piece
probabilities. The forward algorithm computes this sum for many words and languages at once. Pieces
never cross word boundaries, so a text's probability is the product of its word probabilities.
The sum is exact for words of any length: oversized words are processed in windows, with the
trailing forward sums carried over to the next window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.kernels import (
    Kernel,
    CachedWordKernel,
    sizes_to_offsets,
    sizes_to_segment_ids,
    chunk_by_size,
    split_words,
)
from ledgerlake.llm.pieces import (
    BYTE,
    SPACE,
    Lattice,
    Vocabulary,
    group_indices_by_level,
)

UNDETERMINED = "und"
PREDICTION_TYPE = "struct<lang_pred:string,score:double>"

# Memory budget per lattice, in characters times languages. Does not affect results.
_VALUES_AT_ONCE = 1 << 18
# Path probability sums above this threshold have lost no precision to underflow.
_UNDERFLOW_THRESHOLD = 1e-250


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words of all texts and the word count per text."""
    return split_words(pc.utf8_lower(texts))


def word_lengths_with_space(words: pa.Array) -> np.ndarray:
    """Return each word's length in characters, including the space that the model prepends."""
    return pc.utf8_length(words).to_numpy() + 1


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each piece (rows) in each language (columns).

    ``background`` is each language's per-character log probability under a null model. A word is
    *recognised* to the extent that some language gives it a higher likelihood than its background.
    """

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_pieces: np.ndarray
    background: np.ndarray | float = -np.inf

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log probability of each word (rows) in each language (columns)."""
        result = np.zeros((len(words), len(self.languages)))
        size = _VALUES_AT_ONCE // (len(self.languages) + 2)
        is_underflow = np.zeros(len(words), bool)
        for rows, lattice in self._lattices(words, size):
            probs = _sum_paths_linear(lattice, np.exp(self._weights(lattice)))
            is_underflow[rows] = (probs < _UNDERFLOW_THRESHOLD).any(axis=1)
            result[rows] = np.log(np.maximum(probs, _UNDERFLOW_THRESHOLD))
        underflow_rows = np.flatnonzero(is_underflow)
        for rows, lattice in self._lattices(words.take(underflow_rows), size):
            _, result[underflow_rows[rows]] = _sum_paths(
                lattice, self._weights(lattice)
            )
        for row, word in _iter_oversized_words(words, size):
            carry = np.zeros((1, len(self.languages)))
            for start in range(0, len(word), size):
                window = self._window(word, start, size)
                log_alpha = np.full(
                    (len(window.chars) + 1, len(self.languages)), -np.inf
                )
                log_alpha[: len(carry)] = carry
                _propagate_forward(
                    log_alpha,
                    window.start,
                    window.end,
                    self._weights(window),
                    window.start,
                )
                carry = log_alpha[size:]
            result[row] = log_alpha[-1]
        return result

    def expected_counts(
        self, words: pa.Array, lang_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts per language with the forward-backward algorithm.
        ``lang_ids`` holds each word's language index and ``weights`` its frequency."""
        counts = np.zeros(self.log_pieces.shape)
        for rows, lattice, posteriors in self._shares(words, lang_ids):
            pieces, lengths = self._spelling(lattice)
            word_ids = np.repeat(rows[lattice.text], lengths)
            flat_indices = pieces * len(self.languages) + lang_ids[word_ids]
            np.add.at(
                counts.reshape(-1),
                flat_indices,
                np.repeat(posteriors, lengths) * weights[word_ids],
            )
        return counts

    def predictor(self) -> Kernel:
        """Return a kernel that predicts each text's most probable language and a score.

        The score is that language's probability times the fraction of the text in recognised words.
        """
        n_langs = len(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])

        def score_words(words: pa.Array) -> pa.Array:
            log_probs = self.log_likelihoods(words)
            lengths = word_lengths_with_space(words)
            log_odds = (log_probs - lengths[:, None] * self.background).max(axis=1)
            recognised_chars = lengths * np.exp(-np.logaddexp(0, -log_odds))
            values = np.column_stack([log_probs, recognised_chars, lengths]).astype(
                np.float32
            )
            return pa.FixedSizeListArray.from_arrays(values.reshape(-1), n_langs + 2)

        cache = CachedWordKernel(score_words)

        def predict(texts: pa.Array) -> pa.StructArray:
            words, counts = split_lowercase_words(texts)
            cached_scores, cache_indices = cache.look_up(words)
            text_ids = sizes_to_segment_ids(counts)
            word_scores = cached_scores.flatten().to_numpy().reshape(-1, n_langs + 2).T
            sums = np.stack(
                [
                    np.bincount(text_ids, row[cache_indices], len(texts))
                    for row in word_scores
                ]
            )
            log_probs = sums[:n_langs]
            recognised_fraction = sums[n_langs] / np.maximum(sums[n_langs + 1], 1)
            score = recognised_fraction / np.exp(log_probs - log_probs.max(axis=0)).sum(
                axis=0
            )
            has_letter = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            label_ids = np.where(has_letter, log_probs.argmax(axis=0), n_langs)
            return pa.StructArray.from_arrays(
                [labels.take(label_ids), pa.array(score * has_letter)],
                ["lang_pred", "score"],
            )

        return predict

    def _lattices(
        self, words: pa.Array, size: int
    ) -> Iterator[tuple[np.ndarray, Lattice]]:
        """Yield (row indices, lattice) for chunks of space-prefixed words that fit in ``size``."""
        lengths = word_lengths_with_space(words)
        rows = np.flatnonzero(lengths <= size)
        prefixed = pc.binary_join_element_wise(
            SPACE, words.cast(pa.string()).take(rows), ""
        )
        for chunk in chunk_by_size(lengths[rows], size):
            yield rows[chunk], self.vocabulary.lattice(prefixed[chunk])

    def _window(self, word: str, start: int, size: int) -> Lattice:
        """Build the lattice of edges starting in a window of a word, even if they end past it."""
        text = word[start : start + size + self.vocabulary.longest - 1]
        lattice = self.vocabulary.lattice(pa.array([text]))
        fields = (lattice.text, lattice.start, lattice.end, lattice.piece)
        return Lattice(
            lattice.chars,
            lattice.bounds,
            *(field[lattice.start < size] for field in fields),
        )

    def _spelling(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return all edges' piece ids and the count per edge, with byte fallback for unknowns."""
        byte_pieces = np.flatnonzero(self.vocabulary.kinds == BYTE)
        is_unknown = (lattice.piece == self.vocabulary.unknown) & (len(byte_pieces) > 0)
        chars = lattice.chars[lattice.start[is_unknown]]
        lengths = np.ones(len(is_unknown), np.int64)
        lengths[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], chars, side="right"
        )
        pieces = np.repeat(lattice.piece, lengths)
        utf8_bytes = np.frombuffer(
            chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        pieces[np.repeat(is_unknown, lengths)] = byte_pieces[utf8_bytes]
        return pieces, lengths

    def _weights(
        self, lattice: Lattice, lang_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each edge's log probability in all languages, or in its text's if given."""
        pieces, lengths = self._spelling(lattice)
        if lang_ids is None:
            weights = self.log_pieces.take(pieces, axis=0)
        else:
            weights = self.log_pieces[
                pieces, np.repeat(lang_ids[lattice.text], lengths)
            ]
        if len(pieces) == len(lengths):
            return weights
        starts = sizes_to_offsets(lengths)[:-1]
        edge_weights = weights.take(starts, axis=0)
        for byte_index in range(1, lengths.max()):
            longer_edges = np.flatnonzero(lengths > byte_index)
            edge_weights[longer_edges] += weights[starts[longer_edges] + byte_index]
        return edge_weights

    def _shares(self, words: pa.Array, lang_ids: np.ndarray) -> Iterator[tuple]:
        """Yield the row indices, lattice and edge posteriors of each chunk or window."""
        size = _VALUES_AT_ONCE // 3
        for rows, lattice in self._lattices(words, size):
            log_weights = self._weights(lattice, lang_ids[rows])
            log_alpha, log_total = _sum_paths(lattice, log_weights)
            log_beta, _ = _sum_paths(lattice, log_weights, backward=True)
            yield rows, lattice, np.exp(
                log_alpha + log_weights + log_beta - log_total[lattice.text]
            )
        for row, word in _iter_oversized_words(words, size):
            rows = np.array([row])
            starts = range(0, len(word), size)
            log_alpha, log_beta = np.full((2, len(word) + 1), -np.inf)
            log_alpha[0] = log_beta[-1] = 0
            for start in starts:
                window = self._window(word, start, size)
                log_weights = self._weights(window, lang_ids[rows])
                _propagate_forward(
                    log_alpha[start:],
                    window.start,
                    window.end,
                    log_weights,
                    window.start,
                )
            for start in reversed(starts):
                window = self._window(word, start, size)
                log_weights = self._weights(window, lang_ids[rows])
                reverse_order = window.end.max() - window.end
                _propagate_forward(
                    log_beta[start:],
                    window.end,
                    window.start,
                    log_weights,
                    reverse_order,
                )
                log_joint = (
                    log_alpha[start + window.start]
                    + log_weights
                    + log_beta[start + window.end]
                )
                yield rows, window, np.exp(log_joint - log_alpha[-1])


def _iter_oversized_words(words: pa.Array, size: int) -> Iterator[tuple[int, str]]:
    for row in np.flatnonzero(word_lengths_with_space(words) > size):
        yield row, SPACE + words[row].as_py()


def _sum_paths_linear(lattice: Lattice, edge_probs: np.ndarray) -> np.ndarray:
    """Return the total probability of all paths through each text.

    This works in linear space, so it is much cheaper than :func:`_sum_paths` but may underflow.
    """
    text_ids = np.arange(len(lattice.bounds) - 1)
    source = lattice.start + lattice.text
    target = lattice.end + lattice.text
    alpha = np.zeros((edge_probs.shape[1], len(lattice.chars) + len(text_ids)))
    alpha[:, lattice.bounds[:-1] + text_ids] = 1
    for edges in group_indices_by_level(lattice.offset):
        updates = alpha.take(source[edges], axis=1) * edge_probs.take(edges, axis=0).T
        target_nodes = target[edges]
        for lang_alpha, lang_updates in zip(alpha, updates):
            np.add.at(lang_alpha, target_nodes, lang_updates)
    return alpha[:, lattice.bounds[1:] + text_ids].T


def _sum_paths(
    lattice: Lattice, log_weights: np.ndarray, backward: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log of the total weight of all paths up to each edge and through each text.

    Text i has one more node than characters, so its nodes are numbered from ``bounds[i] + i``.
    """
    text_ids = np.arange(len(lattice.bounds) - 1)
    source = lattice.start + lattice.text
    target = lattice.end + lattice.text
    first = lattice.bounds[:-1] + text_ids
    last = lattice.bounds[1:] + text_ids
    if backward:
        source, target, first, last = target, source, last, first
    log_sums = np.full(
        (len(lattice.chars) + len(text_ids), *log_weights.shape[1:]), -np.inf
    )
    log_sums[first] = 0
    _propagate_forward(
        log_sums, source, target, log_weights, np.abs(source - first[lattice.text])
    )
    return log_sums[source], log_sums[last]


def _propagate_forward(
    log_sums: np.ndarray,
    source: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
    order: np.ndarray,
) -> None:
    """Accumulate incoming path weights into ``log_sums`` in place, visiting edges by ``order``."""
    # Edges from the same node have distinct targets, so no node is updated twice in one step.
    for edges in group_indices_by_level(order):
        target_nodes = target[edges]
        log_sums[target_nodes] = np.logaddexp(
            log_sums[target_nodes], log_sums[source[edges]] + weights[edges]
        )
