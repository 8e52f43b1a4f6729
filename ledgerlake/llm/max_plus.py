"""Viterbi segmentation as a maximum-weight path search, within and across chunks.

The search state at each character is the piece that covers it. In a unigram model, a path's weight
is the sum of its piece scores. In a BPE model, a transition between pieces that cannot be adjacent
has weight negative infinity, so the best path is the byte-pair encoding.

As in SentencePiece, ties go to the path with the longer piece at the last position where the paths
differ. Transfer matrices preserve this ordering, so chunk boundaries never affect tie-breaking.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.kernels import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    chunk_by_size,
)
from ledgerlake.llm.merge_rules import MergeRules
from ledgerlake.llm.pieces import (
    BPE,
    BYTE,
    NORMAL,
    UNIGRAM,
    UNUSED,
    USER_DEFINED,
    Lattice,
    Vocabulary,
    group_indices_by_level,
)

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10
_CHARS_PER_BATCH = 1 << 16
_OCCURRENCES_PER_BATCH = 1 << 17


class ViterbiSearch:
    """Max-plus (Viterbi) search over the lattices of a vocabulary.

    Each lattice node is one occurrence of a piece in the text.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        piece_types = vocabulary.kinds
        if vocabulary.algorithm not in (UNIGRAM, BPE):
            raise ValueError("the model must be a unigram or a byte-pair model")
        if np.isin(piece_types, (USER_DEFINED, UNUSED)).any():
            raise ValueError("the model must have no user-defined or unused pieces")
        self.vocabulary = vocabulary
        self.rules = MergeRules(vocabulary) if vocabulary.algorithm == BPE else None
        if self.rules:
            self.weights = np.where(self.rules.reachable, -1.0, -np.inf)
        else:
            self.weights = vocabulary.scores.copy()
            min_score = vocabulary.scores[piece_types == NORMAL].min()
            self.weights[vocabulary.unknown] = min_score - _UNKNOWN_PENALTY
        self.byte_ids = np.flatnonzero(piece_types == BYTE)

    def _steps(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return the lattice's valid edges as arrays of source and destination nodes."""
        node_offsets = sizes_to_offsets(
            np.bincount(lattice.start, minlength=len(lattice.chars) + 1)
        )
        fan_out = np.diff(node_offsets)
        fan_out[lattice.bounds] = 0
        edges = [np.zeros((2, 0), np.int32)]
        for batch_start in range(0, len(lattice.end), _OCCURRENCES_PER_BATCH):
            ends = lattice.end[batch_start : batch_start + _OCCURRENCES_PER_BATCH]
            src = batch_start + sizes_to_segment_ids(fan_out[ends])
            dst = ranges(node_offsets[ends], fan_out[ends])
            if self.rules:
                piece_pairs = lattice.piece[src], lattice.piece[dst]
                allowed = np.flatnonzero(self.rules.may_follow(*piece_pairs))
                src, dst = src[allowed], dst[allowed]
            edges.append(np.stack([src, dst], dtype=np.int32, casting="unsafe"))
        return tuple(np.hstack(edges))

    def _forward(
        self, lattice: Lattice, best_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, updating ``best_scores`` in place, and return the edges used.

        ``best_scores`` holds the initial scores and may have one column per start state. After the
        pass it holds the maximum path weight up to, but excluding, each node.
        """
        src, dst = self._steps(lattice)
        node_weights = self.weights[lattice.piece].reshape(
            -1, *[1] * (best_scores.ndim - 1)
        )
        for edge_idx in group_indices_by_level(lattice.offset[dst]):
            level_src = src[edge_idx]
            np.maximum.at(
                best_scores,
                dst[edge_idx],
                best_scores[level_src] + node_weights[level_src],
            )
        return src, dst

    def transfer_matrix(
        self, text: str, entry_pos: int, exit_pos: int | None
    ) -> np.ndarray:
        """Compute the best paths between the pieces covering ``entry_pos`` and ``exit_pos``.

        The result stacks two matrices: the path weights, and the tie-break ranks among paths to the
        same exit (lowest wins). Weights include the entry piece but not the exit piece. If
        ``exit_pos`` is None, there is a single column for paths through the end of the text.
        """
        lattice = self.vocabulary.lattice(pa.array([text]))
        entry_nodes = lattice.covering(entry_pos)
        best_scores = np.full((len(lattice.piece), len(entry_nodes)), -np.inf)
        best_scores[entry_nodes, np.arange(len(entry_nodes))] = 0
        edges = self._forward(lattice, best_scores)
        node_weights = self.weights[lattice.piece]
        if exit_pos is None:
            final_nodes = lattice.covering(len(text) - 1)
            total_scores = best_scores[final_nodes].T + node_weights[final_nodes]
            end_nodes = final_nodes[total_scores.argmax(axis=1, keepdims=True)]
            path_weights = total_scores.max(axis=1, keepdims=True)
        else:
            exit_nodes = lattice.covering(exit_pos)
            end_nodes = np.tile(exit_nodes, (len(entry_nodes), 1))
            path_weights = best_scores[exit_nodes].T
        if self.rules:
            # The byte-pair encoding of a text is unique, so there are no ties to break.
            return np.stack([path_weights, np.zeros_like(path_weights)])
        backpointers = np.stack(
            [
                _compute_backpointers(scores, scores + node_weights, *edges)
                for scores in best_scores.T
            ]
        )
        return np.stack([path_weights, _rank_paths(backpointers, end_nodes)])

    def best_paths(
        self,
        texts: pa.Array,
        first_lengths: np.ndarray | None = None,
        last_lengths: np.ndarray | None = None,
    ) -> pa.ListArray:
        """Return the token IDs on the best path for each text.

        ``first_lengths`` and ``last_lengths`` constrain the length of each text's first and last
        piece. A value of 0 means unconstrained.
        """
        unconstrained = np.zeros(len(texts), np.int64)
        first_lengths, last_lengths = (
            unconstrained if lengths is None else lengths
            for lengths in (first_lengths, last_lengths)
        )
        return pa.concat_arrays(
            [
                self._backtrace(
                    self.vocabulary.lattice(texts[rows]),
                    first_lengths[rows],
                    last_lengths[rows],
                )
                for rows in chunk_by_size(
                    pc.utf8_length(texts).to_numpy(), _CHARS_PER_BATCH
                )
            ]
        )

    def _backtrace(
        self, lattice: Lattice, first_lengths: np.ndarray, last_lengths: np.ndarray
    ) -> pa.ListArray:
        def filter_by_length(nodes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            required = lengths[lattice.text[nodes]]
            actual = lattice.end[nodes] - lattice.start[nodes]
            return nodes[(required == 0) | (required == actual)]

        best_scores = np.full(len(lattice.piece), -np.inf)
        best_scores[
            filter_by_length(np.flatnonzero(lattice.offset == 0), first_lengths)
        ] = 0
        src, dst = self._forward(lattice, best_scores)
        total_scores = best_scores + self.weights[lattice.piece]

        sentinel = len(best_scores)
        backpointers = _compute_backpointers(best_scores, total_scores, src, dst)
        end_nodes = filter_by_length(
            np.flatnonzero(lattice.end == lattice.bounds[1:][lattice.text]),
            last_lengths,
        )
        end_nodes = end_nodes[
            np.lexsort((-total_scores[end_nodes], lattice.text[end_nodes]))
        ]
        current = end_nodes[np.diff(lattice.text[end_nodes], prepend=-1) > 0]
        on_path = np.zeros(sentinel, bool)
        while len(current):
            on_path[current] = True
            current = backpointers[current]
            current = current[current < sentinel]
        return self._ids(lattice, np.flatnonzero(on_path))

    def _ids(self, lattice: Lattice, path: np.ndarray) -> pa.ListArray:
        """Convert path nodes to token IDs, using byte fallback for unknown characters.

        If the vocabulary has no byte pieces, consecutive unknowns collapse into a single token.
        """
        token_ids = lattice.piece[path]
        text_ids = lattice.text[path]
        is_unknown = token_ids == self.vocabulary.unknown
        repeats = np.ones(len(token_ids), np.int64)
        if len(self.byte_ids):
            code_points = lattice.chars[lattice.start[path[is_unknown]]]
            repeats[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], code_points, side="right"
            )
            token_ids = np.repeat(token_ids, repeats)
            utf8_bytes = np.frombuffer(
                code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            token_ids[np.repeat(is_unknown, repeats)] = self.byte_ids[utf8_bytes]
        else:
            repeats[:-1] = ~(
                is_unknown[:-1] & is_unknown[1:] & (text_ids[:-1] == text_ids[1:])
            )
            token_ids = np.repeat(token_ids, repeats)
        text_starts = np.searchsorted(text_ids, np.arange(len(lattice.bounds)))
        return to_list_array(sizes_to_offsets(repeats)[text_starts], token_ids)


def _compute_backpointers(
    best_scores: np.ndarray, total_scores: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's best predecessor, breaking ties in favor of the longest piece.

    The extra index ``len(best_scores)`` is a sentinel for "no predecessor".
    """
    backpointers = np.full(len(best_scores) + 1, len(best_scores), np.int32)
    optimal_edges = np.flatnonzero(total_scores.take(src) == best_scores.take(dst))
    np.minimum.at(backpointers, dst[optimal_edges], src[optimal_edges])
    return backpointers


def _rank_paths(backpointers: np.ndarray, end_nodes: np.ndarray) -> np.ndarray:
    """Rank the paths traced from each row of ``end_nodes`` via the same row of ``backpointers``."""
    ranks = np.zeros_like(end_nodes)
    current = end_nodes
    sentinel = backpointers.shape[1] - 1
    while (current < sentinel).any():
        ranks = _dense_rank_pairs(ranks, current)
        current = np.take_along_axis(backpointers, current, axis=1)
    return ranks


def _dense_rank_pairs(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Return the lexicographic dense rank of each pair of non-negative integers."""
    composite_keys = primary * (secondary.max() + 1) + secondary
    return np.unique(composite_keys, return_inverse=True)[1].reshape(
        composite_keys.shape
    )


def _argmax_with_tiebreak(
    weights: np.ndarray, ranks: np.ndarray, axis: int = 0
) -> np.ndarray:
    """Return the index of the maximum weight along an axis, breaking ties by lowest rank."""
    return np.where(weights == weights.max(axis, keepdims=True), ranks, np.inf).argmin(
        axis
    )


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent chunks by the associative max-plus product."""
    mid_states = _argmax_with_tiebreak(left[0][:, :, None] + right[0], right[1], axis=1)
    entries, exits = np.indices(mid_states.shape)
    (left_weight, left_rank), (right_weight, right_rank) = (
        left[:, entries, mid_states],
        right[:, mid_states, exits],
    )
    return np.stack(
        [left_weight + right_weight, _dense_rank_pairs(right_rank, left_rank)]
    )


def find_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each chunk boundary, including both ends, on the globally best path.

    A bottom-up tree reduction multiplies adjacent matrices. A top-down pass then derives each
    product's middle state from its entry and exit states. The last matrix must have one column.
    """
    tree = [list(matrices)]
    while len(level := tree[-1]) > 1:
        products = [
            product(left, right) for left, right in zip(level[::2], level[1::2])
        ]
        tree.append(products + level[2 * len(products) :])
    (root,) = tree.pop()
    states = [int(_argmax_with_tiebreak(*root[:, :, 0])), 0]
    for level in reversed(tree):
        level_states = []
        for i, (entry_state, exit_state) in enumerate(zip(states, states[1:])):
            level_states.append(entry_state)
            if 2 * i + 1 < len(level):
                left, right = level[2 * i : 2 * i + 2]
                weights, ranks = right[:, :, exit_state]
                level_states.append(
                    int(_argmax_with_tiebreak(left[0, entry_state] + weights, ranks))
                )
        states = [*level_states, states[-1]]
    return states
