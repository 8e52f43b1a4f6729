"""Byte-pair encoding (BPE) expressed as a constraint on adjacent pieces, for use in a path search.

A sequence of pieces is the byte-pair encoding of its text if and only if every adjacent pair,
encoded in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Exactly one path through a text's lattice therefore satisfies the constraint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from ledgerlake.llm.pieces import Vocabulary

_SLOT_BITS = 20
# Fibonacci hashing: multiplying by 2^64 / golden ratio spreads nearby keys across the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeRules:
    """The sequence of BPE merges that builds each piece from its characters."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        piece_to_id = vocabulary.ids()
        self.size = len(vocabulary)
        if not set("".join(piece_to_id)) <= piece_to_id.keys():
            raise ValueError("every character of a piece must be a piece itself")
        scores = dict(
            zip(piece_to_id, vocabulary.scores[list(piece_to_id.values())].tolist())
        )
        shape = (self.size, vocabulary.longest)
        # Indexed by (piece, merge step): the first and last symbols, and the next merge's score.
        self.leftmost = np.full(shape, vocabulary.unknown, np.int32)
        self.rightmost = np.full(shape, vocabulary.unknown, np.int32)
        self.next_score = np.full(shape, -np.inf, np.float32)
        self.reachable = np.ones(self.size, bool)
        merge_scores = {}
        for piece, piece_id in piece_to_id.items():
            self._replay(piece, piece_id, piece_to_id, scores)
            for split in range(1, len(piece)):
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    merge_scores[
                        piece_to_id[piece[:split]] * self.size
                        + piece_to_id[piece[split:]]
                    ] = scores[piece]
        self.joins = pd.Index(list(merge_scores), dtype=np.int64)
        # Looking up a missing pair returns index -1, which selects the trailing -inf sentinel.
        self.join_scores = np.array([*merge_scores.values(), -np.inf], np.float32)
        # Allocate the cache lazily so that it is not serialized and sent to executors.
        self._verdicts: np.ndarray | None = None

    def _replay(
        self,
        piece: str,
        piece_id: int,
        piece_to_id: dict[str, int],
        scores: dict[str, float],
    ) -> None:
        symbols = list(piece)
        for step in range(len(piece)):
            self.leftmost[piece_id, step], self.rightmost[piece_id, step] = (
                piece_to_id[symbols[0]],
                piece_to_id[symbols[-1]],
            )
            pair_scores = [
                scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores, default=-np.inf)
            if best_score == -np.inf:
                break
            self.next_score[piece_id, step] = best_score
            merge_idx = pair_scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        self.reachable[piece_id] = len(symbols) == 1

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check if both pieces of each pair are fully built before a merge crosses their boundary.

        Merges apply in descending score order, with ties going to the leftmost. A few pairs account
        for most of a text, so results are stored in a fixed-size, direct-mapped cache. Each slot
        holds a pair key, with the result in the lowest bit.
        """
        if self._verdicts is None:
            self._verdicts = np.full(1 << _SLOT_BITS, -1, np.int64)
        pair_keys = left_ids.astype(np.int64) * self.size + right_ids
        slots = (
            pair_keys.view(np.uint64) * _HASH_MULTIPLIER >> (64 - _SLOT_BITS)
        ).view(np.int64)
        cache_entries = self._verdicts.take(slots)
        misses = np.flatnonzero(cache_entries >> 1 != pair_keys)
        codes, new_keys = pd.factorize(pair_keys[misses])
        cache_entries[misses] = self._verdicts[slots[misses]] = (
            2 * new_keys + self._judge(new_keys)
        )[codes]
        return (cache_entries & 1).astype(bool)

    def _judge(self, pair_keys: np.ndarray) -> np.ndarray:
        allowed = np.ones(len(pair_keys), bool)
        pending = np.arange(len(pair_keys))
        left_idx, right_idx = (
            piece_ids * self.next_score.shape[1]
            for piece_ids in np.divmod(pair_keys, self.size)
        )
        while len(pending):
            left_score = self.next_score.take(left_idx)
            right_score = self.next_score.take(right_idx)
            key_prefix = self.rightmost.take(left_idx).astype(np.int64) * self.size
            boundary_score = self.join_scores[
                self.joins.get_indexer(key_prefix + self.leftmost.take(right_idx))
            ]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            advance_left = (left_score >= right_score)[is_active]
            left_idx = left_idx[is_active] + advance_left
            right_idx = right_idx[is_active] + ~advance_left
            pending = pending[is_active]
        return allowed
