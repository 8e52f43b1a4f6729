"""Executor-side SentencePiece encoding of texts and chunks, and decoding of token ids."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from ledgerlake.llm.kernels import CachedWordKernel, to_list_array, sizes_to_offsets
from ledgerlake.llm.max_plus import ViterbiSearch
from ledgerlake.llm.pieces import BYTE, CONTROL, SPACE, UNKNOWN, Vocabulary

_WORD_START = re.compile(f"[^{SPACE}]{SPACE}")
# The text that SentencePiece emits when decoding the unknown piece.
_UNKNOWN_TEXT = " ⁇ "


class Encoder:
    """Encodes text, using SentencePiece to normalize it and :class:`ViterbiSearch` to segment it.

    In most models no piece spans a word boundary, so every path passes through each boundary. In
    that case words are segmented independently, and the result is cached per distinct word.
    """

    def __init__(self, search: ViterbiSearch) -> None:
        self.search = search
        self.vocabulary = search.vocabulary
        self.normalize = sentencepiece.SentencePieceProcessor(
            model_proto=self.vocabulary.model
        ).normalize
        self.has_words = not any(map(_WORD_START.search, self.vocabulary.pieces))
        self.memo = CachedWordKernel(search.best_paths)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each whole text, or an empty list for a null text."""
        return self._segment([self.normalize(text or "") for text in texts.to_pylist()])

    def _segment(self, normalized_texts: list[str]) -> pa.ListArray:
        utf8_texts = [text.encode() for text in normalized_texts]
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in utf8_texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.has_words:
            first_byte, second_byte, third_byte = SPACE.encode()
            space_offsets = np.flatnonzero(data == first_byte)
            space_offsets = space_offsets[
                (data[space_offsets + 1] == second_byte)
                & (data[space_offsets + 2] == third_byte)
            ]
            is_boundary[space_offsets[np.diff(space_offsets, prepend=-4) > 3]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        cached_ids, cache_indices = self.memo.look_up(words)
        ids = cached_ids.take(cache_indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            ids.values,
        )

    def cut(self, text: str, chunk_chars: int) -> list[dict]:
        """Normalize a text and split it into windows, each with a chunk from ``entry`` to ``exit``.

        A window extends beyond its chunk by the maximum piece length, so adjacent windows both
        contain every piece that spans their boundary. The last chunk's ``exit`` is None.
        """
        text = self.normalize(text)
        overlap = self.vocabulary.longest
        chunks = []
        for start in range(0, len(text), chunk_chars):
            window_start = max(start - overlap, 0)
            end = start + chunk_chars
            exit_ = end - window_start if end < len(text) else None
            chunks.append(
                {
                    "window": text[window_start : end + overlap],
                    "entry": start - window_start,
                    "exit": exit_,
                }
            )
        return chunks

    def _inner_words(
        self, window: str, entry: int, exit_: int | None
    ) -> tuple[int, int] | None:
        """Return the span between a chunk's first and last word boundaries, or None if it has none."""
        stop = len(window) if exit_ is None else exit_ + 1
        first_match = (
            _WORD_START.search(window, entry, stop) if self.has_words else None
        )
        if not first_match:
            return None
        return first_match.start() + 1, len(
            window[: window.rindex(SPACE, entry, stop)].rstrip(SPACE)
        )

    def transfer_matrix(self, window: str, entry: int, exit_: int | None) -> np.ndarray:
        """Compute a chunk's transfer matrix, up to an additive constant.

        Inner words add the same weight to every path, so only the two ends need to be searched.
        """
        if inner_span := self._inner_words(window, entry, exit_):
            window = window[: inner_span[0]] + window[inner_span[1] :]
            exit_ = None if exit_ is None else exit_ - (inner_span[1] - inner_span[0])
        return self.search.transfer_matrix(window, entry, exit_)

    def _piece_over(self, window: str, position: int, state: int) -> tuple[int, int]:
        """Return the start and end offsets of the piece that ``state`` represents at ``position``."""
        context_start = max(position - self.vocabulary.longest, 0)
        context = window[context_start : position + self.vocabulary.longest]
        lattice = self.vocabulary.lattice(pa.array([context]))
        occurrence = lattice.covering(position - context_start)[state]
        return context_start + int(lattice.start[occurrence]), context_start + int(
            lattice.end[occurrence]
        )

    def backtrace(
        self,
        window: str,
        entry: int,
        exit_: int | None,
        entry_state: int,
        exit_state: int,
    ) -> np.ndarray:
        """Return a chunk's token ids, from its entry piece up to but excluding its exit piece.

        The exit piece is the first piece of the next chunk.
        """
        return self.backtraces([(window, entry, exit_, entry_state, exit_state)])[0]

    def backtraces(self, chunks: Sequence[tuple]) -> list[np.ndarray]:
        """Run :meth:`backtrace` on a batch of chunks in a single search.

        A lookup scans the whole cache however few words it requests, so the chunks share one lookup.
        """
        if not chunks:
            return []
        inner_texts, boundary_segments = [], []
        for window, entry, exit_, entry_state, exit_state in chunks:
            start, first_end = self._piece_over(window, entry, entry_state)
            last_start = end = len(window)
            if exit_ is not None:
                last_start, end = self._piece_over(window, exit_, exit_state)
            inner_start, inner_end = self._inner_words(window, entry, exit_) or (
                end,
                end,
            )
            first_length = first_end - start
            last_length = end - last_start
            inner_texts.append(window[inner_start:inner_end])
            boundary_segments += [
                (
                    window[start:inner_start],
                    first_length,
                    last_length if inner_start == end else 0,
                ),
                (window[inner_end:end], 0, last_length),
                (window[last_start:end], last_length, 0),
            ]
        texts, first_lengths, last_lengths = zip(*boundary_segments)
        boundary_paths = self.search.best_paths(
            pa.array(texts), np.array(first_lengths), np.array(last_lengths)
        )
        paths = []
        for index, inner_ids in enumerate(self._segment(inner_texts)):
            head, tail, exit_piece = boundary_paths[3 * index : 3 * index + 3]
            ids = np.concatenate([head.values, inner_ids.values, tail.values])
            paths.append(ids[: len(ids) - len(exit_piece)])
        return paths


class Decoder:
    """Decodes token ids into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        def piece_to_bytes(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes([int(piece[1:-1], 16)])
            special_texts = {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}
            return special_texts.get(piece_type, piece.replace(SPACE, " ")).encode()

        pieces = vocabulary.pieces
        piece_types = vocabulary.kinds.tolist()
        leading_pieces = [
            piece.removeprefix(SPACE if vocabulary.adds_space else "")
            for piece in pieces
        ]
        # The second half decodes a text's first piece, omitting the space prefix added by encoding.
        self.spellings = pa.array(
            map(piece_to_bytes, pieces + leading_pieces, piece_types + piece_types),
            pa.binary(),
        )
        self.is_silent = vocabulary.kinds == CONTROL
        self.unknown = vocabulary.unknown

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text, preserving nulls."""
        vocab_size = len(self.is_silent)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((0 <= ids) & (ids < vocab_size), ids, self.unknown)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if (is_control := self.is_silent[ids]).any():
            ids = ids[~is_control]
            offsets = sizes_to_offsets(~is_control)[offsets]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        joined = pc.binary_join(to_list_array(offsets, self.spellings.take(ids)), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )
        return pc.if_else(id_lists.is_valid(), texts, None)
