"""SentencePiece vocabulary loading and lattice construction for batches of texts."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.kernels import to_list_array, sizes_to_offsets, sizes_to_segment_ids

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece represents a space with this character.
SPACE = "▁"

# Enum values for piece types and model types in the SentencePiece model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

_CODE_POINT_LIMIT = 1 << 21


@dataclass(frozen=True)
class Lattice:
    """All piece occurrences in a batch of concatenated texts, sorted by start and then end offset.

    Out-of-vocabulary characters map to the unknown piece, so every text has a segmentation.
    """

    chars: np.ndarray
    # Text i is chars[bounds[i]:bounds[i + 1]].
    bounds: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    @property
    def offset(self) -> np.ndarray:
        """The start offset of each occurrence, relative to its own text."""
        return self.start - self.bounds[self.text]

    def covering(self, position: int) -> np.ndarray:
        """Return the indices of the occurrences that contain the character at ``position``."""
        return np.flatnonzero((self.start <= position) & (position < self.end))


def group_indices_by_level(levels: np.ndarray) -> list[np.ndarray]:
    """Group item indices by ascending level, so each level can be vectorized across all texts."""
    order = np.argsort(
        levels.astype(np.min_scalar_type(levels.max(initial=0))), kind="stable"
    )
    offsets = np.unique(sizes_to_offsets(np.bincount(levels))).tolist()
    return [order[start:end] for start, end in zip(offsets, offsets[1:])]


class Vocabulary:
    """A SentencePiece model's vocabulary, loaded on the driver and serialized to the executors.

    ``path`` defaults to ``DEFAULT_MODEL`` in the directory given by the ``TOKENIZER_DIR``
    environment variable.
    """

    def __init__(self, path: str | os.PathLike | None = None) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        self.model = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in _iter_protobuf_fields(self.model)
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    dict(_iter_protobuf_fields(self.model)).get(n, b"")
                )
            )
            for n in (2, 3)
        )
        self.algorithm = trainer_spec.get(3, UNIGRAM)
        self.adds_space = bool(normalizer_spec.get(3, True))
        self.pieces = [entry[1].decode() for entry in entries]
        self.scores = np.array(
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        )
        self.kinds = np.array([entry.get(3, NORMAL) for entry in entries])
        self.unknown = int(np.flatnonzero(self.kinds == UNKNOWN)[0])
        self.longest = max(map(len, self.ids()), default=1)
        self._build_trie()

    def __len__(self) -> int:
        return len(self.pieces)

    def ids(self) -> dict[str, int]:
        """Return the piece-to-id mapping for pieces of type ``NORMAL``."""
        return {
            self.pieces[id_]: id_
            for id_ in np.flatnonzero(self.kinds == NORMAL).tolist()
        }

    def _build_trie(self) -> None:
        """Build the trie as an index of edges, where edge i leads to node i + 1 and the root is 0."""
        edges, terminal_nodes = {}, {}
        for piece, id_ in self.ids().items():
            node = 0
            for char in piece:
                node = edges.setdefault(
                    node * _CODE_POINT_LIMIT + ord(char), len(edges) + 1
                )
            terminal_nodes[node] = id_
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._piece_at = np.full(len(edges) + 1, -1, np.int32)
        self._piece_at[list(terminal_nodes)] = list(terminal_nodes.values())

    def lattice(self, texts: pa.Array) -> Lattice:
        """Build the lattice with a vectorized trie traversal from every position of every text."""
        lengths = pc.utf8_length(texts).to_numpy()
        joined = pc.binary_join(to_list_array([0, len(texts)], texts), "")[0].as_py()
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_offsets = sizes_to_offsets(lengths)
        text_indices = sizes_to_segment_ids(lengths)
        text_ends = text_offsets[1:][text_indices]

        matches = []
        match_counts = np.zeros(len(chars), np.int64)
        starts = np.arange(len(chars))
        nodes = np.zeros(len(chars), np.int64)
        for depth in range(self.longest):
            nodes = (
                self._edges.get_indexer(
                    nodes * _CODE_POINT_LIMIT + chars[starts + depth]
                )
                + 1
            )
            pieces = self._piece_at[nodes]
            if depth == 0:
                pieces[pieces < 0] = self.unknown
            hits = np.flatnonzero(pieces >= 0)
            match_starts = starts[hits]
            match_ranks = match_counts[match_starts]
            match_counts[match_starts] = match_ranks + 1
            matches.append((match_starts, match_ranks, pieces[hits]))
            active = np.flatnonzero(
                (nodes > 0) & (starts + depth + 1 < text_ends[starts])
            )
            starts, nodes = starts[active], nodes[active]
            if not len(starts):
                break
        match_offsets = sizes_to_offsets(match_counts)
        start = sizes_to_segment_ids(match_counts)
        end = np.empty_like(start)
        piece = np.empty(len(start), np.int32)
        for length, (match_starts, match_ranks, pieces) in enumerate(matches, 1):
            indices = match_offsets[match_starts] + match_ranks
            end[indices], piece[indices] = match_starts + length, pieces
        return Lattice(chars, text_offsets, text_indices[start], start, end, piece)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a Protocol Buffers message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            position += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
