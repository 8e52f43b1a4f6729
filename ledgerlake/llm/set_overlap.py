"""Exact Jaccard similarity between the documents of a single size-bounded cell."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from ledgerlake.llm.kernels import sizes_to_offsets, sizes_to_segment_ids, ranges
from ledgerlake.llm.minhash import hash_shingles
from ledgerlake.llm.union_find import DisjointSets


class SetIndex:
    """Inverted index for computing symmetric difference sizes between one set and all others.

    Near-duplicates share most elements, so each set is stored as its symmetric difference from the
    core (the elements in a majority of sets). This preserves distances and shortens posting lists.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray) -> None:
        set_ids = sizes_to_segment_ids(sizes)
        _, codes, frequencies = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_core = 2 * frequencies > len(sizes)
        in_core = is_core[codes]
        is_missing = np.ones((len(sizes), is_core.sum()), bool)
        is_missing[set_ids[in_core], (np.cumsum(is_core) - 1)[codes[in_core]]] = False
        missing_set_ids, missing_core_indices = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~in_core], missing_set_ids])
        codes = np.concatenate(
            [codes[~in_core], np.flatnonzero(is_core)[missing_core_indices]]
        )

        self.sizes = np.bincount(set_ids, minlength=len(sizes))
        self.codes = np.split(
            codes[np.argsort(set_ids, kind="stable")], np.cumsum(self.sizes)
        )
        self.postings = set_ids[np.argsort(codes)]
        self.lengths = np.bincount(codes, minlength=len(frequencies))
        self.starts = sizes_to_offsets(self.lengths)

    def distances(self, set_id: int) -> np.ndarray:
        """Return the size of the symmetric difference between the given set and every set."""
        codes = self.codes[set_id]
        matches = self.postings[ranges(self.starts[codes], self.lengths[codes])]
        return (
            self.sizes
            + len(codes)
            - 2 * np.bincount(matches, minlength=len(self.sizes))
        )


def cluster_similar_texts(cell: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Cluster each ``probe`` row's ``node`` with the nodes of all rows with similar ``text``.

    Returns cluster memberships rather than pairs, so the output never has more rows than the input.
    """
    shingles, sizes = hash_shingles(cell["text"].combine_chunks(), width)
    index = SetIndex(shingles, sizes)
    nodes, node_indices = np.unique(cell["node"].to_numpy(), return_inverse=True)
    clusters = DisjointSets(len(nodes))
    for row in np.flatnonzero(cell["probe"].to_numpy()):
        # Twice the intersection is total - distance, and twice the union is total + distance.
        total = sizes + sizes[row]
        distance = index.distances(row)
        min_scaled_overlap = threshold.numerator * (total + distance)
        similar = node_indices[
            threshold.denominator * (total - distance) >= min_scaled_overlap
        ]
        clusters.union(similar, np.full_like(similar, node_indices[row]))
    return clusters.memberships(nodes)
