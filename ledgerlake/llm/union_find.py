"""Task-local union-find, and distributed merging of its groups into connected components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, lit, row_number, when, xxhash64

from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.storage import WorkFolder

MEMBERSHIP_SCHEMA = "node long, root long"

_EDGES_PER_BATCH = 1 << 20


class DisjointSets:
    """Union-find over ``range(size)``. ``root[i]`` is the smallest member of the set containing i."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while (is_disjoint := self.root[left] != self.root[right]).any():
            left = self.root[left[is_disjoint]]
            right = self.root[right[is_disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents

    def memberships(self, nodes: np.ndarray) -> pa.Table:
        """Return ``node`` and ``root`` for all non-singletons, mapping index i to ``nodes[i]``."""
        is_grouped = np.bincount(self.root)[self.root] > 1
        return pa.table(
            {"node": nodes[is_grouped], "root": nodes[self.root[is_grouped]]}
        )


def merge_groups(members: DataFrame, scratch: WorkFolder) -> DataFrame:
    """Assign each ``node`` a ``component``: the smallest node reachable via overlapping groups.

    ``members`` maps each node to its group's smallest node, the ``root``. A node with several roots
    creates edges between them. These edges are far fewer than the nodes, and are merged by
    union-find level by level until every node has one root. Nothing is collected to the driver, each
    task holds a bounded number of edges, and chains shrink by a constant factor at each level.
    """
    node_window = Window.partitionBy("node").orderBy("root")
    window_columns = {
        "component": first("root").over(node_window),
        "rank": row_number().over(node_window),
    }
    levels = []
    for level in count():
        members = scratch.keep(members.withColumns(window_columns))
        levels.append(members.filter(col("rank") == 1).select("node", "component"))
        edges = members.filter(col("root") != col("component")).select(
            "root", "component"
        )
        if edges.isEmpty():
            break
        members = _merge_edges_locally(edges, level)

    components = levels.pop()
    for previous_level in reversed(levels):
        resolved = lookup_join(
            previous_level, components.toDF("component", "final"), ["component"], "left"
        )
        components = scratch.keep(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def _merge_edges_locally(edges: DataFrame, seed: int) -> DataFrame:
    """Partition edges by the endpoint with the lower seeded hash, then run union-find locally.

    Any partitioning is correct, so Spark may split the skewed partition of a high-degree node.
    """
    left, right = map(col, edges.columns)
    use_left = xxhash64(lit(seed), left) < xxhash64(lit(seed), right)
    keyed_edges = edges.withColumn("end", when(use_left, left).otherwise(right))
    return (
        keyed_edges.hint("rebalance", "end")
        .drop("end")
        .mapInArrow(_union_batches, MEMBERSHIP_SCHEMA)
    )


def _union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += batch.num_rows
        if n_edges >= _EDGES_PER_BATCH:
            yield from _union_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield from _union_edges(np.hstack(buffer))


def _union_edges(endpoints: np.ndarray) -> list[pa.RecordBatch]:
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    sets = DisjointSets(len(nodes))
    sets.union(*node_indices.reshape(endpoints.shape))
    return sets.memberships(nodes).to_batches()
