"""Connected components by randomised contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020), applied to (node, link) memberships rather than edges, so a link shared by many nodes
is never expanded into pairwise edges.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.storage import materialize, scratch_space


def connected_components(memberships: DataFrame) -> DataFrame:
    """Map each ``node`` that shares a ``link`` with another node to its ``component``.

    The component ID is an arbitrary member node. In each iteration, every node merges into the node
    with the lowest random priority among itself and its neighbours. The node count shrinks by a
    constant factor each time, so even long chains converge in a logarithmic number of iterations.
    """
    with scratch_space(memberships.sparkSession) as scratch:
        merges = []
        remaining = memberships.select("node", "link")
        for seed in count():
            proposals = scratch.keep(_propose_leaders(scratch.keep(remaining), seed))
            if proposals.isEmpty():
                break
            assignments = proposals.groupBy("node").agg(
                F.min("leader")["node"].alias("component")
            )
            merges.append(scratch.keep(assignments))
            merged = lookup_join(proposals.drop("leader"), merges[-1], ["node"])
            remaining = merged.select(col("component").alias("node"), "link").distinct()

        if not merges:
            return materialize(proposals.select("node", col("node").alias("component")))
        components = merges.pop()
        while len(merges) > 1:
            components = scratch.keep(_compose_merges(merges.pop(), components))
        return materialize(
            _compose_merges(merges.pop(), components) if merges else components
        )


def _propose_leaders(memberships: DataFrame, seed: int) -> DataFrame:
    """Return the memberships of links that still connect multiple nodes, with each link's leader."""
    candidate = struct(xxhash64(lit(seed), "node").alias("priority"), "node")
    leaders = (
        memberships.groupBy("link")
        .agg(
            F.min(candidate).alias("leader"),
            (F.min("node") != F.max("node")).alias("shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    return lookup_join(memberships, leaders, ["link"])


def _compose_merges(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose an earlier iteration's node-to-component mapping with that of later iterations."""
    final_mapping = later.select(
        col("node").alias("component"), col("component").alias("final")
    )
    joined = lookup_join(earlier, final_mapping, ["component"], "left")
    return joined.select("node", coalesce("final", "component").alias("component"))
