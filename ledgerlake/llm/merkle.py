"""A Merkle manifest of a corpus, stored as a persistent tree that is versioned by path copying.

Every document is a leaf. The leaves of a group, such as a source, hash up to its *subroot*, and
the subroots to the *root*. The tree is stored in *tiers* of aligned *blocks*: a block is one row
holding all nodes of a fixed-height subtree, and its root is an entry in the tier above.

Stored blocks are immutable. Changing a document creates a *version* that copies its ancestors and
shares every other node. The path is copied first within the leaf's block and then through the
upper tiers, one row per version, so no task processes a whole group or level.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    collect_list,
    concat,
    element_at,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from ledgerlake.llm.columns import hint_shuffle_hash, one_based_indices
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ranking import deduplicate
from ledgerlake.operators.running import with_running_totals
from ledgerlake.sources.storage import materialize, scratch_space

MAX_BLOCK_ENTRIES = 4096


@dataclass(frozen=True)
class TreeLayout:
    """The columns hashed into each leaf, and how leaves are grouped, ordered and combined.

    ``block_height`` is the number of levels stored together. It does not affect any digest.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "source"
    fan_out: int = 3
    block_height: int = 5

    def __post_init__(self) -> None:
        if self.fan_out < 2 or not 2 <= self.block_entries <= MAX_BLOCK_ENTRIES:
            raise ValueError(f"a block must have 2 to {MAX_BLOCK_ENTRIES} entries")

    @property
    def block_entries(self) -> int:
        """The number of nodes on the lowest level of a full block."""
        return self.fan_out**self.block_height

    def leaf(self) -> Column:
        """Return a row's digest, encoding each value as ``<bytes>:<value>``, or ``-`` if null."""
        string_cols = (F.col(name).cast("string") for name in self.columns)
        length_prefixed = (
            concat(octet_length(col).cast("string"), lit(":"), col)
            for col in string_cols
        )
        return _sha256(
            concat(*(coalesce(value, lit("-")) for value in length_prefixed))
        )


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree held in one table, ``blocks``, that can be written and read like any other.

    Each row is a leaf block: its ``ids``, the ``levels`` of nodes from the leaves up, the sibling
    digests on the path ``above`` the block, the ``subroot`` and the ``root``.
    """

    blocks: DataFrame
    layout: TreeLayout = TreeLayout()

    def root(self) -> str | None:
        """Return the root digest of the corpus, or None if it is empty."""
        first_row = self.blocks.select("root").first()
        return first_row and first_row.root

    def leaves(self) -> DataFrame:
        """Return each document's ``id``, ``leaf`` digest, ``group``, ``block`` and ``slot``."""
        entries = posexplode(arrays_zip("ids", F.col("levels")[0].alias("leaf")))
        return self.blocks.select(
            "group", "block", entries.alias("slot", "entry")
        ).select(F.col("entry.ids").alias("id"), "entry.leaf", "group", "block", "slot")

    def versions(self, docs: DataFrame) -> DataFrame:
        """Return, for each row, the tree version in which only that row replaces its document.

        The output has the id, the manifest's ``leaf``, ``subroot`` and ``root``, and the ``proof``:
        the ``left`` and ``right`` siblings of each node on the path to the root, through which the
        version shares the rest of the tree. ``copied`` holds the version's own nodes, from the new
        leaf up to ``new_root``. An unchanged row copies nothing and is ``verified``, meaning that
        its path hashes to the manifest's root.

        A row replaces the first leaf with the same digest, falling back to the first with the same
        id, so duplicate rows get identical results. An unmatched row gets nulls and is not
        verified. Texts of any length are hashed in full and never shuffled. Other columns are
        ignored.
        """
        layout = self.layout
        new_leaves = docs.select(
            F.col(layout.id_column).alias("id"),
            layout.leaf().alias("new_leaf"),
            monotonically_increasing_id().alias("serial"),
        )
        located = materialize(self._place(materialize(new_leaves)))
        slot, levels = F.col("slot"), F.col("levels")
        with_blocks = _salted_left_join(
            located, self.blocks, ["group", "block"]
        ).withColumns(
            {
                "leaf": levels[0][slot],
                "within": _get_siblings(levels, slot, layout.fan_out),
            }
        )
        block_path = _copy_path(array("new_leaf"), F.col("within"))
        path = F.col("path")
        new_root = try_element_at("path", lit(-1))
        n_copied = size(path) * (F.col("new_leaf") != F.col("leaf")).cast("int")
        return with_blocks.withColumn(
            "path", _copy_path(block_path, F.col("above"))
        ).select(
            F.col("id").alias(layout.id_column),
            "leaf",
            "subroot",
            "root",
            concat("within", "above").alias("proof"),
            F.slice(path, 1, n_copied).alias("copied"),
            new_root.alias("new_root"),
            (new_root == F.col("root")).eqNullSafe(True).alias("verified"),
        )

    def _place(self, new_leaves: DataFrame) -> DataFrame:
        """Add the ``group``, ``block`` and ``slot`` of the leaf that each row replaces."""
        leaves = self.leaves().select(
            "id",
            F.col("leaf").alias("new_leaf"),
            struct("group", "block", "slot").alias("place"),
        )
        for join_key in ("new_leaf", "id"):
            lookup = deduplicate(
                leaves.select(join_key, "place").dropna(), [join_key], ["place"]
            )
            new_leaves = _salted_left_join(
                new_leaves,
                lookup.withColumnRenamed("place", f"by_{join_key}"),
                [join_key],
            )
        location = coalesce("by_new_leaf", "by_id").alias("place")
        return new_leaves.select("*", location).select(
            "id", "new_leaf", "serial", "place.*"
        )


def build_manifest(docs: DataFrame, layout: TreeLayout = TreeLayout()) -> Manifest:
    """Build a Merkle tree of lowercase hexadecimal SHA-256 digests over all rows.

    Leaves are sorted by id within each group. Until one node remains, every ``fan_out`` consecutive
    nodes, including a shorter final chunk, are concatenated as text and hashed into a parent. The
    subroots are combined the same way, in the bytewise order of their groups.

    A null id or group sorts first, ties on id are broken by digest, and duplicate rows produce
    duplicate leaves. Null and empty texts hash differently, and texts of any length are hashed in
    full. Other columns are ignored. Empty input produces a manifest with no blocks.
    """
    # Wrap the group in a struct to make joins on it null-safe.
    group = struct(F.col(layout.group_column).cast("string").alias("name")).alias(
        "group"
    )
    leaves = docs.select(
        group, F.col(layout.id_column).alias("id"), layout.leaf().alias("digest")
    )
    with scratch_space(docs.sparkSession) as scratch:
        lower_tiers = _build_tiers(scratch.keep(leaves), layout, scratch.keep)
        subroots = (
            lower_tiers[-1]
            .select(lit(0), "group", _block_root())
            .toDF("group", "id", "digest")
        )
        upper_tiers = _build_tiers(subroots, layout, scratch.keep)

        no_siblings = array().cast("array<struct<left:string,right:string>>")
        root_block = upper_tiers[-1].withColumns(
            {"above": no_siblings, "root": _block_root()}
        )
        group_proofs = _entries(
            _propagate_down(root_block, upper_tiers, layout), layout
        ).select(F.col("id").alias("group"), "above", "root")
        subroot_blocks = (
            lower_tiers[-1]
            .join(group_proofs, "group")
            .withColumn("subroot", _block_root())
        )
        return Manifest(
            materialize(_propagate_down(subroot_blocks, lower_tiers, layout)), layout
        )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    levels = transform(
        proof, lambda siblings: concat(siblings["left"], siblings["right"])
    )
    return _sha256(array_join(levels, ""))


def _sha256(text: Column) -> Column:
    return sha2(text, 256)


def _block_root() -> Column:
    return element_at("levels", -1)[0]


def _salted_left_join(df: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
    """Left join salted by the materialized ``serial``, so even duplicate rows do not cause skew."""
    return lookup_join(df, hint_shuffle_hash(lookup), on, "left", ["serial"])


def _build_tiers(
    nodes: DataFrame, layout: TreeLayout, persist: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Build tiers from ``group``, ``id`` and ``digest`` rows until each group has a single block.

    Above the first tier, an entry's id is the index of the child block it is the root of.
    """
    numbered = with_running_totals(
        nodes, ["group"], ["id", "digest"], {"number": lit(1)}, persist
    )
    tiers = [persist(_blocks(numbered, F.col("number") - 1, layout))]
    while not tiers[-1].filter(F.col("block") > 0).isEmpty():
        block_roots = tiers[-1].select(
            "group", F.col("block").alias("id"), _block_root().alias("digest")
        )
        tiers.append(persist(_blocks(block_roots, F.col("id"), layout)))
    return tiers


def _blocks(nodes: DataFrame, position: Column, layout: TreeLayout) -> DataFrame:
    """Group nodes into aligned blocks by zero-based position and hash each block's levels."""

    def add_level(levels: Column, _: Column) -> Column:
        top_level = element_at(levels, -1)
        parents = transform(
            sequence(lit(1), size(top_level), lit(layout.fan_out)),
            lambda start: _sha256(
                array_join(F.slice(top_level, start, layout.fan_out), "")
            ),
        )
        # Blocks after the first follow full blocks, so a single node there is not yet the root.
        needs_parent = (size(top_level) > 1) | (F.col("block") > 0)
        return when(needs_parent, array_append(levels, parents)).otherwise(levels)

    block = call_function("div", position, lit(layout.block_entries)).alias("block")
    entries = sort_array(collect_list(struct("id", "digest"))).alias("entries")
    initial_levels = array("entries.digest").cast("array<array<string>>")
    levels = aggregate(
        one_based_indices(lit(layout.block_height)), initial_levels, add_level
    )
    return (
        nodes.groupBy("group", block)
        .agg(entries)
        .select(
            "group", "block", F.col("entries.id").alias("ids"), levels.alias("levels")
        )
    )


def _get_siblings(levels: Column, slot: Column, fan_out: int) -> Column:
    """Return the siblings of an entry and of each of its ancestors below the block root."""

    def get_level_siblings(level: Column) -> Column:
        nodes = element_at(levels, level)
        index = floor(slot / F.pow(lit(fan_out), level - 1)).cast("int")
        n_left = index % fan_out
        return struct(
            array_join(F.slice(nodes, index - n_left + 1, n_left), "").alias("left"),
            array_join(F.slice(nodes, index + 2, fan_out - 1 - n_left), "").alias(
                "right"
            ),
        )

    return transform(one_based_indices(size(levels) - 1), get_level_siblings)


def _entries(blocks: DataFrame, layout: TreeLayout) -> DataFrame:
    """Explode blocks into one row per entry, with its ``id`` and all siblings ``above`` it."""

    def build_entry(id_: Column, slot: Column) -> Column:
        siblings = concat(_get_siblings(F.col("levels"), slot, layout.fan_out), "above")
        return struct(id_.alias("id"), siblings.alias("above"))

    passthrough_cols = blocks.drop("block", "ids", "levels", "above").columns
    return blocks.select(*passthrough_cols, inline(transform("ids", build_entry)))


def _propagate_down(
    blocks: DataFrame, tiers: list[DataFrame], layout: TreeLayout
) -> DataFrame:
    """Propagate proofs and roots from the top tier's ``blocks`` and return the lowest tier."""
    for tier in reversed(tiers[:-1]):
        parents = _entries(blocks, layout).withColumnRenamed("id", "block")
        blocks = tier.join(hint_shuffle_hash(parents), ["group", "block"])
    return blocks


def _copy_path(path: Column, siblings: Column) -> Column:
    """Extend a path of new nodes by one parent for each level of shared siblings."""

    def add_parent(nodes: Column, level_siblings: Column) -> Column:
        children = concat(
            level_siblings["left"], element_at(nodes, -1), level_siblings["right"]
        )
        return array_append(nodes, _sha256(children))

    return aggregate(siblings, path.cast("array<string>"), add_parent)
