"""Near-duplicate detection using SuperMinHash LSH, exact verification and union-find.

1. Compute a signature for every document and deduplicate documents with identical shingle sets.
2. Bucket documents that match in a band. Buckets around the same document are merged into a
   *neighbourhood*, so each text is shuffled about once rather than once per band.
3. Partition each neighbourhood into *cells* of bounded size. A task compares full shingle sets
   within a cell and returns the groups it finds. Some documents are replicated to a second cell,
   which connects the cells of a very large near-duplicate group in linear work.
4. A partitioned neighbourhood may still contain several groups. An exact prefix filter prunes the
   documents that cannot match another group and indexes the rest into posting lists by their
   rarest shingles. Documents outside the largest group of a list (or of the neighbourhood, if
   cheaper) are compared block by block with all others in it, so partitioning loses no links.

No step enumerates the pairs in a bucket, and no task holds more than two blocks. A Bloom filter on
ids keeps texts that share no bucket out of the shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerlake.llm.bloom import split_by_keys
from ledgerlake.llm.columns import hint_shuffle_hash, row_as_struct
from ledgerlake.llm.kernels import apply_kernel
from ledgerlake.llm.minhash import SKETCH_TYPE, LshBanding, sketch
from ledgerlake.llm.prefix_filter import build_prefix_lists
from ledgerlake.llm.set_overlap import cluster_similar_texts
from ledgerlake.llm.union_find import MEMBERSHIP_SCHEMA, merge_groups
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ranking import deduplicate_by_key
from ledgerlake.operators.running import with_running_totals
from ledgerlake.sources.storage import WorkFolder, materialize, scratch_space

_ROWS_PER_CELL = 128
_CELLS_PER_BLOCK = 8
_VISITING_SHARE = 0.25
# A pool is a set of documents to compare: one posting list, or all lists of a neighbourhood.
_POOL_KEY = ["anchor", "is_list", "passage"]


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria and sizing options for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``threshold``. There are no false positives. The false negative rate is
    about ``miss_chance`` at the threshold and far lower for more similar pairs. ``cell_bytes`` is
    the target text size of a cell; with replicas, a cell holds up to 1.5 times that, plus three
    documents.

    ``filter_words`` caps the size of the broadcast Bloom filters, at about 60 bytes per word. They
    are effective up to roughly 20 candidates per word; beyond that more texts are shuffled, but
    the result is the same.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    cell_bytes: int = 1 << 19
    filter_words: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "shingles need a word; threshold and miss_chance lie between 0 and 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so a pair exactly at the threshold is linked."""
        return Fraction(self.threshold).limit_denominator(10_000)


def group_near_duplicates(
    docs: DataFrame,
    search: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    ASCII letters are lowercased, shingles are compared by 64-bit hash, and a text shorter than a
    shingle yields one shingle of all its words. A null or blank text has no shingles and is never
    linked. A row with a null id is never linked either, and is kept with a null component.
    Duplicate rows get identical results. Texts of any length are compared in full. Other columns
    are ignored, and empty input gives empty output.
    """
    groups = _compute_groups(docs, search, id_column, text)
    return groups.select(
        col("id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row per :func:`group_near_duplicates` group, dropping exact copies too."""
    groups = _compute_groups(docs, search, id_column, text)
    duplicate_keys = materialize(
        groups.filter(col("id").isNotNull())
        .groupBy("id", "key", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    keyed_docs = docs.select(
        *_key_columns(id_column, text), row_as_struct(docs).alias("row")
    )
    bloom_hits, bloom_misses = split_by_keys(
        keyed_docs, duplicate_keys, "id", search.filter_words
    )
    unique_docs = bloom_misses.unionByName(
        bloom_hits.join(hint_shuffle_hash(duplicate_keys), ["id", "key"], "left_anti")
    )
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs.select("row.*")
    repeated_docs = bloom_hits.join(
        hint_shuffle_hash(repeated_keys), ["id", "key"], "left_semi"
    )
    return unique_docs.unionByName(
        deduplicate_by_key(repeated_docs, ["id", "key"])
    ).select("row.*")


def _key_columns(id_column: str, text: str) -> list[Column]:
    """Return the ``id`` column and a hash ``key`` that distinguishes texts with the same id."""
    return [
        col(id_column).cast("long").alias("id"),
        xxhash64(id_column, text).alias("key"),
    ]


def _compute_groups(
    docs: DataFrame, search: NearDuplicateConfig, id_column: str, text: str
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(*_key_columns(id_column, text), col(text).alias("text"))
    banding = LshBanding.for_threshold(search.threshold, search.miss_chance)
    kernel = partial(sketch, width=search.shingle_words, banding=banding)
    sketch_col = apply_kernel(spark, lambda: kernel, col("text"), SKETCH_TYPE).alias(
        "sketch"
    )
    is_eligible = col("id").isNotNull() & (col("n_shingles") > 0)

    with scratch_space(spark) as scratch:
        with_sketch = texts.select(
            "id", "key", octet_length("text").alias("n_bytes"), sketch_col
        )
        sketches = scratch.keep(with_sketch.select("id", "key", "n_bytes", "sketch.*"))
        first_doc = F.min(struct("id", "key", "n_bytes", "n_shingles", "bands"))
        canonical_docs = scratch.keep(
            sketches.filter(is_eligible)
            .groupBy("fingerprint")
            .agg(first_doc.alias("first"), count("*").alias("copies"))
            .select("fingerprint", "copies", "first.*")
        )
        neighbourhoods = scratch.keep(
            _build_neighbourhoods(canonical_docs, search, scratch)
        )
        bloom_hits, _ = split_by_keys(texts, neighbourhoods, "id", search.filter_words)
        candidates = bloom_hits.join(hint_shuffle_hash(neighbourhoods), ["id", "key"])
        candidates = scratch.keep(
            deduplicate_by_key(candidates, ["id", "key", "anchor"])
        )
        components = merge_groups(_link_within_cells(candidates, search), scratch)
        components = _link_across_cells(candidates, components, search, scratch)

        canonical_lookup = canonical_docs.filter(col("copies") > 1).select(
            "fingerprint", col("id").alias("of")
        )
        canonical_id = coalesce(when(is_eligible, col("of")), "id")
        rows = lookup_join(
            sketches.drop("bands"), canonical_lookup, ["fingerprint"], "left", ["id"]
        )
        rows = rows.select("id", "key", "n_shingles", canonical_id.alias("node"))
        rows = lookup_join(scratch.keep(rows), components, ["node"], "left", ["id"])
        component = coalesce("component", "node")
        is_kept = col("id").eqNullSafe(component).alias("kept")
        return materialize(
            rows.select(
                "id", "key", "n_shingles", component.alias("component_id"), is_kept
            )
        )


def _weight(search: NearDuplicateConfig) -> Column:
    """Return the fraction of a cell's capacity that a document uses."""
    return greatest(col("n_bytes") / search.cell_bytes, lit(1 / _ROWS_PER_CELL))


def _capped_weight(search: NearDuplicateConfig) -> Column:
    """Return the weight as an exact decimal, capped so any cell has room for two documents."""
    return least(_weight(search), lit(0.5)).cast("decimal(7,6)")


def _build_neighbourhoods(
    canonical_docs: DataFrame, search: NearDuplicateConfig, scratch: WorkFolder
) -> DataFrame:
    """Return the members of each neighbourhood, keyed by ``anchor``, with their ``place`` in it.

    If a neighbourhood exceeds one cell, ``place`` is the running total of member weights in
    pseudorandom order, and its integer part is the member's cell. Otherwise ``place`` is null.

    A bucket's leader is its smallest id. The whole bucket is assigned to the smallest leader among
    that document's own buckets. Buckets are counted by partial aggregation and joined back with a
    salted join.
    """
    bucket_entries = canonical_docs.select("id", explode("bands").alias("bucket"))
    shared_buckets = scratch.keep(
        bucket_entries.groupBy("bucket")
        .agg(F.min("id").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
        .drop("size")
    )
    leader_edges = lookup_join(
        bucket_entries, shared_buckets, ["bucket"], spread_by=["id"]
    ).select("leader", "id")
    leader_edges = scratch.keep(leader_edges.distinct())
    leader_anchors = scratch.keep(
        leader_edges.groupBy("id").agg(F.min("leader")).toDF("leader", "anchor")
    )
    anchor_edges = lookup_join(leader_edges, leader_anchors, ["leader"])
    anchors = anchor_edges.groupBy("id").agg(collect_set("anchor").alias("anchors"))
    members = scratch.keep(
        canonical_docs.join(anchors, "id").select(
            "id", "key", "n_bytes", "n_shingles", explode("anchors").alias("anchor")
        )
    )
    sizes = members.groupBy("anchor").agg(
        F.sum(_capped_weight(search)), F.min("n_shingles")
    )
    sizes = sizes.toDF("anchor", "cells", "smallest")
    oversized = scratch.keep(sizes.filter(col("cells") > 1).drop("cells"))
    members = scratch.keep(lookup_join(members, oversized, ["anchor"], "left"))
    is_oversized = col("smallest").isNotNull()
    totals = {"place": _capped_weight(search)}
    with_positions = with_running_totals(
        members.filter(is_oversized), ["anchor"], ["key"], totals, scratch.keep
    )
    return with_positions.unionByName(
        members.filter(~is_oversized), allowMissingColumns=True
    )


def _deterministic_randint(choices: Column, seed: str) -> Column:
    """Return a per-document pseudorandom integer below ``choices``, stable across task retries."""
    return pmod(xxhash64(lit(seed), "anchor", "key"), choices)


def _verify(rows: DataFrame, cell: list[str], search: NearDuplicateConfig) -> DataFrame:
    width, ratio = search.shingle_words, search.ratio
    grouped = rows.select(*cell, "node", "probe", "text").groupBy(*cell)
    return grouped.applyInArrow(
        lambda table: cluster_similar_texts(table, width, ratio), MEMBERSHIP_SCHEMA
    )


def _link_within_cells(candidates: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    """Find near-duplicate groups within each cell."""
    primary_cell = zeroifnull(floor("place"))
    # Replicate the first documents of cell n to cell n // 2, linking all cells in a shallow tree.
    is_replicated = (primary_cell > 0) & (
        col("place") - _capped_weight(search) < primary_cell + _VISITING_SHARE
    )
    cells = when(
        is_replicated, array(primary_cell, shiftright(primary_cell, 1))
    ).otherwise(array(primary_cell))
    with_cells = candidates.withColumn("cell", explode(cells))
    with_cells = with_cells.withColumns({"node": col("id"), "probe": lit(True)})
    return _verify(with_cells, ["anchor", "cell"], search)


def _link_across_cells(
    candidates: DataFrame,
    components: DataFrame,
    search: NearDuplicateConfig,
    scratch: WorkFolder,
) -> DataFrame:
    """Update the components with links between documents that did not share a cell."""
    oversized = candidates.filter(col("place").isNotNull())
    if oversized.isEmpty():
        return components
    labelled = oversized.join(components.toDF("id", "node"), "id", "left").withColumns(
        {"node": coalesce("node", "id"), "cell": floor("place").cast("long")}
    )
    mixed_anchors = labelled.groupBy("anchor").agg(
        (F.min("node") < F.max("node")).alias("is_mixed")
    )
    mixed_anchors = scratch.keep(mixed_anchors.filter("is_mixed"))
    members = scratch.keep(
        lookup_join(labelled, mixed_anchors, ["anchor"], "left_semi", ["key"])
    )
    posting_lists = build_prefix_lists(
        members, search.shingle_words, search.ratio, scratch
    )
    texts = members.select("anchor", "key", "text")
    pool_members = texts.join(
        hint_shuffle_hash(_build_pools(posting_lists, search, scratch)),
        ["anchor", "key"],
    )
    tile_groups = _verify(
        _assign_tiles(pool_members), [*_POOL_KEY, "low", "high"], search
    )
    merged = merge_groups(tile_groups, scratch)

    joined = lookup_join(
        components, merged.toDF("component", "final"), ["component"], "left"
    )
    relabelled = joined.select(
        "node", coalesce("final", "component").alias("component")
    )
    return scratch.keep(relabelled.unionByName(merged).distinct())


def _build_pools(
    posting_lists: DataFrame, search: NearDuplicateConfig, scratch: WorkFolder
) -> DataFrame:
    """Return pool members with their pool's ``largest`` group and ``inner``/``outer`` block counts.

    A long document appears in many posting lists, so a neighbourhood becomes a single pool when
    that shuffles less text. Either way, every similar pair is compared. A pool that fits in one
    tile is a single outer block.
    """
    neighbourhood_pools = posting_lists.withColumn(
        "passage", lit(0).cast("long")
    ).distinct()
    all_pools = posting_lists.withColumn("is_list", lit(True)).union(
        neighbourhood_pools.withColumn("is_list", lit(False))
    )
    group_sizes = all_pools.groupBy(*_POOL_KEY, "node").agg(
        F.sum(least(_weight(search) / _CELLS_PER_BLOCK, lit(1.0))).alias("blocks")
    )
    needs_split = F.sum("blocks") > 2
    inner_size = when(needs_split, F.max("blocks")).otherwise(0.0)
    outer_size = F.sum("blocks") - inner_size
    n_inner = ceil(inner_size)
    n_outer = greatest(when(needs_split, ceil(outer_size)), lit(1))
    layouts = scratch.keep(
        group_sizes.groupBy(_POOL_KEY).agg(
            when(needs_split, F.max(struct("blocks", "node"))["node"]).alias("largest"),
            n_inner.alias("inner"),
            n_outer.alias("outer"),
            (inner_size * n_outer + outer_size * (n_outer + n_inner)).alias("shipped"),
        )
    )
    cheapest_strategy = scratch.keep(
        layouts.groupBy("anchor", "is_list")
        .agg(F.sum("shipped").alias("shipped"))
        .groupBy("anchor")
        .agg(F.min(struct("shipped", "is_list"))["is_list"].alias("is_list"))
    )
    selected_pools = lookup_join(
        all_pools, cheapest_strategy, ["anchor", "is_list"], "left_semi", ["key"]
    )
    return scratch.keep(
        lookup_join(selected_pools, layouts, _POOL_KEY, spread_by=["key"])
    )


def _assign_tiles(pool_members: DataFrame) -> DataFrame:
    """Replicate rows to tiles, the (``low``, ``high``) block pairs to compare.

    Rows outside the pool's largest group fill the first blocks and are compared with all other
    rows in the pool. Two blocks of the largest group are never compared.
    """
    n_inner, n_outer, block, partner = map(col, ("inner", "outer", "block", "partner"))
    in_largest_group = col("node") == col("largest")
    block_id = when(
        in_largest_group, n_outer + _deterministic_randint(n_inner, "block")
    ).otherwise(_deterministic_randint(n_outer, "block"))
    n_partners = when(in_largest_group, n_outer).otherwise(n_outer + n_inner)
    return (
        pool_members.withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {
                "low": least(block, partner),
                "high": greatest(block, partner),
                "probe": block <= partner,
            }
        )
    )
