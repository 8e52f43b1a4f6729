"""An exact prefix, position and length filter within neighbourhoods of similar documents.

Put the shingles of a neighbourhood in one order, rarest first. Two similar sets have so much in
common that the first shingle which they share comes early in both, and earlier still in the smaller
one (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). So pages of one
template only have to meet those that fill a slot in the same way.

Shingles that the same members hold, such as those around one slot, are one *passage*. It is named
by a digest of its holders, and its shingles stay together in the order.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col

from ledgerlake.llm.kernels import sizes_to_offsets, sizes_to_segment_ids
from ledgerlake.llm.minhash import hash_shingles
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.storage import WorkFolder

_CELL_KEY = ["anchor", "cell"]
_SHINGLE_KEY = ["anchor", "shingle"]
_LIST_KEY = ["anchor", "passage"]
_MEMBER_COLUMNS = ["anchor", "key", "node", "n_bytes", "n_shingles"]


def build_prefix_lists(
    members: DataFrame, width: int, threshold: Fraction, scratch: WorkFolder
) -> DataFrame:
    """Lists of members, named by a ``passage``, such that any two similar ones share a list.

    A member has its neighbourhood's ``anchor`` and ``smallest`` set size, a ``cell`` of bounded
    size, a hash as its ``key``, its ``text``, ``n_bytes`` and ``n_shingles``, and the ``node`` of
    its group so far. Lists within one group are left out, and equal lists become one.
    """
    entries = scratch.keep(_compute_prefixes(members, width, threshold, scratch))
    size = col("n_shingles")

    def may_match(partner_size: Column) -> Column:
        return _meets_threshold(col("rest"), size, partner_size, threshold)

    smaller = (
        entries.filter(may_match(size))
        .groupBy(_LIST_KEY)
        .agg(F.min(size).alias("partner_size"))
    )
    entries = lookup_join(entries, scratch.keep(smaller), _LIST_KEY, spread_by=["key"])
    entries = entries.filter(
        (size >= col("partner_size")) & may_match(col("partner_size"))
    )
    needed = (
        entries.groupBy(_LIST_KEY)
        .agg(
            bit_xor("key").alias("digest"),
            (F.min("node") < F.max("node")).alias("is_mixed"),
        )
        .filter("is_mixed")
        .groupBy("anchor", "digest")
        .agg(F.min("passage").alias("passage"))
    )
    listed = lookup_join(
        entries, scratch.keep(needed.select(_LIST_KEY)), _LIST_KEY, "left_semi", ["key"]
    )
    return scratch.keep(listed.select(*_MEMBER_COLUMNS, "passage"))


def _meets_threshold(shared, size, other_size, threshold: Fraction):
    """Whether sets of these sizes are similar if they share so much; for columns and arrays."""
    return (
        shared * threshold.denominator
        >= (size + other_size - shared) * threshold.numerator
    )


def _compute_prefixes(
    members: DataFrame, width: int, threshold: Fraction, scratch: WorkFolder
) -> DataFrame:
    """Count the holders of shingles cell by cell, and give each cell the totals of its own."""
    held = scratch.keep(
        members.select(*_CELL_KEY, "key", "text")
        .groupBy(_CELL_KEY)
        .applyInArrow(
            lambda cell: _count_shingle_frequencies(cell, width),
            "anchor long, cell long, shingle long, holders long, passage long",
        )
    )
    totals = held.groupBy(_SHINGLE_KEY).agg(
        F.sum("holders").alias("holders"), bit_xor("passage").alias("passage")
    )
    shared = scratch.keep(totals.filter(col("holders") > 1))
    counts = lookup_join(held.select(*_CELL_KEY, "shingle"), shared, _SHINGLE_KEY)
    return (
        members.groupBy(_CELL_KEY)
        .cogroup(counts.groupBy(_CELL_KEY))
        .applyInArrow(
            lambda cell, counted: _select_prefix_passages(
                cell, counted, width, threshold
            ),
            f"{members.select(_MEMBER_COLUMNS).schema.toDDL()}, passage long, rest long",
        )
    )


def _count_shingle_frequencies(cell: pa.Table, width: int) -> pa.Table:
    """Each distinct ``shingle`` of a cell, with the number and the digest of its holders there."""
    shingles, sizes = hash_shingles(cell["text"].combine_chunks(), width)
    distinct, codes, holders = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    digests = np.zeros_like(holders)
    np.bitwise_xor.at(digests, codes, np.repeat(cell["key"].to_numpy(), sizes))
    rows = cell.select(_CELL_KEY).take(np.zeros_like(holders))
    return _with_columns(
        rows, shingle=distinct.view(np.int64), holders=holders, passage=digests
    )


def _select_prefix_passages(
    cell: pa.Table, counts: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """The passages that can be the first which a member shares with a similar one.

    ``rest`` is the number of its shingles from that one on. Those without a count have one holder.
    """
    shingles, sizes = hash_shingles(cell["text"].combine_chunks(), width)
    places = pc.index_in(shingles.view(np.int64), counts["shingle"].combine_chunks())
    holders = counts["holders"].take(places).fill_null(1).to_numpy()
    passages = counts["passage"].take(places).fill_null(0).to_numpy()
    owners = sizes_to_segment_ids(sizes)
    order = np.lexsort((passages, holders, owners))
    holders = holders[order]
    passages = passages[order]
    size = sizes[owners]
    rest = sizes_to_offsets(sizes)[1:][owners] - np.arange(len(owners))
    begins = (holders > 1) & ((rest == size) | (passages != np.roll(passages, 1)))
    # No partner is more similar than one that has all the rest and as little else as it can.
    partner_size = np.maximum(rest, cell["smallest"].to_numpy()[owners])
    is_early = begins & _meets_threshold(rest, size, partner_size, threshold)
    rows = cell.select(_MEMBER_COLUMNS).take(owners[is_early])
    return _with_columns(rows, passage=passages[is_early], rest=rest[is_early])


def _with_columns(rows: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(dict(zip(rows.column_names, rows.columns)) | columns)
