"""Test Merkle manifests against an in-memory reference tree, using synthetic documents."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.llm.jobs import audit_documents
from ledgerlake.llm.merkle import Manifest, TreeLayout, build_manifest, proof_digest
from tests.compare import rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_by_id, generate_prose

AUDIT_COLUMNS = (
    "doc_id",
    "leaf",
    "subroot",
    "root",
    "proof_sha256",
    "folded_root",
    "verified",
)


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(doc):
    doc_id, text, lang, source, n_chars = doc
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(nodes, fan_out):
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, width = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            pos = leaf_idx // width
            start = pos - pos % fan_out
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fan_out]))
            )
        nodes = [sha256(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)]
        width *= fan_out
    return nodes[0], proofs


def expected_audit(docs, candidates, fan_out=3):
    sorted_docs = sorted(
        docs, key=lambda doc: (doc[3] is not None, (doc[3] or "").encode(), doc[0])
    )
    groups = [list(group) for _, group in groupby(sorted_docs, key=lambda doc: doc[3])]
    trees = [build_merkle_tree([*map(leaf_of, group)], fan_out) for group in groups]
    root, upper_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    candidate_leaves = {candidate[0]: leaf_of(candidate) for candidate in candidates}
    audit = []
    for group, (subroot, proofs), upper_proof in zip(groups, trees, upper_proofs):
        for doc, proof in zip(group, proofs):
            node = candidate_leaves[doc[0]]
            for left, right in proof + upper_proof:
                node = sha256(left, node, right)
            proof_hash = sha256(*map("".join, proof + upper_proof))
            audit.append(
                (doc[0], leaf_of(doc), subroot, root, proof_hash, node, node == root)
            )
    return sorted(audit)


def make_corpus(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    texts = [None, "", "-", "é😀\n", "1:a"]
    return [
        (
            (n * 37) % 1009 - 500,
            texts[n % 5],
            None if n % 4 else "en",
            source,
            n or None,
        )
        for n, source in enumerate(sources)
    ]


def edit_docs(docs, every):
    return [
        (d[0], "edited", *d[2:]) if n % every == 0 else d for n, d in enumerate(docs)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("fan_out, block_height", [(3, 2), (2, 3)])
def test_audit_matches_reference_around_block_boundaries(spark, fan_out, block_height):
    sizes = [1, 2, 3, 4, 8, 9, 10, 27, 64, 81, 82]
    # The last two sources would sort in the opposite order in UTF-16.
    docs = make_corpus(
        dict(zip([None, "", "B", "a", "a0", "b", "c", "d", "é", "￿", "😀"], sizes))
    )
    candidates = edit_docs(docs, every=3)
    layout = TreeLayout(fan_out=fan_out, block_height=block_height)
    manifest = build_manifest(spark.createDataFrame(docs, DOCUMENTS_SCHEMA), layout)
    versions_df = manifest.versions(
        spark.createDataFrame(candidates, DOCUMENTS_SCHEMA)
    ).withColumns(
        {"proof_sha256": proof_digest(col("proof")), "folded_root": col("new_root")}
    )
    assert rows(versions_df, *AUDIT_COLUMNS) == expected_audit(
        docs, candidates, fan_out
    )
    assert manifest.blocks.agg(F.max(F.size("ids"))).first()[0] == layout.block_entries


def test_version_matches_rebuilt_tree_and_copies_only_ancestors(spark, tmp_path):
    def collect_nodes(manifest):
        return {
            node
            for (levels,) in rows(manifest.blocks, "levels")
            for node in sum(levels, [])
        }

    docs = make_corpus({"a": 30})
    edited_docs = edit_docs(docs, every=30)
    build_manifest(spark.createDataFrame(docs, DOCUMENTS_SCHEMA)).blocks.write.parquet(
        f"{tmp_path}/m"
    )
    stored = Manifest(spark.read.parquet(f"{tmp_path}/m"))
    rebuilt = build_manifest(spark.createDataFrame(edited_docs, DOCUMENTS_SCHEMA))
    versions = collect_by_id(
        stored.versions(spark.createDataFrame(edited_docs[:2], DOCUMENTS_SCHEMA))
    )
    tampered, unchanged = (versions[doc[0]] for doc in docs[:2])
    assert tampered.new_root == rebuilt.root() != stored.root() == unchanged.new_root
    assert (
        set(tampered.copied) == collect_nodes(rebuilt) - collect_nodes(stored)
        and len(tampered.copied) == 5
    )
    assert unchanged.copied == [] and unchanged.verified and not tampered.verified


def test_root_equals_leaf_for_single_long_document(spark):
    docs = [(1, generate_prose(1, 300_000), "en", "a", 0)]
    docs_df = spark.createDataFrame(docs, DOCUMENTS_SCHEMA)
    leaf = leaf_of(docs[0])
    audit = rows(audit_documents(docs_df, docs_df), *AUDIT_COLUMNS)
    assert audit == [(1, leaf, leaf, leaf, sha256(), leaf, True)]


@pytest.mark.usefixtures("as_if_large")
def test_handles_null_ids_ties_duplicates_unknown_ids_and_column_collisions(spark):
    tied_docs = [(1, text, "en", "a", 1) for text in ("x", "y", "y")]
    docs = [(None, None, None, "a", None), *sorted(tied_docs, key=leaf_of)]
    colliding_cols = dict.fromkeys(
        ["id", "group", "digest", "leaf", "root", "draw"], lit("x")
    )
    manifest = build_manifest(
        spark.createDataFrame(docs[::-1], DOCUMENTS_SCHEMA).withColumns(colliding_cols)
    )
    assert manifest.root() == build_merkle_tree([*map(leaf_of, docs)], 3)[0]
    candidates_df = spark.createDataFrame(
        [*docs, (2, "x", "en", "a", 1)], DOCUMENTS_SCHEMA
    )
    assert rows(
        manifest.versions(candidates_df.withColumns(colliding_cols)),
        "doc_id",
        "leaf",
        "verified",
    ) == [
        *((doc[0], leaf_of(doc), True) for doc in docs),
        (2, None, False),
    ]


def test_handles_empty_input_and_rejects_invalid_layouts(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert build_manifest(empty_df).root() is None
    assert audit_documents(empty_df, empty_df).count() == 0
    for layout_kwargs in ({"fan_out": 1}, {"block_height": 0}, {"block_height": 20}):
        with pytest.raises(ValueError):
            TreeLayout(**layout_kwargs)
