"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from ledgerlake.llm import near_duplicates as search_module
from ledgerlake.llm.jobs import find_near_duplicates, read_table
from ledgerlake.llm.minhash import LshBanding, random_bits, hash_shingles, signatures
from ledgerlake.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from ledgerlake.llm.prefix_filter import build_prefix_lists
from ledgerlake.llm.union_find import MEMBERSHIP_SCHEMA, merge_groups
from ledgerlake.sources.storage import scratch_space
from tests.compare import rows
from tests.llm.corpus import WORD_PATTERN, generate_words, generate_prose, make_texts_df


def shingles(text, width):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[i : i + width]) for i in starts}


def brute_force_clusters(docs, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    clusters = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations([doc_id for doc_id in sets if sets[doc_id]], 2):
        min_size, max_size = sorted([len(sets[a]), len(sets[b])])
        if clusters[a] != clusters[b] and 2 * min_size >= max_size:
            overlap = len(sets[a] & sets[b])
            if overlap and Fraction(overlap, min_size + max_size - overlap) >= Fraction(
                str(threshold)
            ):
                low, high = sorted([clusters[a], clusters[b]])
                clusters = {
                    doc_id: low if label == high else label
                    for doc_id, label in clusters.items()
                }
    return sorted((n, len(sets[n]), clusters[n], clusters[n] == n) for n in sets)


def generate_near_duplicates(seed, count, max_edits, length=100):
    """Return copies of one text, each with up to `max_edits` words replaced by "x" or "y"."""
    rng, copies = random.Random(seed), []
    for _ in range(count):
        words = generate_words(seed, length)
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(length)] = rng.choice(["x", "y"])
        copies.append(" ".join(words))
    return copies


def generate_templated_pages(count, choices, length=100):
    """Return pages generated from one five-slot template, along with each page's slot values."""
    rng = random.Random(count)
    template = generate_words("form", length)
    pages = []
    slot_values = [[rng.randrange(choices) for _ in range(5)] for _ in range(count)]
    for page_values in slot_values:
        words = list(template)
        words[10:85:15] = [
            f"slot{slot}value{value}" for slot, value in enumerate(page_values)
        ]
        pages.append(" ".join(words))
    return pages, slot_values


def reference_signature(elements, length):
    """Compute a signature using the published algorithm, without early stopping."""
    signature = [length << 32] * length
    bits_by_rank = [random_bits(elements, rank).tolist() for rank in range(length)]
    for element_idx in range(len(elements)):
        slots = list(range(length))
        for rank in range(length):
            bits = bits_by_rank[rank][element_idx]
            swap_idx = rank + ((bits >> 32) * (length - rank) >> 31)
            slots[rank], slots[swap_idx] = slots[swap_idx], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], (rank << 32) + (bits & 0xFFFFFFFF)
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([1, 0, 3, 40, 17_000, 2])
    elements = np.random.default_rng(0).integers(0, 2**64, sizes.sum(), np.uint64)
    expected = [
        reference_signature(part, 24)
        for part in np.split(elements, np.cumsum(sizes)[:-1])
    ]
    assert signatures(elements, sizes, 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_independent_hashes():
    unions = np.random.default_rng(1).integers(0, 2**64, (2000, 40), np.uint64)
    left, right = (
        signatures(subset.reshape(-1), np.full(2000, 30), 128)
        for subset in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_pairs_at_threshold_share_an_lsh_band():
    banding = LshBanding.for_threshold(0.85, 1e-6)
    unions = np.random.default_rng(2).integers(0, 2**64, (3000, 20), np.uint64)
    full_keys = banding.keys(unions.reshape(-1), np.full(3000, 20))
    subset_keys = banding.keys(unions[:, :17].reshape(-1), np.full(3000, 17))
    assert (full_keys == subset_keys).any(axis=1).all()


def test_shingling_normalizes_only_ascii_whitespace_and_case():
    texts = ["a\vb\fC\r\nd", "a b c d", "a\xa0b\x1cc\x85d", "É b c", "é b c", " ", None]
    hashes, sizes = hash_shingles(pa.array(texts), 3)
    assert sizes.tolist() == [2, 2, 1, 1, 1, 0, 0]
    assert len(set(hashes)) == 5


def test_handles_edge_case_texts_and_pair_at_threshold(spark):
    words = [f"w{n}" for n in range(22)]
    long_text = generate_prose("long", 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one  two",
        "two one",
        "a a a a",
        "a a a",
    ]
    texts += [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        long_text,
        f"{long_text} x",
    ]
    result_df = group_near_duplicates(
        make_texts_df(spark, texts), NearDuplicateConfig(3, 0.85)
    )
    assert rows(result_df) == brute_force_clusters(enumerate(texts), 3, 0.85)
    assert [row[2] for row in rows(result_df)[11:]] == [11, 11, 13, 14, 14]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("width, threshold", [(3, 0.85), (5, 0.8)])
def test_splitting_skewed_group_into_small_cells_preserves_clusters(
    spark, width, threshold
):
    texts = (
        generate_near_duplicates(1, 250, 5)
        + generate_near_duplicates(2, 40, 3)
        + [generate_prose(n) for n in range(60)]
    )
    chain_words = generate_words("chain", 400)
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)] + [
        generate_prose(0)
    ] * 100
    random.Random(0).shuffle(texts)
    config = NearDuplicateConfig(width, threshold, cell_bytes=2048)
    result_df = group_near_duplicates(make_texts_df(spark, texts), config)
    assert rows(result_df) == brute_force_clusters(enumerate(texts), width, threshold)


@pytest.mark.parametrize("own_words", [1, 14])
def test_verification_scales_linearly_for_near_duplicates_and_templated_pages(
    spark, monkeypatch, own_words
):
    row_counts = []
    original_verify = search_module._verify

    def spy_verify(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(search_module, "_verify", spy_verify)
    template = " ".join(generate_words("template", 70))
    texts = [
        template + "".join(f" own{n}x{k}" for k in range(own_words))
        for n in range(6000)
    ]
    result_df = group_near_duplicates(
        make_texts_df(spark, texts), NearDuplicateConfig(3, 0.85)
    )
    assert result_df.filter("kept").count() == (1 if own_words == 1 else 6000)
    assert sum(row_counts) < 3 * 6000


def test_tiled_row_count_scales_linearly_with_templated_near_misses(spark, monkeypatch):
    tiled_counts = []
    original_verify = search_module._verify

    def spy_verify(candidates_df, cell_cols, config):
        if "low" in cell_cols:
            tiled_counts.append(candidates_df.count())
        return original_verify(candidates_df, cell_cols, config)

    monkeypatch.setattr(search_module, "_verify", spy_verify)
    for count in (4000, 8000):
        pages, slot_values = generate_templated_pages(count, choices=300)
        result_df = group_near_duplicates(
            make_texts_df(spark, pages), NearDuplicateConfig(3, 0.85)
        )
        # Each slot appears in 3 of 98 shingles, so two pages are similar if three slots match.
        clusters, first_seen = np.arange(count), {}
        for page_id, page_values in enumerate(slot_values):
            for slots in combinations(enumerate(page_values), 3):
                low, high = sorted(
                    clusters[[page_id, first_seen.setdefault(slots, page_id)]]
                )
                clusters[clusters == high] = low
        assert rows(result_df, "doc_id", "component_id") == list(
            enumerate(clusters.tolist())
        )
    assert tiled_counts[1] < 2.2 * tiled_counts[0] and tiled_counts[1] < 4 * 8000


@pytest.mark.parametrize(
    "width, threshold", [(1, Fraction(1, 2)), (3, Fraction(17, 20))]
)
def test_similar_sets_of_varying_sizes_share_a_prefix_list(spark, width, threshold):
    rng = random.Random(0)
    texts = (
        generate_near_duplicates(3, 100, 4)
        + generate_templated_pages(100, choices=4)[0]
    )
    texts = [" ".join(text.split()[: rng.randint(40, 100)]) for text in texts]
    sets = [shingles(text, width) for text in texts]
    keys = rng.sample(range(2**62), len(texts))
    members_df = spark.createDataFrame(
        [
            (
                0,
                min(map(len, sets)),
                key % 7,
                key,
                text,
                len(text),
                len(shingle_set),
                key,
            )
            for key, text, shingle_set in zip(keys, texts, sets)
        ],
        "anchor long, smallest long, cell long, key long, text string, n_bytes int,"
        " n_shingles long, node long",
    )
    prefix_lists = {key: set() for key in keys}
    with scratch_space(spark) as scratch:
        for entry in build_prefix_lists(
            members_df, width, threshold, scratch
        ).collect():
            prefix_lists[entry.key].add(entry.passage)
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in combinations(zip(keys, sets), 2)
        if len(left & right) >= threshold * len(left | right)
    ]
    assert len(similar_pairs) > 100 and all(
        prefix_lists[a] & prefix_lists[b] for a, b in similar_pairs
    )


def test_cells_are_sized_by_bytes_for_long_repetitive_texts(spark, monkeypatch):
    max_cell_bytes = []
    original_verify = search_module._verify

    def spy_verify(candidates_df, cell_cols, config):
        sizes_df = candidates_df.groupBy(cell_cols).agg(
            F.sum(octet_length("text")).alias("bytes")
        )
        max_cell_bytes.append(sizes_df.agg(F.max("bytes")).first()[0])
        return original_verify(candidates_df, cell_cols, config)

    monkeypatch.setattr(search_module, "_verify", spy_verify)
    texts = [f"{generate_prose('refrain', 60)} " * 100 + f"own{n}" for n in range(120)]
    config = NearDuplicateConfig(cell_bytes=100_000)
    assert (
        group_near_duplicates(make_texts_df(spark, texts), config)
        .filter("kept")
        .count()
        == 1
    )
    assert (
        max_cell_bytes[0] <= 2 * 100_000 + 2 * len(texts[0])
        and max_cell_bytes[1] is None
    )


@pytest.mark.usefixtures("as_if_large")
def test_long_chain_of_groups_merges_into_one_component(spark):
    members = [(node + step, node) for node in range(300) for step in (0, 1)]
    members += [(-5, -5), (900, -5)]
    with scratch_space(spark) as scratch:
        merged = rows(
            merge_groups(spark.createDataFrame(members, MEMBERSHIP_SCHEMA), scratch)
        )
    assert merged == [(-5, -5), *((node, 0) for node in range(301)), (900, -5)]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    dup_text = generate_prose(1)
    unique_text = generate_prose(2)
    docs_df = spark.createDataFrame(
        [
            (3, dup_text),
            (3, dup_text),
            (4, dup_text),
            (4, dup_text),
            (None, dup_text),
            (None, dup_text),
            (5, unique_text),
        ],
        "doc_id long, text string",
    ).withColumns(dict.fromkeys(["id", "key", "kept", "row", "node"], lit("x")))
    assert rows(group_near_duplicates(docs_df), "doc_id", "component_id", "kept") == (
        [(None, None, True)] * 2
        + [(3, 3, True)] * 2
        + [(4, 3, False)] * 2
        + [(5, 5, True)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "kept") == [
        (None, "x"),
        (None, "x"),
        (3, "x"),
        (5, "x"),
    ]
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize(("words", "most_shuffled"), [(1 << 20, 100), (1, 300)])
def test_saturated_filter_shuffles_more_rows_without_changing_result(
    spark, monkeypatch, words, most_shuffled
):
    texts = [generate_prose(seed) for seed in range(250)] + [
        generate_prose(seed) + " more" for seed in range(50)
    ]
    shuffled_counts = []
    original_split = search_module.split_by_keys

    def spy_split(*args):
        candidates_df, unmatched_df = original_split(*args)
        shuffled_counts.append(candidates_df.count())
        return candidates_df, unmatched_df

    monkeypatch.setattr(search_module, "split_by_keys", spy_split)
    deduped_df = drop_near_duplicates(
        make_texts_df(spark, texts), NearDuplicateConfig(filter_words=words)
    )
    assert rows(deduped_df) == list(enumerate(texts[:250]))
    assert (
        len(shuffled_counts) == 2
        and 50 <= min(shuffled_counts) <= max(shuffled_counts) <= most_shuffled
    )


def test_sample_clusters_match_brute_force(spark, sample_source):
    docs = rows(
        read_table(spark, sample_source("sf0.01"), "documents"), "doc_id", "text"
    )
    assert rows(
        find_near_duplicates(spark, sample_source("sf0.01"))
    ) == brute_force_clusters(docs, 3, 0.85)
