"""Test spelling groups against a brute-force all-pairs comparison, using synthetic words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from ledgerlake.llm import spelling
from ledgerlake.llm.pivotal import select_min_cost_disjoint_grams
from ledgerlake.llm.spelling import SpellingSearch, group_spellings, extract_words
from tests.compare import rows
from tests.llm.corpus import make_texts_df


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def expected_groups(counts, neighbour_pairs, min_ratio=10):
    neighbours = {word: [] for word in counts}
    corrections = {}
    for a, b in neighbour_pairs:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best and counts[best] >= min_ratio * counts[word]:
            corrections[word] = best

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def brute_force_groups(counts, min_ratio=10):
    pairs = (pair for pair in combinations(counts, 2) if is_one_edit_apart(*pair))
    return expected_groups(counts, pairs, min_ratio)


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.select(explode(array_repeat("word", "n")).alias("word"))


def test_pivots_are_min_cost_disjoint_bigrams():
    costs = np.random.default_rng(0).integers(1, 9, (300, 7)).astype(float)
    for count in (2, 3):
        choices = [c for c in combinations(range(7), count) if min(np.diff(c)) > 1]
        for row, positions in zip(
            costs, select_min_cost_disjoint_grams(costs, count).T
        ):
            assert tuple(positions) in choices
            assert row[positions].sum() == min(
                row[list(choice)].sum() for choice in choices
            )


@pytest.mark.parametrize("alphabet", ["ab", "aaaabcdé", "aš😀"])
def test_dense_vocabulary_with_repeated_bigrams_and_ties_matches_brute_force(
    spark, alphabet
):
    rng = random.Random(alphabet)
    words = ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(1200)]
    counts = {word: rng.choice([1, 1, 1, 2, 4, 8, 16, 32]) for word in words}
    config = SpellingSearch(min_length=4, min_count=1, min_ratio=2)
    assert rows(
        group_spellings(make_occurrences_df(spark, counts), config)
    ) == brute_force_groups(counts, 2)


def test_large_posting_list_splits_into_bounded_cells_without_losing_matches(
    spark, monkeypatch
):
    original_tally = spelling.tally_near_words

    def tally_with_size_check(cell, order):
        assert (len(cell) - 2) * cell["width"][0].as_py() <= 1000
        return original_tally(cell, order)

    monkeypatch.setattr(spelling, "tally_near_words", tally_with_size_check)
    words = [
        "pre" + "".join(suffix)
        for size in (7, 8)
        for suffix in product("xy", repeat=size)
    ]
    counts = {word: 2 + 20 * (n % 7 == 0) for n, word in enumerate(words)}
    result_df = group_spellings(
        make_occurrences_df(spark, counts), SpellingSearch(cell_chars=1000)
    )
    assert rows(result_df) == brute_force_groups(counts)


@pytest.mark.usefixtures("as_if_large")
def test_resolves_correction_chains_to_root_and_ignores_rare_or_short_words(spark):
    chain = {"a" * 7 + "b" * step: 2 * 3**step for step in range(7)}
    ignored = {"aaaaaa": 100, "aaaaaac": 1, None: 5, "": 5}
    result_df = group_spellings(
        make_occurrences_df(spark, chain | ignored), SpellingSearch(min_ratio=3)
    )
    assert rows(result_df) == brute_force_groups(chain, 3)
    assert set(rows(result_df, "root")) == {("aaaaaaabbbbbb",)}


def test_handles_edge_case_texts_long_words_and_column_collisions(spark):
    long_word = "".join(random.Random(0).choices("abc", k=200_000))
    texts = [
        None,
        "",
        "ÉCOLIERS,Écoliers9écoliers short ŠŠŠŠŠŠŠŠ",
        f"{long_word} {long_word[:-1]}",
    ] * 2
    docs_df = make_texts_df(spark, texts).withColumns(
        dict.fromkeys(["word", "n"], lit("x"))
    )
    words_df = extract_words(docs_df).withColumns(
        dict.fromkeys(["n", "form", "gram"], lit("x"))
    )
    counts = Counter({"Écoliers": 4, "écoliers": 2, long_word: 2, long_word[:-1]: 2})
    assert rows(group_spellings(words_df)) == brute_force_groups(counts)
    assert group_spellings(words_df.limit(0)).count() == 0


@pytest.mark.parametrize("setting", [{"min_length": 3}, {"min_ratio": 1}])
def test_rejects_settings_allowing_too_few_pivots_or_cyclic_corrections(setting):
    with pytest.raises(ValueError):
        SpellingSearch(**setting)
