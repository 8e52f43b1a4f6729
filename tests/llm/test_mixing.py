"""Test that source mixing meets its targets and is unbiased and deterministic."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from math import ceil, floor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, xxhash64

from ledgerlake.llm.jobs import MIXTURE, plan_source_mixture
from ledgerlake.llm.mixing import Mixture, mix_sources, plan_mixture, repeating_weights
from tests.compare import rows

DOCS_SCHEMA = "doc_id long, source string, text string"


def skewed_docs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["a", "B", "é", "", None]
    docs = [
        (n, rng.choice(sources), "w " * rng.choice([0, 1, 5, 5, 40, 300]))
        for n in range(2000)
    ]
    docs += [(-1, "blank", None), (-2, "blank", " \n"), (-3, "hot", "w\v" * 200_000)]
    return spark.createDataFrame(docs, DOCS_SCHEMA)


def assert_meets_targets(plan_df):
    by_source = {}
    for row in plan_df.collect():
        by_source.setdefault(row.source, []).append(row)
    for docs in by_source.values():
        target = docs[0].target
        total = docs[0].source_size
        assert total == sum(doc.size for doc in docs)
        assert abs(sum(doc.taken for doc in docs) - target) <= max(
            doc.size for doc in docs
        )
        for doc in docs:
            assert doc.copies in (
                (floor(target / total), ceil(target / total)) if doc.size else (0,)
            )
            assert doc.taken == doc.copies * doc.size <= 2 * doc.size


def test_targets_are_capped_and_excess_is_redistributed():
    assert repeating_weights(3, 1, 2)([None, "a", "é", "B"]) == {
        "B": 3,
        "a": 1,
        "é": 2,
        None: 3,
    }
    # Source a is capped at 20 of the 1,500 words. Redistributing its excess pushes source c
    # from 500 past its own cap of 600.
    assert MIXTURE.targets({"a": 10, "b": 690, "c": 300}) == {
        "a": 20,
        "b": 880,
        "c": 600,
    }
    assert Mixture({"a": 1}, total=9).targets({"a": 10, "b": 5}) == {"a": 40, "b": 0}
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1}).targets({"a": 1})


@pytest.mark.usefixtures("as_if_large")
def test_skewed_source_meets_target_regardless_of_partitioning(spark):
    docs_df = skewed_docs(spark)
    plan_df = plan_mixture(docs_df, MIXTURE)
    assert_meets_targets(plan_df)
    assert rows(plan_mixture(docs_df.repartition(3), MIXTURE)) == rows(plan_df)
    output_counts = Counter(
        doc_id for (doc_id,) in rows(mix_sources(docs_df, MIXTURE), "doc_id")
    )
    assert output_counts == Counter(dict(rows(plan_df, "doc_id", "copies")))
    assert rows(plan_mixture(docs_df, replace(MIXTURE, seed=1))) != rows(plan_df)


def test_sampling_rate_is_independent_of_document_size(spark):
    docs = [(size, f"s{n}", "w " * size) for n in range(1500) for size in (1, 2, 7)]
    plan_df = plan_mixture(
        spark.createDataFrame(docs, DOCS_SCHEMA),
        Mixture(repeating_weights(1), total=0.3),
    )
    sampling_rates = rows(plan_df.groupBy("size").agg(avg("copies")))
    assert [rate for _, rate in sampling_rates] == pytest.approx([0.3] * 3, abs=0.04)


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", "x y")] * 2 + [(None, None, "z"), (3, "a", None)], DOCS_SCHEMA
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["size", "copies", "row", "identity"], lit("x"))
    )
    two_epochs = Mixture(repeating_weights(1), total=2, max_epochs=2)
    assert rows(plan_mixture(docs_df, two_epochs), "doc_id", "taken") == [
        (None, 2),
        (1, 4),
        (1, 4),
        (3, 0),
    ]
    non_null_df = docs_df.filter("text IS NOT NULL")
    assert rows(mix_sources(docs_df, two_epochs)) == rows(
        non_null_df.union(non_null_df)
    )
    assert mix_sources(docs_df.limit(0), two_epochs).count() == 0


def test_sample_sources_meet_their_targets(spark, sample_source):
    plan_df = plan_source_mixture(spark, sample_source("sf0.01"))
    assert_meets_targets(plan_df)
    sources_df = plan_df.select("source", "target", "source_size").distinct()
    assert sources_df.agg(F.sum("target") / F.sum("source_size")).first()[
        0
    ] == pytest.approx(1.5)


def test_copies_match_systematic_sampling_per_source(spark):
    docs_df = skewed_docs(spark)
    seed = lit(MIXTURE.seed)
    hash_cols = [xxhash64(seed, xxhash64("doc_id", "text")), xxhash64(seed, "source")]
    records = [
        (
            len((text or "").split()),
            tie_break,
            doc_id,
            source,
            Fraction(source_hash % 10**12, 10**12),
        )
        for doc_id, source, text, tie_break, source_hash in docs_df.select(
            "*", *hash_cols
        ).collect()
    ]
    sizes, positions, expected = Counter(), {}, []
    for size, _, _, source, _ in records:
        sizes[source] += size
    targets = MIXTURE.targets(sizes)
    for size, _, doc_id, source, offset in sorted(records):
        start = positions.get(source, offset)
        positions[source] = start + (
            Fraction(targets[source]) / sizes[source] if size else 0
        )
        expected.append((doc_id, floor(positions[source]) - floor(start)))
    assert rows(plan_mixture(docs_df, MIXTURE), "doc_id", "copies") == sorted(expected)
