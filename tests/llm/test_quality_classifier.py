"""Test line classifier training, and inference against brute force. The junk text is synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from ledgerlake.llm import quality_classifier
from ledgerlake.llm.chain_crf import Chain
from ledgerlake.llm.jobs import score_document_quality, read_table
from ledgerlake.llm.line_features import FEATURES, LineFeatureExtractor
from ledgerlake.llm.quality_classifier import (
    QualityClassifier,
    classify_quality,
    keep_good_lines,
    train_quality_classifier,
)
from tests.compare import rows
from tests.llm.corpus import (
    collect_by_id,
    generate_words,
    get_physical_plan,
    generate_prose,
    make_texts_df,
)

LABELS_SCHEMA = "doc_id long, quality int"
WEIGHTS = np.random.default_rng(0).normal(size=(len(FEATURES) + 1, 4))


def generate_junk_text(seed, n_lines=4):
    return "\n".join(
        "### ".join(generate_words((seed, line), 25)).upper() for line in range(n_lines)
    )


SHORT_TEXTS = [
    generate_prose(1, 30),
    f"{generate_prose(2, 90)}\n\n{generate_junk_text(2, 3)}\n12 | 13",
    "a\nb b\n \nc.",
]


@pytest.fixture(scope="module")
def training(spark):
    docs_df = make_texts_df(
        spark,
        [generate_prose(n) if n % 2 else generate_junk_text(n) for n in range(60)]
        + [None, " "],
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (3, 7),
        (5, 1),
        (60, 1),
        (61, 1),
        (999, 0),
    ]
    return docs_df.union(docs_df), spark.createDataFrame(
        [(n, n % 2) for n in range(60)] + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(training):
    return train_quality_classifier(*training)


def brute_force_marginals(text):
    """Return each line's marginal probability of being good by enumerating all labellings."""
    inputs = [
        np.array([1, *line])
        for line in LineFeatureExtractor().read(pa.array([text]))[0].features
    ]
    labellings = np.array(list(product([0, 1], repeat=len(inputs))))
    scores = np.zeros(len(labellings))
    for i, features in enumerate(inputs):
        scores += labellings[:, i] * (features @ WEIGHTS[:, 0])
        if i > 0:
            feature_diff = np.array([1, *np.abs(features - inputs[i - 1])[1:]])
            scores += labellings[:, i] * (inputs[i - 1] @ WEIGHTS[:, 1])
            scores += labellings[:, i - 1] * (features @ WEIGHTS[:, 2])
            scores += (labellings[:, i] == labellings[:, i - 1]) * (
                feature_diff @ WEIGHTS[:, 3]
            )
    return np.exp(scores) @ labellings / np.exp(scores).sum()


def test_marginals_and_scores_match_brute_force(spark):
    model = QualityClassifier(WEIGHTS, np.array([-1.0, 3.0]))
    results = collect_by_id(
        classify_quality(make_texts_df(spark, SHORT_TEXTS).coalesce(1), model)
    )
    for doc_id, text in enumerate(SHORT_TEXTS):
        lengths = [len("".join(line.split())) for line in text.split("\n")]
        marginals = brute_force_marginals(text)
        good_share = np.average(
            marginals, weights=[length for length in lengths if length]
        )
        assert [line.number for line in results[doc_id].lines] == np.flatnonzero(
            lengths
        ).tolist()
        assert [line.good for line in results[doc_id].lines] == pytest.approx(
            marginals, abs=1e-6
        )
        assert results[doc_id].score == pytest.approx(
            1 / (1 + np.exp(1 - 3 * good_share)), abs=1e-6
        )


def test_gradient_matches_finite_differences():
    chain = Chain(LineFeatureExtractor().read(pa.array(SHORT_TEXTS))[0])
    labels = np.array([1, 0, 1])
    weights = WEIGHTS / 3
    expected = np.zeros_like(WEIGHTS)
    for idx in np.ndindex(weights.shape):
        step = np.zeros_like(weights)
        step[idx] = 1e-5
        loss_plus, loss_minus = (
            chain.loss(weights + delta, labels)[0] for delta in (step, -step)
        )
        expected[idx] = (loss_plus - loss_minus) / 2e-5
    np.testing.assert_allclose(chain.loss(weights, labels)[1], expected, atol=1e-6)


def test_repetition_features_respect_line_and_document_boundaries():
    lines, _ = LineFeatureExtractor().read(pa.array(["a b c a\na b c a", "a b c c"]))
    features = dict(zip(FEATURES, lines.features.T.tolist()))
    assert features["echoed_words"] == [0, 0, 0.25]
    assert features["repeated_words"] == [0.25, 0.25, 0.25]
    assert features["repeated_phrases"] == [0, 0.5, 0]


def test_detects_bad_lines_inside_good_document(spark, classifier):
    docs_df = make_texts_df(
        spark,
        [
            f"{generate_prose(100, 150)}\n{generate_junk_text(100)}\n{generate_prose(101, 150)}"
        ],
    )
    scored_df = classify_quality(docs_df, classifier)
    cleaned = scored_df.select(
        keep_good_lines(col("text"), col("lines")), "good_share"
    ).first()
    assert (
        cleaned[0] == f"{generate_prose(100, 150)}\n{generate_prose(101, 150)}"
        and 0.5 < cleaned[1] < 0.8
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_handles_blank_and_long_texts_duplicates_and_column_collisions(
    spark, classifier
):
    text_with_junk_tail = f"{generate_prose(7, 3000)}\n{generate_junk_text(7, 20_000)}"
    texts = [
        None,
        "",
        " \n\t\n",
        text_with_junk_tail,
        generate_prose(8, 30_000),
        generate_prose(9),
        generate_prose(9),
    ]
    docs_df = make_texts_df(spark, texts).withColumns(
        dict.fromkeys(["score", "row"], lit("x"))
    )
    scored_df = classify_quality(docs_df, classifier)
    scores = [score for _, score in rows(scored_df, "doc_id", "score")]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] < 0.3 < scores[4]
        and scores[5] == scores[6] > 0.9
    )
    assert scored_df.columns == [*docs_df.columns, "lines", "good_share"]
    assert classify_quality(docs_df.limit(0), classifier).count() == 0


def test_training_sample_respects_document_and_line_limits(training, monkeypatch):
    line_counts = []
    monkeypatch.setattr(
        quality_classifier, "Chain", lambda x: line_counts.append(x.counts) or Chain(x)
    )
    train_quality_classifier(*training, max_documents=20)
    train_quality_classifier(*training, max_lines=42)
    assert 17 <= len(line_counts[0]) <= 20 and line_counts[1].tolist() == [4] * 10


def test_training_without_labels_gives_neutral_scores(spark, training):
    docs_df, labels_df = training
    untrained_model = train_quality_classifier(docs_df, labels_df.limit(0))
    assert set(rows(classify_quality(docs_df, untrained_model), "score")) == {
        (0,),
        (0.5,),
    }


def test_flipped_held_out_labels_do_not_leak_into_training(
    spark, sample_source, tmp_path
):
    docs_df, labels_df = (
        read_table(spark, sample_source("sf0.1"), n) for n in ("documents", "labels")
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    held_out_df = (
        score_document_quality(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate = dict(rows(held_out_df.groupBy("quality").agg(avg("predicted"))))
    assert positive_rate[1] > 0.98 and positive_rate[0] < 0.1
