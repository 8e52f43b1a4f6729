"""Tests for language identification: marginalization over segmentations and held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from ledgerlake.llm import language_model
from ledgerlake.llm.jobs import predict_languages, read_table
from ledgerlake.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from ledgerlake.llm.language_model import LanguageModel
from ledgerlake.llm.pieces import SPACE, Vocabulary
from tests.compare import rows
from tests.llm.corpus import collect_by_id, generate_prose, make_texts_df

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    texts = [
        (generate_prose(n, 100, language), language)
        for n in range(20)
        for language in ("en", "de")
    ]
    edge_cases = [
        (None, "fr"),
        (" ", "es"),
        (generate_prose(0), None),
        (generate_prose(0), "und"),
    ]
    return train_language_model(
        spark.createDataFrame(texts + edge_cases, LABELLED_SCHEMA), vocabulary
    )


def enumerate_segmentations(text, piece_ids, pieces):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if end == 1 or text[:end] in piece_ids:
            byte_fallback_ids = (
                pieces.index(f"<0x{byte:02X}>") for byte in text[:end].encode()
            )
            prefix_ids = (
                [piece_ids[text[:end]]]
                if text[:end] in piece_ids
                else [*byte_fallback_ids]
            )
            for suffix_ids in enumerate_segmentations(text[end:], piece_ids, pieces):
                yield prefix_ids + suffix_ids


def test_forward_backward_matches_brute_force_enumeration(vocabulary):
    log_pieces = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(vocabulary)), 2).T
    )
    model = LanguageModel(vocabulary, ("a", "b"), log_pieces)
    words = ["nations", "x", "über🦕all"]
    languages = np.array([0, 1, 1])
    weights = np.array([2, 1, 3])
    expected, counts = [], np.zeros_like(log_pieces)
    for word, language, weight in zip(words, languages, weights):
        paths = list(
            enumerate_segmentations(SPACE + word, vocabulary.ids(), vocabulary.pieces)
        )
        path_probs = np.exp([log_pieces[path].sum(axis=0) for path in paths])
        expected.append(np.log(path_probs.sum(axis=0)))
        for path, posterior in zip(
            paths, path_probs[:, language] / path_probs[:, language].sum()
        ):
            for piece, occurrences in Counter(path).items():
                counts[piece, language] += weight * posterior * occurrences
    np.testing.assert_allclose(model.log_likelihoods(pa.array(words)), expected)
    np.testing.assert_allclose(
        model.expected_counts(pa.array(words), languages, weights), counts
    )


def test_chunked_long_word_matches_single_pass(model, monkeypatch):
    words = pa.array(
        [
            generate_prose(0, 1200).replace(" ", "").replace("\n", "🦕").lower(),
            "x" * 49,
            "the",
        ]
    )

    def compute_likelihoods_and_counts():
        counts = model.expected_counts(words, np.array([1, 0, 1]), np.array([2, 1, 3]))
        return np.vstack([model.log_likelihoods(words), counts])

    single_pass = compute_likelihoods_and_counts()
    assert len(words[0].as_py()) > 5000
    for max_values in (100, 4000):
        monkeypatch.setattr(language_model, "_VALUES_AT_ONCE", max_values)
        np.testing.assert_allclose(compute_likelihoods_and_counts(), single_pass)


def test_predictions_and_scores_match_brute_force_enumeration(spark, model, vocabulary):
    texts = ["Then Einung", "enge qxz 🦕", "en"]
    piece_ids = vocabulary.ids()
    predictions = collect_by_id(identify_language(make_texts_df(spark, texts), model))
    for doc_id, text in enumerate(texts):
        likelihoods, recognized_chars = np.ones(2), 0
        for word in (SPACE + word for word in text.lower().split()):
            paths = enumerate_segmentations(word, piece_ids, vocabulary.pieces)
            word_probs = sum(
                np.exp(model.log_pieces[path].sum(axis=0)) for path in paths
            )
            odds = max(word_probs / np.exp(model.background * len(word)))
            likelihoods = likelihoods * word_probs
            recognized_chars = recognized_chars + len(word) * odds / (1 + odds)
        score = (
            likelihoods.max() / likelihoods.sum() * recognized_chars / (len(text) + 1)
        )
        assert predictions[doc_id].lang_pred == model.languages[likelihoods.argmax()]
        assert predictions[doc_id].score == pytest.approx(score, abs=1e-5)


def test_filter_drops_gibberish_and_unseen_languages_but_keeps_clean_text(
    spark, sample_source, vocabulary
):
    def retention_rate(texts_df):
        return filter_by_language(texts_df, model).count() / texts_df.count()

    docs_df, labels_df = (
        read_table(spark, sample_source("sf0.1"), n) for n in ("documents", "labels")
    )
    model = train_language_model(
        docs_df.filter("doc_id % 4 = 0 AND lang != 'fr'"), vocabulary
    )
    clean_df = docs_df.join(labels_df, "doc_id").filter(
        "doc_id % 4 != 0 AND quality = 1"
    )
    rng = random.Random(0)
    alphabets = [ascii_lowercase + " " * 5, "абвгдеклмнопрст   "] * 100
    gibberish = [
        "".join(rng.choices(letters, k=rng.randint(30, 900))) for letters in alphabets
    ]
    assert retention_rate(clean_df.filter("lang != 'fr'")) >= 0.99
    assert retention_rate(clean_df.filter("lang = 'fr'")) <= 0.05
    assert retention_rate(make_texts_df(spark, gibberish)) <= 0.05


def test_piece_probabilities_sum_to_one_per_language(model):
    assert model.languages == ("de", "en")
    np.testing.assert_allclose(np.exp(model.log_pieces).sum(axis=0), 1)


def test_handles_edge_case_and_very_long_texts(spark, model):
    mostly_german = (
        generate_prose(1, 5_000, "en") + " " + generate_prose(1, 100_000, "de")
    )
    texts = [
        None,
        "",
        "12 + 3\n",
        mostly_german,
        "schkeitung" * 30_000,
        generate_prose(99, 10).upper(),
    ]
    predictions = collect_by_id(identify_language(make_texts_df(spark, texts), model))
    assert [predictions[n].lang_pred for n in range(6)] == [
        "und",
        "und",
        "und",
        "de",
        "de",
        "en",
    ]
    assert [round(predictions[n].score) for n in range(6)] == [0, 0, 0, 1, 1, 1]


def test_tie_resolves_to_first_language_and_is_filtered_out(spark, model):
    tied_model = LanguageModel(
        model.vocabulary, ("a", "b"), model.log_pieces[:, [0, 0]]
    )
    docs_df = make_texts_df(spark, ["some words"])
    assert rows(identify_language(docs_df, tied_model), "lang_pred", "score") == [
        ("a", 0.5)
    ]
    assert filter_by_language(docs_df, tied_model).count() == 0


def test_handles_duplicates_column_name_collisions_and_empty_input(
    spark, model, vocabulary
):
    docs_df = make_texts_df(
        spark, [generate_prose(50), generate_prose(50, 50, "de"), None]
    )
    docs_df = docs_df.union(docs_df).withColumns(
        dict.fromkeys(["score", "row", "predicted"], lit("x"))
    )
    assert rows(filter_by_language(docs_df, model, wanted=["de"])) == rows(
        docs_df.filter("doc_id = 1")
    )
    assert identify_language(docs_df, model).columns == [*docs_df.columns, "lang_pred"]
    assert filter_by_language(docs_df.limit(0), model).count() == 0
    empty_model = train_language_model(
        spark.createDataFrame([], LABELLED_SCHEMA), vocabulary
    )
    assert set(rows(identify_language(docs_df, empty_model), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert filter_by_language(docs_df, empty_model).count() == 0


def test_identifies_held_out_texts_without_label_leakage(
    spark, sample_source, tmp_path
):
    docs_df = read_table(spark, sample_source("sf0.01"), "documents")
    masked_lang = expr("if(crc32(string(doc_id)) % 4 = 2, 'hidden', lang)")
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out_df = (
        predict_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    pairs = rows(held_out_df, "lang_pred", "lang")
    assert len(pairs) > 200 and sum(a == b for a, b in pairs) > 0.98 * len(pairs)


def test_uses_log_space_only_for_words_that_would_underflow(model, monkeypatch):
    words = pa.array(["the", "zq🦕" * 60, "übung"])
    lattice = model.vocabulary.lattice(
        pa.array([SPACE + word for word in words.to_pylist()])
    )
    words_per_call = []
    original_sum_paths = language_model._sum_paths
    _, expected = original_sum_paths(lattice, model._weights(lattice))

    def spy_sum_paths(lattice, weights):
        words_per_call.append(len(lattice.bounds) - 1)
        return original_sum_paths(lattice, weights)

    monkeypatch.setattr(language_model, "_sum_paths", spy_sum_paths)
    assert model.log_likelihoods(words) == pytest.approx(expected, rel=1e-12)
    assert words_per_call == [1]
