"""Test the quality signals and the label model. The junk texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from ledgerlake.llm.jobs import evaluate_quality_rules, read_table
from ledgerlake.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from ledgerlake.llm.quality import (
    RULES,
    Rule,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from ledgerlake.llm.text_signals import text_signals
from tests.compare import rows
from tests.llm.corpus import (
    WORD_PATTERN,
    collect_by_id,
    generate_words,
    get_physical_plan,
    generate_prose,
    make_texts_df,
)


def reference_signals(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_echo_words": sum(a == b for a, b in zip(words, words[1:])),
        "n_letters": sum(map(str.isalpha, text or "")),
        "n_capitals": sum(map(str.isupper, text or "")),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
    }


def generate_junk_texts(seed):
    words = generate_words(seed, 60)
    return [
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:8] for _ in range(6)),
    ]


def test_signals_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "B ",
        "É",
        "😀 ",
        "| ",
        "#",
        "\n",
        "\r\n",
        "\v",
        "\xa0",
        "a b\n",
        "1 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(100)]
    texts += [
        None,
        "",
        " \t\n\n",
        "x " * 8,
        "x " * 9,
        generate_prose(1, 60_000) + "\n" + generate_prose(1, 30),
    ]
    signals_df = make_texts_df(spark, texts).select(
        "doc_id", text_signals(col("text")).alias("all")
    )
    assert "Python" not in get_physical_plan(signals_df)
    for doc_id, actual in signals_df.collect():
        expected = reference_signals(texts[doc_id])
        assert {name: actual[name] for name in expected} == expected, repr(
            texts[doc_id]
        )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    good_accuracies = [0.99, 0.97, 0.92, 0.95, 0.98]
    bad_accuracies = [0.9, 0.6, 0.8, 0.4, 0.7]
    pattern_counts = Counter()
    for _ in range(40_000):
        label, accuracies = (
            (GOOD, good_accuracies) if rng.random() < 0.7 else (BAD, bad_accuracies)
        )
        votes = [
            label if rng.random() < accuracy else -label for accuracy in accuracies
        ]
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = LabelModel.fit(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good + model.on_bad == pytest.approx(
        good_accuracies + bad_accuracies, abs=0.02
    )
    assert model.probability([ABSTAIN] * 5) == pytest.approx(model.good_share)


def test_rejects_junk_but_keeps_documents_failing_one_unreliable_rule(spark):
    clean_texts = [generate_prose(n) for n in range(300)] + [
        generate_prose(n).replace(".", "") for n in range(300, 320)
    ]
    junk_texts = [text for seed in range(15) for text in generate_junk_texts(seed)]
    scored_df = score_quality(make_texts_df(spark, clean_texts + junk_texts))
    results = collect_by_id(scored_df)
    assert [results[n].kept for n in range(380)] == [True] * 320 + [False] * 60
    assert results[300].failed_rules == ["sentence_ends"]

    model = fit_quality_model(scored_df)
    rescored = score_quality(make_texts_df(spark, junk_texts[:1]), model=model).first()
    assert (
        rescored.quality
        == pytest.approx(model.probability(rescored.votes))
        == results[320].quality
    )


@pytest.mark.parametrize("is_clean", [True, False])
def test_single_class_corpus_is_kept_or_dropped_entirely(spark, is_clean):
    texts = [
        generate_prose(n, 20 + n) if is_clean else generate_junk_texts(n)[n % 4]
        for n in range(400)
    ]
    assert drop_low_quality(make_texts_df(spark, texts)).count() == (
        400 if is_clean else 0
    )


def test_base_thresholds_are_exact_at_boundaries(spark):
    def make_text_with_repeats(n_words):
        words = generate_words(n_words, n_words - 15)
        return " ".join(words + words[:15])

    texts = [
        generate_prose(0, 19),
        generate_prose(0, 20),
        make_text_with_repeats(100),
        make_text_with_repeats(99),
        None,
        "",
    ]
    results = rows(score_quality(make_texts_df(spark, texts)), "doc_id", "base_failed")
    assert [failed for _, failed in results] == [True, False, False, True, True, True]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs_df = spark.createDataFrame(
        [(None, generate_prose(1))] * 2 + [(2, None)], "doc_id long, text string"
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["Kept", "n_words", "row", "document"], lit("x"))
    )
    assert rows(drop_low_quality(docs_df)) == rows(docs_df.filter("doc_id IS NULL"))
    scored_df = score_quality(docs_df, docs_df.columns)
    assert (
        rows(scored_df, "n_words", "kept", "row")
        == [(0, False, "x")] + [(120, True, "x")] * 2
    )
    assert drop_low_quality(docs_df.limit(0)).count() == 0


def test_predictions_agree_with_unseen_labels(spark, sample_source):
    source = sample_source("sf0.1")
    predictions_df = (
        evaluate_quality_rules(spark, source)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    labelled_df = predictions_df.join(read_table(spark, source, "labels"), "doc_id")
    keep_rate = dict(
        rows(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rate[1] > 0.995 and keep_rate[0] < 0.02


def test_sample_results_match_python_reference(spark, sample_source):
    results = collect_by_id(evaluate_quality_rules(spark, sample_source("sf0.01")))
    for doc in read_table(spark, sample_source("sf0.01"), "documents").collect():
        actual, expected = results[doc.doc_id].asDict(), reference_signals(doc.text)
        assert all(
            actual[name] == expected[name] for name in actual.keys() & expected.keys()
        )
        should_fail = (
            expected["n_words"] < 20
            or 100 * expected["n_repeat_words"] > 30 * expected["n_words"]
        )
        assert actual["base_failed"] == should_fail
        assert actual["kept"] == (not should_fail and actual["quality"] >= 0.5)


def test_custom_rule_can_extend_default_rules(spark):
    rules = [*RULES, Rule("brevity", "n_words < 100", "n_words > 100")]
    scored_df = score_quality(
        make_texts_df(spark, [generate_prose(n) for n in range(5)]), rules=rules
    )
    assert all(
        "brevity" in failed_rules for (failed_rules,) in rows(scored_df, "failed_rules")
    )
