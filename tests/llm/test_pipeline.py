"""Test each stage of the corpus pipeline. All documents, including the junk, are synthetic."""

from __future__ import annotations

import codecs
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from ledgerlake.llm.jobs import MIXTURE
from ledgerlake.llm.mixing import plan_mixture
from ledgerlake.sources.storage import materialize
from tests.compare import rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_words, generate_prose

CLEAN_DOCS = [
    (n, generate_prose(n, 200, language), language, f"s{n % 3}", 0)
    for n, language in enumerate(["en", "de"] * 30)
]
PLANTED_DOCS = [
    (100, CLEAN_DOCS[0][1], "en", "s0", 0),
    (101, CLEAN_DOCS[2][1] + " More.", "en", "s1", 0),
    (102, " | ".join(generate_words(0, 80)), "en", "s2", 0),
    (103, None, None, None, None),
    (104, generate_prose(104), None, None, None),
    (105, codecs.encode(generate_prose(105), "rot13"), None, "s0", 0),
]
EDGE_CASE_DOCS = [
    (None,) * 5,
    (200, "", "en", "", 0),
    (201, generate_prose(201, 40_000), "en", "s0", 0),
    CLEAN_DOCS[1],
]


def collect_doc_ids(df):
    return [doc_id for (doc_id,) in rows(df, "doc_id")]


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, tmp_path):
    docs_df = spark.createDataFrame(CLEAN_DOCS + PLANTED_DOCS, DOCUMENTS_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    results = [docs_df]
    for _, stage in STAGES[:-1]:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
        assert results[-1].dtypes == docs_df.dtypes
    _, quality_filtered_df, language_filtered_df, deduped_df, mixed_df = results
    assert collect_doc_ids(quality_filtered_df) == [*range(60), 100, 101, 104, 105]
    assert collect_doc_ids(language_filtered_df) == [*range(60), 100, 101, 104]
    assert collect_doc_ids(deduped_df) == [*range(60), 104]
    copies = rows(plan_mixture(deduped_df, MIXTURE), "doc_id", "copies")
    assert collect_doc_ids(mixed_df) == [
        doc_id for doc_id, count in copies for _ in range(count)
    ]

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    tokens_df = run(spark, str(tmp_path))
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert collect_doc_ids(
        tokens_df.filter("round_trip AND n_tokens > 0")
    ) == collect_doc_ids(mixed_df)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", {1: 2, 201: 1, 200: 0, None: 0}),
        ("language_id", {1: 2, 201: 1, 200: 0, None: 0}),
        ("near_dedup", {1: 1, 201: 1, 200: 1, None: 1}),
        ("source_mixing", {1: 4, 200: 0, None: 0}),
        ("sentencepiece", {1: 2, 201: 1, 200: 1, None: 1}),
    ],
)
def test_stage_handles_edge_case_rows_and_column_collisions(spark, name, expected):
    colliding_cols = dict.fromkeys(
        ["id", "ids", "row", "kept", "score", "size"], lit("x")
    )
    docs_df = spark.createDataFrame(
        CLEAN_DOCS + EDGE_CASE_DOCS, DOCUMENTS_SCHEMA
    ).withColumns(colliding_cols)
    result_df = dict(STAGES)[name](spark, docs_df, "")
    result_ids = collect_doc_ids(result_df)
    assert {doc_id: result_ids.count(doc_id) for doc_id in expected} == expected
    assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run(spark, str(tmp_path)).count() == 0
