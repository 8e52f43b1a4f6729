"""Five-stage pipeline that turns raw documents into the token ids of a training mixture.

Each stage takes the session, the previous stage's output, and the source directory. All but the
last return rows with the ``documents`` schema. Every stage processes texts without truncation,
passes extra columns through regardless of their names, and returns empty output for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.jobs import MIXTURE, encode_and_verify, read_table
from ledgerlake.llm.language import filter_by_language, train_language_model
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.near_duplicates import drop_near_duplicates
from ledgerlake.llm.pieces import Vocabulary
from ledgerlake.llm.quality import drop_low_quality
from ledgerlake.sources.storage import (
    WorkFolder,
    materialize_and_clean_up,
    get_scratch_root,
    scratch_space,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    The model is trained on the input documents. Gibberish, other languages and texts without
    letters are dropped. Documents with a null ``lang`` are classified like any other, and duplicate
    rows get the same result. If no document has a ``lang``, all are dropped.
    """
    return filter_by_language(docs, train_language_model(docs, Vocabulary()))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each cluster.

    Documents are matched on five-word shingles with a similarity threshold of 0.8. Duplicate rows
    are kept once. Documents without words or without an id never match another document.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source matches its target weight.

    A null source is treated as a separate source. Documents without words are dropped.
    """
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids; null text yields null."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input yields empty output.

    Each stage's output is materialized as Parquet in shared scratch space, so losing an executor
    does not recompute earlier stages. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch_space(spark) as scratch:
        output_dirs = [scratch] * (len(STAGES) - 1) + [
            WorkFolder(get_scratch_root(spark), "tokens")
        ]
        for (_, stage), output_dir in zip(STAGES, output_dirs):
            docs = materialize_and_clean_up(
                output_dir, partial(stage, spark, docs, sf_dir)
            )
    return docs
