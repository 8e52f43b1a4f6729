"""Predefined corpus jobs. Each takes a session and a source directory and returns a DataFrame.

The directory contains the Parquet tables ``documents``, ``labels``, ``pages``, ``conversations``
and ``embeddings``, each a file or directory with a ``.parquet`` suffix. A job requires only the
tables that it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, crc32, lit, struct, when

from ledgerlake.llm import warc
from ledgerlake.llm.chat import audit_examples, format_conversations
from ledgerlake.llm.language import identify_language, train_language_model
from ledgerlake.llm.licenses import scan_licenses
from ledgerlake.llm.merkle import build_manifest, proof_digest
from ledgerlake.llm.mixing import Mixture, plan_mixture, repeating_weights
from ledgerlake.llm.near_duplicates import NearDuplicateConfig, group_near_duplicates
from ledgerlake.llm.neighbours import find_nearest_neighbours
from ledgerlake.llm.pieces import Vocabulary
from ledgerlake.llm.quality import score_quality
from ledgerlake.llm.quality_classifier import classify_quality, train_quality_classifier
from ledgerlake.llm.tokenization import encode_pieces
from ledgerlake.llm.urls import ALLOW, BLOCK, apply_url_rules
from ledgerlake.sources.storage import scratch_space

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
MIXTURE = Mixture(repeating_weights(3, 1, 2), total=1.5, max_epochs=2)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table at ``<source>/<name>.parquet``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and use digests to verify that the turns and loss mask round-trip."""
    return audit_examples(format_conversations(turns))


def classify_urls(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, source, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose three-word shingles have a similarity of at least 0.85."""
    config = NearDuplicateConfig(shingle_words=3, threshold=0.85)
    return group_near_duplicates(read_table(spark, source, "documents"), config)


def verify_archive_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each page's capture.

    Size and digest describe the stored payload. Revisit records use the original's payload.
    """
    with scratch_space(spark) as scratch:
        archive_dir = (scratch / "archives").path
        warc.write_archives(read_table(spark, source, "pages"), archive_dir)
        captures = warc.assemble_captures(
            warc.read_records(spark, archive_dir, with_payload=False)
        )
    response_fields = ("record_type", "refers_to", "payload_bytes", "payload_digest")
    projected = captures.select(
        "capture_id",
        warc.get_field_value(col("metadata"), warc.PAGE_ID)
        .cast("long")
        .alias("page_id"),
        struct(*(f"response.{name}" for name in response_fields)).alias("response"),
        col("request.start_line").alias("request_line"),
    )
    is_revisit = col("response.record_type") == "revisit"
    return warc.resolve_revisits(projected, ["page_id", "response"]).select(
        "page_id",
        "original.response.payload_bytes",
        "original.response.payload_digest",
        "response.record_type",
        when(is_revisit, col("original.page_id")).alias("refers_to"),
        "request_line",
    )


def evaluate_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's main quality signals, probability of being good and ``kept`` flag."""
    return score_quality(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        "failed_rules",
    )


def detect_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license notices and the most restrictive terms among them."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses", "terms", "findings")


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``ids`` and whether its text round-trips."""
    encoded = encode_pieces(docs.select("doc_id", "text"), Vocabulary(model_path))
    n_tokens = coalesce(array_size("ids"), lit(0)).cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def tokenize_documents(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document with a SentencePiece model and verify the result by decoding it."""
    return encode_and_verify(read_table(spark, source, "documents"), model_path)


def plan_source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words ``MIXTURE`` takes from each document."""
    plan = plan_mixture(read_table(spark, source, "documents"), MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def find_embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    embeddings = read_table(spark, source, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )


def predict_languages(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Predict each document's language, with a quarter ``held_out`` of training for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, source, "documents")
    model = train_language_model(docs.filter(~held_out), Vocabulary(model_path))
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def audit_documents(originals: DataFrame, copies: DataFrame) -> DataFrame:
    """Build a Merkle manifest of ``originals`` and check whether each copy is unchanged."""
    return (
        build_manifest(originals)
        .versions(copies)
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            proof_digest(col("proof")).alias("proof_sha256"),
            col("new_root").alias("folded_root"),
            "verified",
            array_size("copied").alias("copied_nodes"),
        )
    )


def score_document_quality(
    spark: SparkSession, source: str, min_score: float = 0.3
) -> DataFrame:
    """Score each document's quality, with a fifth ``held_out`` of training for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    labels = read_table(spark, source, "labels").filter(~held_out)
    return classify_quality(docs, train_quality_classifier(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= min_score).cast("int").alias("predicted"),
        "good_share",
    )
