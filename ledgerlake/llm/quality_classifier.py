"""Line-level quality classifier trained on document-level labels.

See :mod:`~ledgerlake.llm.chain_crf` for the model. Training uses a bounded sample of the labelled
documents, and scoring is a single pass over the texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    size,
    split,
    transform,
    xxhash64,
)

from ledgerlake.llm.chain_crf import Chain, minimize
from ledgerlake.llm.columns import let, with_struct_fields
from ledgerlake.llm.kernels import Kernel, apply_kernel, to_list_array, sizes_to_offsets
from ledgerlake.llm.line_features import FEATURES, LineFeatureExtractor, LineBatch
from ledgerlake.operators.ranking import deduplicate
from ledgerlake.sources.storage import scratch_space

_FEATURES_TYPE = "struct<features:array<float>,lengths:array<double>>"
_PREDICTION_TYPE = (
    "struct<lines:array<struct<number:int,good:double>>,good_share:double,score:double>"
)
# Initial intercept and slope, chosen so that the score roughly tracks the good share.
_DEFAULT_CALIBRATION = np.array([-2.0, 4.0])
_DECIMALS = 9


@dataclass(frozen=True)
class QualityClassifier:
    """CRF weights, plus the calibration intercept and slope that map good shares to log odds."""

    weights: np.ndarray
    calibration: np.ndarray

    def scorer(self) -> Kernel:
        """Return a kernel that computes each text's line predictions, good share and score."""
        extractor = LineFeatureExtractor()

        def predict(texts: pa.Array) -> pa.StructArray:
            lines, line_numbers = extractor.read(texts)
            chain = Chain(lines)
            probs = chain.marginals(self.weights)
            shares = chain.good_shares(probs)
            scores = _calibrated_probabilities(self.calibration, shares) * (
                lines.counts > 0
            )
            # Round for determinism: the last digits depend on a text's position in the batch.
            probs, shares, scores = (
                np.round(arr, _DECIMALS) for arr in (probs, shares, scores)
            )
            predictions = pa.StructArray.from_arrays(
                [np.int32(line_numbers), probs], ["number", "good"]
            )
            return pa.StructArray.from_arrays(
                [
                    to_list_array(sizes_to_offsets(lines.counts), predictions),
                    shares,
                    scores,
                ],
                ["lines", "good_share", "score"],
            )

        return predict


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = 10_000,
    max_lines: int = 200_000,
    penalty: float = 0.1,
    steps: int = 100,
) -> QualityClassifier:
    """Train a classifier on the documents that ``labels`` marks 1 (good) or 0 (bad).

    Samples the ``max_documents`` labelled ids with the smallest hashes. If the sample exceeds
    ``max_lines`` lines in total, the documents with the most lines are dropped. Only line features
    are collected to the driver. Ids are used to join the labels and are not model features.

    Null ids, other label values and texts without words are ignored. Duplicate ids count once, as
    bad if their labels conflict. With no training data, every text with words scores 0.5.
    """
    join_key = col(id_column).alias("id")
    sample = (
        labels.select(join_key, col(label).cast("double").alias("label"))
        .filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_documents)
    )
    labelled = docs.select(join_key, col(text).alias("text")).join(
        broadcast(sample), "id"
    )
    lines, is_good = _collect_training_lines(labelled, max_lines)

    chain = Chain(lines)
    initial_weights = np.zeros((len(FEATURES) + 1, 4))
    weights = minimize(
        lambda params: chain.loss(params, is_good), initial_weights, penalty, steps
    )
    shares = chain.good_shares(chain.marginals(weights))

    def calibration_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = params[0] + params[1] * shares
        residuals = _calibrated_probabilities(params, shares) - is_good
        loss = np.logaddexp(0, np.where(is_good, -log_odds, log_odds)).sum()
        return loss, np.array([residuals.sum(), residuals @ shares])

    calibration = minimize(calibration_loss, _DEFAULT_CALIBRATION, penalty, steps)
    return QualityClassifier(weights, calibration)


def classify_quality(
    docs: DataFrame, classifier: QualityClassifier, text: str = "text"
) -> DataFrame:
    """Add the ``lines``, ``good_share`` and ``score`` prediction columns for each text.

    ``lines`` lists every line containing a word, with its zero-based ``number`` and its probability
    of being ``good``. ``good_share`` is the length-weighted mean of those probabilities, and
    ``score`` is the calibrated probability of label 1 given that share.

    Null, empty and blank texts get no lines and a share and score of 0. Texts are never truncated,
    and identical texts get identical results. All rows and columns are preserved without a shuffle,
    and empty input produces empty output.
    """
    prediction = apply_kernel(
        docs.sparkSession, classifier.scorer, col(text), _PREDICTION_TYPE
    )
    return with_struct_fields(docs, prediction)


def keep_good_lines(text: Column, lines: Column, min_chance: float = 0.5) -> Column:
    """Filter the text to the ``lines`` whose ``good`` probability is at least ``min_chance``."""
    line_numbers = F.filter(lines, lambda line: line["good"] >= min_chance)["number"]
    good_lines = let(
        split(text, "\n"),
        lambda all_lines: transform(line_numbers, lambda i: all_lines[i]),
    )
    return array_join(good_lines, "\n")


def _calibrated_probabilities(
    calibration: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(calibration[0] + calibration[1] * shares)))


def _make_feature_kernel() -> Kernel:
    extractor = LineFeatureExtractor()

    def extract_features(texts: pa.Array) -> pa.StructArray:
        lines, _ = extractor.read(texts)
        offsets = sizes_to_offsets(lines.counts)
        features = to_list_array(offsets * len(FEATURES), lines.features.ravel())
        return pa.StructArray.from_arrays(
            [features, to_list_array(offsets, lines.lengths)], ["features", "lengths"]
        )

    return extract_features


def _collect_training_lines(
    labelled: DataFrame, max_lines: int
) -> tuple[LineBatch, np.ndarray]:
    """Collect features for up to ``max_lines`` lines and each document's label, ordered by id."""
    spark = labelled.sparkSession
    n_lines = size("lengths")
    features_col = apply_kernel(
        spark, _make_feature_kernel, col("text"), _FEATURES_TYPE
    ).alias("measured")
    features_df = labelled.select(
        "id", "label", xxhash64("text").alias("content"), features_col
    )
    with scratch_space(spark) as scratch:
        features_df = deduplicate(features_df, ["id"], ["content"]).select(
            "id", "label", "measured.*"
        )
        features_df = scratch.keep(features_df.filter(n_lines > 0))
        line_counts = np.sort(features_df.select(n_lines).toArrow()[0].to_numpy())
        doc_limit = int(
            np.searchsorted(np.cumsum(line_counts), max_lines, side="right")
        )
        table = (
            features_df.orderBy(n_lines, "id").limit(doc_limit).toArrow().sort_by("id")
        )
    features, lengths = (
        table[name].combine_chunks() for name in ("features", "lengths")
    )
    lines = LineBatch(
        features.flatten().to_numpy().reshape(-1, len(FEATURES)),
        lengths.flatten().to_numpy(),
        lengths.value_lengths().to_numpy(),
    )
    return lines, table["label"].to_numpy() == 1
