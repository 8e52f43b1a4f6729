"""Language identification using one unigram model over subword pieces per language."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.llm.columns import row_as_struct, with_struct_fields
from ledgerlake.llm.kernels import apply_kernel, limit_arrow_batch_size, broadcast_model
from ledgerlake.llm.language_model import (
    PREDICTION_TYPE,
    UNDETERMINED,
    LanguageModel,
    split_lowercase_words,
    word_lengths_with_space,
)
from ledgerlake.llm.pieces import Vocabulary
from ledgerlake.sources.storage import scratch_space

# Bounds the model size: it has one parameter per piece and language and is sent to every task.
MAX_LANGUAGES = 256
# Floor on the standard deviation, so a language trained on very few words still accepts them.
_MIN_DEVIATION = 0.2


def train_language_model(
    labelled_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    label_col: str = "lang",
    n_iterations: int = 2,
    smoothing: float = 1e-3,
    tolerance: float = 3.0,
) -> LanguageModel:
    """Estimate each language's piece probabilities from all labelled texts.

    The texts are scanned once and aggregated into counts per language and word, so each
    expectation-maximisation iteration reads only the distinct words. ``smoothing`` is the
    probability mass spread uniformly over all pieces so that no text has zero probability. The
    vocabulary is not modified. A final pass sets each language's background ``tolerance`` standard
    deviations below the mean per-character log probability of its training words.

    Rows with a null or ``und`` label or with no words are ignored. If no rows remain, the model
    has no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    spark = labelled_df.sparkSession
    limit_arrow_batch_size(spark)
    texts = labelled_df.select(
        col(label_col).cast("string").alias("lang"), col(text_col).alias("text")
    )
    batch_counts = texts.filter(col("lang") != UNDETERMINED).mapInArrow(
        _count_words, "lang string, word string, count long"
    )
    with scratch_space(spark) as scratch:
        word_counts = scratch.keep(
            batch_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
        )
        lang_rows = (
            word_counts.select("lang")
            .distinct()
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"a model takes at most {MAX_LANGUAGES} languages")
        uniform = np.full((len(vocabulary), len(lang_rows)), 1 / len(vocabulary))
        model = LanguageModel(
            vocabulary, tuple(row.lang for row in lang_rows), np.log(uniform)
        )
        for _ in range(n_iterations if lang_rows else 0):
            piece_counts = word_counts.mapInArrow(
                partial(_compute_expected_counts, model), "cell long, count double"
            )
            totals = (
                piece_counts.groupBy("cell")
                .agg(F.sum("count").alias("count"))
                .toArrow()
            )
            counts = np.zeros_like(uniform)
            counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
            probs = (1 - smoothing) * counts / counts.sum(axis=0) + smoothing * uniform
            model = replace(model, log_pieces=np.log(probs))
        return _fit_background(model, word_counts, tolerance) if lang_rows else model


def _fit_background(
    model: LanguageModel, word_counts: DataFrame, tolerance: float
) -> LanguageModel:
    moments = word_counts.mapInArrow(
        partial(_compute_log_prob_moments, model), "cell long, sum double"
    )
    totals = (
        moments.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow().sort_by("cell")
    )
    n_chars, sums, sum_squares = totals["sum"].to_numpy().reshape(3, -1)
    stddev = np.sqrt(
        np.maximum(sum_squares / n_chars - (sums / n_chars) ** 2, _MIN_DEVIATION**2)
    )
    return replace(model, background=sums / n_chars - tolerance * stddev)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most probable language of each full text, and its ``score``.

    The score is that language's posterior probability under a uniform prior over the trained
    languages, multiplied by the fraction of the text that resembles any trained language. It is
    therefore low for gibberish and for unseen languages.

    Ties are broken by language name. Texts that are null or contain no letters get ``und`` with
    score 0, as do all texts if the model has no languages. Likelihoods are summed exactly for texts
    and words of any length. All rows and columns are preserved, including duplicate rows. No
    shuffle is performed, and empty input produces empty output.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    # Broadcast the predictor so each worker reuses its cached word scores across tasks.
    predictor = broadcast_model(docs.sparkSession, model.predictor())
    prediction = apply_kernel(
        docs.sparkSession, lambda: predictor.value, col(text_col), PREDICTION_TYPE
    )
    return with_struct_fields(docs, prediction)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.65,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` in a ``wanted`` language.

    By default, all of the model's languages are accepted.
    """
    packed = docs.select(
        row_as_struct(docs).alias("document"), col(text_col).alias("text")
    )
    is_wanted = col("lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    predictions = identify_language(packed, model)
    return predictions.filter(is_wanted & (col("score") >= min_score)).select(
        "document.*"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            words, _ = split_lowercase_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            distinct_words, counts = words.value_counts().flatten()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "word": distinct_words,
                    "count": counts,
                }
            )


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(model.log_pieces.shape)
    for batch in batches:
        lang_ids = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        counts += model.expected_counts(
            batch["word"], lang_ids, batch["count"].to_numpy()
        )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "count": counts.flat[flat_indices]})


def _compute_log_prob_moments(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the count, sum and sum of squares of per-character log probabilities by language."""
    moments = np.zeros((3, len(model.languages)))
    for batch in batches:
        for lang_id, language in enumerate(model.languages):
            lang_batch = batch.filter(pc.equal(batch["lang"], language))
            lang_model = LanguageModel(
                model.vocabulary, (language,), model.log_pieces[:, [lang_id]]
            )
            lengths = word_lengths_with_space(lang_batch["word"])
            char_log_probs = (
                lang_model.log_likelihoods(lang_batch["word"])[:, 0] / lengths
            )
            moments[:, lang_id] += char_log_probs ** np.arange(3)[:, None] @ (
                lengths * lang_batch["count"].to_numpy()
            )
    yield pa.record_batch({"cell": np.arange(moments.size), "sum": moments.reshape(-1)})
