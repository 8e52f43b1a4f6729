"""Group rare spellings with frequent words at edit distance 1.

Each distinct word is indexed by the bigrams of its prefix (see :mod:`~ledgerlake.llm.pivotal`).
A task processes one *cell* of that index: it matches pivots against prefixes, verifies the
candidates and returns per-word aggregates rather than pairs. Oversized cells are split by the
character range containing the edit. Near words are identical outside it, so no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    explode,
    left,
    lit,
    regexp_extract_all,
    right,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerlake.llm.columns import ascii_lower, hint_shuffle_hash
from ledgerlake.llm.kernels import apply_kernel, limit_arrow_batch_size, broadcast_model
from ledgerlake.llm.pivotal import (
    NUM_GRAM_CODES,
    PREFIX_GRAMS,
    SIGNATURE_TYPE,
    GramOrder,
    count_grams,
    tally_near_words,
)
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.storage import WorkFolder, materialize, scratch_space

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7

# Bigram, length of the longer word, edit range bounds, and hash of the characters outside the range.
_CELL_KEY = ["gram", "width", "low", "high", "outside"]


@dataclass(frozen=True)
class SpellingSearch:
    """Thresholds for eligible words, and the minimum frequency ratio of a canonical form to a word.

    ``cell_chars`` limits the number of characters compared per task. It does not affect results.
    """

    min_length: int = MIN_LENGTH
    min_count: int = 2
    min_ratio: int = 10
    cell_chars: int = 1 << 20

    def __post_init__(self) -> None:
        if self.min_length <= PREFIX_GRAMS or self.min_ratio <= 1:
            raise ValueError(
                "words need four or more characters, and a form must be more frequent"
            )


def extract_words(
    docs: DataFrame,
    keep_columns: Sequence[str] = ("doc_id",),
    text: str = "text",
    letters: str = LATIN_LETTERS,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Explode each text into one row per maximal run of at least ``min_length`` letters.

    The ``word`` column holds the run with ASCII letters lowercased. Null and empty texts produce no
    rows, and duplicate input rows produce duplicate words.
    """
    matches = regexp_extract_all(text, lit(f"{letters}{{{min_length},}}+"), 0)
    words = docs.select(*keep_columns, explode(matches).alias("word"))
    return words.withColumn("word", ascii_lower(col("word")))


def group_spellings(
    occurrences: DataFrame,
    search: SpellingSearch = SpellingSearch(),
    word: str = "word",
) -> DataFrame:
    """Aggregate occurrences into one row per word that meets the length and count thresholds.

    Two such words are near if they differ by one inserted, deleted or substituted code point.
    Returns the ``word``, its count ``n`` and its number of near words ``n_near``. The canonical
    ``form``, with count ``form_n``, is the most frequent near word if that is at least ``min_ratio``
    times as frequent as the word, and null otherwise. ``root`` is the end of the chain of forms.

    Ties go to the smallest word in code point order. Null and empty words are dropped, and long
    words are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    all_words = occurrences.select(col(word).alias("word"))
    word_counts = all_words.groupBy("word").agg(count("*").alias("n"))
    # Use one predicate on the count so the length check is not pushed down to every occurrence.
    is_eligible = (
        when(col("n") >= search.min_count, F.length("word")) >= search.min_length
    )
    with scratch_space(occurrences.sparkSession) as scratch:
        words = scratch.keep(word_counts.filter(is_eligible))
        has_form = col("nearest_n") >= search.min_ratio * col("n")
        word_forms = scratch.keep(
            words.join(
                hint_shuffle_hash(_find_near_words(words, search, scratch)),
                "word",
                "left",
            ).select(
                "word",
                when(has_form, col("nearest")).alias("form"),
                "n",
                zeroifnull("n_near").alias("n_near"),
                when(has_form, col("nearest_n")).alias("form_n"),
            )
        )
        with_roots = lookup_join(
            word_forms,
            hint_shuffle_hash(_resolve_roots(word_forms, scratch)),
            ["form"],
            "left",
        )
        root = coalesce("root", "form", "word").alias("root")
        return materialize(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def _build_gram_order(words: DataFrame) -> GramOrder:
    """Order bigrams by frequency, collecting at most ``NUM_GRAM_CODES`` counts to the driver."""

    def count_batch_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_grams(batch["word"])
            yield pa.record_batch(
                {"code": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    limit_arrow_batch_size(words.sparkSession)
    partial_counts = words.select("word").mapInArrow(
        count_batch_grams, "code long, count long"
    )
    totals = partial_counts.groupBy("code").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(NUM_GRAM_CODES, np.int64)
    counts[totals["code"].to_numpy()] = totals["count"].to_numpy()
    return GramOrder(counts)


def _find_near_words(
    words: DataFrame, search: SpellingSearch, scratch: WorkFolder
) -> DataFrame:
    """Return ``n_near``, ``nearest`` and ``nearest_n`` for each word that has a near word."""
    spark = words.sparkSession
    gram_order = broadcast_model(spark, _build_gram_order(words))
    signature = apply_kernel(
        spark, lambda: gram_order.value.signatures, col("word"), SIGNATURE_TYPE
    )
    signatures = scratch.keep(
        words.withColumn("signed", signature).select("word", "n", "signed.*")
    )
    length = F.length("word")
    entries = (
        signatures.withColumn("gram", explode(array_distinct("prefix")))
        .withColumn("width", explode(array(length, length + 1)))
        .withColumns(
            {"last_rank": array_max("prefix"), "low": lit(0), "high": col("width")}
        )
        .drop("prefix")
    )
    partial_stats = (
        _split_oversized_cells(entries, search.cell_chars, scratch)
        .groupBy(*_CELL_KEY)
        .applyInArrow(
            lambda cell: tally_near_words(cell, gram_order.value),
            "word string, n_near long, nearest string, nearest_n long",
        )
    )
    return partial_stats.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(struct(-col("nearest_n"), "nearest"))["nearest"].alias("nearest"),
        F.max("nearest_n").alias("nearest_n"),
    )


def _split_oversized_cells(
    entries: DataFrame, cell_chars: int, scratch: WorkFolder
) -> DataFrame:
    """Bisect each oversized cell's edit range until it fits or the alphabet bounds its size."""
    word, width, low, high = map(col, ("word", "width", "low", "high"))
    midpoint = ((low + high) / 2).cast("int")
    halves = array(array(low, midpoint), array(midpoint, high))
    is_oversized = ((col("count") - 2) * width > cell_chars) & (high - low > 1)
    completed_dfs = []
    while True:
        outside_hash = xxhash64(left(word, low), right(word, width - high))
        entries = entries.withColumn("outside", outside_hash)
        oversized_keys = scratch.keep(
            entries.groupBy(*_CELL_KEY).count().filter(is_oversized).drop("count")
        )
        if oversized_keys.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, entries)
        completed_dfs.append(
            lookup_join(entries, oversized_keys, _CELL_KEY, "left_anti")
        )
        entries = scratch.keep(
            lookup_join(entries, oversized_keys, _CELL_KEY, "left_semi")
            .withColumn("half", explode(halves))
            .withColumns({"low": col("half")[0], "high": col("half")[1]})
            .drop("half")
        )


def _resolve_roots(word_forms: DataFrame, scratch: WorkFolder) -> DataFrame:
    """Use pointer jumping to resolve the ``root`` of each ``form`` that has a form of its own.

    Chains are short because each link multiplies the word count by at least ``min_ratio``.
    """
    pointers = word_forms.select("word", "form").dropna().toDF("form", "root")
    forms = word_forms.select("form").dropna().distinct()
    pointers = scratch.keep(
        pointers.join(hint_shuffle_hash(forms), "form", "left_semi")
    )
    while True:
        next_hops = hint_shuffle_hash(pointers.toDF("root", "further"))
        two_hops = scratch.keep(lookup_join(pointers, next_hops, ["root"], "left"))
        if two_hops.dropna().isEmpty():
            return pointers
        pointers = two_hops.select("form", coalesce("further", "root").alias("root"))
