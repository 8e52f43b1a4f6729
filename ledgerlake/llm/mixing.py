"""Mix sources to target weights using systematic sampling.

Within a source, a running total of expected copies assigns each document an interval. All
intervals are shifted by one random offset, and a document is emitted once per integer in its
interval. This rounds each document's expected copies up or down without bias. Documents are sorted
by size, so a source's total differs from its target by at most the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerlake.llm.columns import hint_shuffle_hash, row_as_struct, words
from ledgerlake.operators.running import with_running_totals
from ledgerlake.sources.storage import scratch_space

Source = str | None
Weights = Mapping[Source, float]

# Targets are computed on the driver from one row per source, then broadcast.
MAX_SOURCES = 100_000

# Positions are exact decimals, so running totals do not depend on partitioning.
_DECIMAL_SCALE = 12
_POSITION_TYPE = f"decimal(22,{_DECIMAL_SCALE})"


@dataclass(frozen=True)
class Mixture:
    """Configuration for how much to sample from each source.

    A budget of ``total`` times the corpus word count is split between sources by ``weights``:
    either a mapping, where a missing source has weight 0, or a function that builds one from the
    sources found. Each source is capped at ``max_epochs`` epochs, and any excess is redistributed
    among the others.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    total: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return the target word count for each source, given the source sizes."""
        raw_weights = (
            self.weights(list(sizes)) if callable(self.weights) else self.weights
        )
        weights = {source: Fraction(raw_weights.get(source, 0)) for source in sizes}
        if min(self.total, self.max_epochs, *weights.values()) < 0:
            raise ValueError("weights, total and max_epochs cannot be negative")
        targets = dict.fromkeys(sizes, Fraction(0))
        remaining_words = Fraction(self.total) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        # Sources hit the epoch cap in this order, so a single pass redistributes all excess.
        for source in sorted(
            filter(weights.get, sizes), key=lambda s: sizes[s] / weights[s]
        ):
            share = remaining_words * weights[source] / remaining_weight
            targets[source] = min(share, Fraction(self.max_epochs * sizes[source]))
            remaining_words -= targets[source]
            remaining_weight -= weights[source]
        return targets


def repeating_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that cycles ``pattern`` over the sources in code point order, null last."""
    return lambda sources: dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source or "")),
            cycle(pattern),
        )
    )


def plan_mixture(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the sampling plan: each row's id, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``copies`` and ``taken`` (words sampled).

    The result is deterministic for the same rows and seed. Null is treated as its own source. A
    null or blank text has size 0 and is never sampled, and long texts are never truncated. Ties in
    size are broken by a seeded hash. Rows with the same id, source and text are sampled as one unit
    and get the same number of copies. Other columns are ignored, and empty input gives empty
    output. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    sampled = _sample_documents(docs, mixture, id_column, source, text)
    return sampled.withColumn("row", explode(sequence(lit(1), "rows"))).select(
        col("id").alias(id_column),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (col("size") * col("copies")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the mixed corpus, with each row replicated unchanged per :func:`plan_mixture`."""
    join_key = struct(*_key_columns(id_column, source, text)).alias("identity")
    keyed_docs = docs.select(join_key, row_as_struct(docs).alias("row"))
    sampled = _sample_documents(docs, mixture, id_column, source, text).filter(
        col("copies") > 0
    )
    copy_counts = sampled.select(
        struct("id", "source", "key").alias("identity"), "copies"
    )
    joined = keyed_docs.join(hint_shuffle_hash(copy_counts), "identity")
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _key_columns(id_column: str, source: str, text: str) -> list[Column]:
    return [
        col(id_column).alias("id"),
        col(source).cast("string").alias("source"),
        xxhash64(id_column, text).alias("key"),
    ]


def _sample_documents(
    docs: DataFrame, mixture: Mixture, id_column: str, source: str, text: str
) -> DataFrame:
    """Return each distinct document with its number of input ``rows`` and ``copies`` per row."""
    word_count = size(words(col(text))).cast("long").alias("size")
    doc_sizes = docs.select(*_key_columns(id_column, source, text), word_count)
    with scratch_space(docs.sparkSession) as scratch:
        distinct_docs = scratch.keep(
            doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("rows"))
        )
        rates = broadcast(_compute_sampling_rates(distinct_docs, mixture))
        with_rates = distinct_docs.join(
            rates, col("source").eqNullSafe(col("rated"))
        ).drop("rated")
        expected_copies = (
            when(col("size") > 0, col("rate")).otherwise(0).cast(_POSITION_TYPE)
        )
        # Running totals are computed in slices, so a large source never lands in a single task.
        order_by = ["size", xxhash64(lit(mixture.seed), "key"), "id"]
        with_positions = with_running_totals(
            with_rates, ["source"], order_by, {"position": expected_copies}
        )

    source_hash = pmod(xxhash64(lit(mixture.seed), "source"), lit(10**_DECIMAL_SCALE))
    offset = (
        source_hash.cast("decimal(13,0)") * lit(Decimal(1).scaleb(-_DECIMAL_SCALE))
    ).cast(_POSITION_TYPE)
    end = col("position").cast(f"decimal(32,{_DECIMAL_SCALE})") + offset
    return with_positions.withColumn(
        "copies", (floor(end) - floor(end - expected_copies)).cast("long")
    )


def _compute_sampling_rates(distinct_docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's size, target and sampling rate (expected copies per document)."""
    totals = distinct_docs.groupBy("source").agg(F.sum(col("size") * col("rows")))
    sizes = dict(totals.limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mixture takes at most {MAX_SOURCES} sources")
    rows = [
        (
            source,
            sizes[source],
            float(target),
            Decimal(target * 10**_DECIMAL_SCALE // max(sizes[source], 1)).scaleb(
                -_DECIMAL_SCALE
            ),
        )
        for source, target in mixture.targets(sizes).items()
    ]
    schema = f"rated string, source_size long, target double, rate {_POSITION_TYPE}"
    return distinct_docs.sparkSession.createDataFrame(rows, schema)
