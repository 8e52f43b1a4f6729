"""Quality filtering by weak supervision, using only native Spark expressions.

Each rule is a labeling function that votes good or bad, or abstains. Rule accuracies are estimated
from vote agreement across the whole corpus, and documents are filtered on their posterior
probability of being good. A single unreliable rule therefore cannot override all the others to
reject a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from ledgerlake.llm.columns import row_as_struct
from ledgerlake.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from ledgerlake.llm.text_signals import text_signals
from ledgerlake.sources.storage import materialize

# The model is fitted on one count per vote pattern. Twelve rules produce at most this many patterns.
MAX_PATTERNS = 3**12

# Hard filter: documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class Rule:
    """A labeling function with two SQL conditions on the text signals. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the vote expression. ``bad`` takes precedence if both conditions hold."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", "n_words >= 50", "n_words < 20"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words) BETWEEN 3.5 AND 7.5",
        "try_divide(word_chars, n_words) NOT BETWEEN 3 AND 10",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters > 0.9 * word_chars", "n_letters < 0.7 * word_chars"),
    Rule(
        "letterless_words",
        "n_letterless_words < 0.1 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    Rule("capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.5 * n_letters"),
    Rule("mark_runs", "n_mark_runs < 0.02 * n_words", "n_mark_runs > 0.1 * n_words"),
    Rule("echoes", "n_echo_words < 0.05 * n_words", "n_echo_words > 0.2 * n_words"),
    Rule(
        "vocabulary",
        "n_distinct_words > pow(n_words, 0.88)",
        "n_distinct_words < least(pow(n_words, 0.8), 5 * sqrt(n_words))",
    ),
    Rule(
        "repeated_passages",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_lines > 2 AND n_dup_lines < 0.1 * n_lines",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines > 0.8 * n_lines",
        "n_ended_lines < 0.2 * n_lines",
    ),
)


def score_quality(
    docs: DataFrame,
    keep_columns: Sequence[str] = ("doc_id",),
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Score each document, returning ``keep_columns``, the text signals and the quality columns.

    The quality columns are ``votes``, ``failed_rules``, ``quality`` (the probability of being good),
    ``base_failed`` and ``kept``, which is true if the document passes the hard filter and its
    quality is at least ``min_probability``. If ``model`` is not given, one is fitted on all rows;
    use :func:`fit_quality_model` to obtain it for later batches. The texts are read once and never
    shuffled.

    A null or empty text has no words and fails the hard filter. Texts are never truncated, and
    identical texts get identical results. The output has one row per input row, so an empty input
    gives an empty result.
    """
    passthrough_struct = struct(*keep_columns).alias("row")
    signals_df = docs.select(passthrough_struct, inline(array(text_signals(col(text)))))
    votes = array(*(rule.vote() for rule in rules)).cast("array<tinyint>")
    votes_df = materialize(signals_df.withColumn("votes", votes))

    quality = (model or fit_quality_model(votes_df, rules)).posterior(col("votes"))
    rule_names = lit([rule.name for rule in rules]).cast("array<string>")
    scored_df = votes_df.withColumns(
        {
            "failed_rules": F.filter(
                rule_names, lambda _, index: col("votes")[index] == BAD
            ),
            "quality": quality,
            "base_failed": expr(BASE_FAILURE_CONDITION),
            "kept": ~expr(BASE_FAILURE_CONDITION) & (quality >= min_probability),
        }
    )
    result_columns = scored_df.columns[1:]
    passthrough_columns = [
        name
        for name in votes_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return scored_df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *result_columns
    )


def fit_quality_model(
    scored_df: DataFrame, rules: Sequence[Rule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from the ``votes`` of all rows."""
    pattern_counts = (
        scored_df.groupBy("votes").count().limit(MAX_PATTERNS + 1).collect()
    )
    if len(pattern_counts) > MAX_PATTERNS:
        raise ValueError(
            f"the rules vote in over {MAX_PATTERNS} patterns; use fewer of them"
        )
    return LabelModel.fit(
        {tuple(votes): count for votes, count in sorted(pattern_counts)}, len(rules)
    )


def drop_low_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with all columns unchanged."""
    packed_df = docs.select(
        row_as_struct(docs).alias("document"), col(text).alias("text")
    )
    scored_df = score_quality(
        packed_df, ["document"], "text", rules, min_probability, model
    )
    return scored_df.filter("kept").select("document.*")
