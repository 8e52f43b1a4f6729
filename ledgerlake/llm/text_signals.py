"""Document-level counts used by the quality rules, computed with native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    get,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlake.llm.columns import let, one_based_indices, words

REPEAT_WINDOW = 8

# Signals computed as regex match counts.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_ended_lines": r"[.!?…。！？][\"')»”]?[ \t\r]*+(?:\n|\z)",
}
_NO_LETTER = r"[^\s\p{L}\p{M}]"


def text_signals(text: Column) -> Column:
    """Return a struct of text statistics, all 0 for a null or empty text.

    ``n_words``, ``n_distinct_words``; ``word_chars``: code points in words; ``n_letters``,
    ``n_capitals``; ``n_symbols``: characters in ``#*$%&|<>``; ``n_letterless_words``;
    ``n_mark_runs``: non-letter runs with repeated punctuation, such as ``!!``; ``n_echo_words``:
    words equal to the previous word; ``n_repeat_words``: words covered by a repeated 8-gram;
    ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    ``n_ended_lines``: lines ending in terminal punctuation.
    """

    def compute_signals(parsed: Column) -> Column:
        body, tokens, lines, gaps = (
            parsed[name] for name in ("body", "words", "lines", "gaps")
        )
        word_chars = length(concat_ws("", tokens))
        repeated_punctuation = F.filter(gaps, lambda gap: gap.rlike(r"([^\s\d./-])\1"))
        signals = {
            "n_words": size(tokens),
            "word_chars": word_chars,
            "n_letters": word_chars - length(replace(concat_ws("", gaps), lit(" "))),
            "n_letterless_words": regexp_count(
                concat_ws("\n", gaps), lit(r" \S++(?= )")
            ),
            "n_mark_runs": size(repeated_punctuation),
            "n_distinct_words": size(array_distinct(tokens)),
            "n_echo_words": _count_consecutive_repeats(tokens),
            "n_repeat_words": _count_repeated_ngram_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        } | {
            name: regexp_count(body, lit(pattern))
            for name, pattern in _PATTERNS.items()
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    def parse_text(tokens: Column) -> Column:
        body = coalesce(text, lit(""))
        padded = concat(lit(" "), concat_ws(" ", tokens), lit(" "))
        return struct(
            body.alias("body"),
            tokens.alias("words"),
            F.filter(split(body, "\n"), lambda line: _has_word(line)).alias("lines"),
            # Non-letter runs, excluding single spaces: a short array that holds all punctuation.
            regexp_extract_all(
                padded, lit(rf" ?{_NO_LETTER}[^\p{{L}}\p{{M}}]*+"), 0
            ).alias("gaps"),
        )

    return let(let(words(text), parse_text), compute_signals)


def _has_word(line: Column) -> Column:
    return ltrim(line, lit(" \t\v\f\r")) != ""


def _count_consecutive_repeats(tokens: Column) -> Column:
    return size(F.filter(tokens, lambda word, index: word == get(tokens, index - 1)))


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by a repeated n-gram, including its first occurrence.

    Most texts have no repeated n-gram, which a distinct count of hashes confirms cheaply. Only the
    remaining texts have their n-grams sorted and compared exactly.
    """

    def ngram_at(start: Column) -> Column:
        return F.slice(tokens, start, REPEAT_WINDOW)

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            matches = (
                get(sorted_ngrams, index + offset)["words"] == entry["words"]
                for offset in (-1, 1)
            )
            return next(matches) | next(matches)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    n_ngrams = size(tokens) - (REPEAT_WINDOW - 1)
    starts = one_based_indices(n_ngrams)
    hashes = transform(starts, lambda start: xxhash64(ngram_at(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", ngram_at(start)).alias("words"), start.alias("start")
        ),
    )
    exact_count = let(
        let(sort_array(ngrams), find_repeated_starts), count_covered_words
    )
    return when(size(array_distinct(hashes)) >= n_ngrams, 0).otherwise(exact_count)
