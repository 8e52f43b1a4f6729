"""Judging URLs by block and allow lists of any size, through hashed lookup expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from ledgerlake.llm.columns import ascii_lower, let, row_as_struct
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.storage import materialize, scratch_space

ALLOW, BLOCK = "allow", "block"
MAX_RULE_LENGTH = 4096

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A to Z in lower case, and the path; both empty for null or without ``://``.

    The host is all between the first ``://`` and the next ``/``, ``?`` or ``#``, and the path goes
    on from there to the next ``?`` or ``#``.
    """
    text = coalesce(url, lit(""))
    return ascii_lower(regexp_extract(text, _URL_PATTERN, 1)), regexp_extract(
        text, _URL_PATTERN, 2
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the ``rule`` that decides it and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. The longest rule wins, then the one with
    the longer host, then ``block``. Without a fitting rule, ``rule`` is null and the verdict is
    ``default``, as it is for null, empty and malformed URLs.

    Each URL is expanded into the host suffixes and path prefixes that could equal a rule. These
    are joined with four-byte hash prefixes, a table small enough to broadcast long after the rules
    are not. Only the hits go on to the join on full SHA-256 digests.

    Every input row stays, repeated ones too, and no rows give no rows. A rule without a host is
    ignored and a null path is empty. An unknown verdict or a rule longer than ``MAX_RULE_LENGTH``
    is an error.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = parse_host_and_path(col(url))
    parsed = pages.select(
        row_as_struct(pages).alias("row"), host.alias("host"), path.alias("path")
    )
    # Addresses compress so well that their stored size would pass for small; digests do not.
    parsed = parsed.withColumn("address", _digest(col("host"), col("path")))
    with scratch_space(pages.sparkSession) as scratch:
        compiled = scratch.keep(_compile_rules(rules))
        prefixes = scratch.keep(compiled.select(_prefix("digest")).distinct())
        lookups = parsed.withColumn("digest", explode(_build_lookup_keys(compiled)))
        # Copies of one URL differ in this hash of their row, by which the joins spread them.
        lookups = lookups.select(
            "address", "digest", _prefix("digest"), _salt_column(pages)
        )
        hits = lookup_join(lookups, prefixes, ["prefix"], "left_semi").drop("prefix")
        precedence = struct(F.length("rule"), "labels", "rule", "verdict")
        decided = materialize(
            lookup_join(hits, compiled, ["digest"])
            .groupBy("address")
            .agg(F.max(precedence).alias("winner"))
            .select("address", "winner.rule", "winner.verdict")
        )
    judged = lookup_join(
        parsed.select("*", _salt_column(pages)),
        decided,
        ["address"],
        "left",
        ["spread"],
    )
    row = col("row")
    for name in ("host", "path", "rule", "verdict"):
        row = row.withField(name, col(name))
    return judged.fillna({"verdict": default}).select(row.alias("row")).select("row.*")


def drop_blocked(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """The rows that :func:`judge_urls` allows, with all their columns unchanged."""
    packed = pages.select(row_as_struct(pages).alias("row"), col(url).alias("url"))
    judged = apply_url_rules(packed, rules, default=default)
    return judged.filter(col("verdict") == ALLOW).select("row.*")


def _digest(host: Column, path: Column) -> Column:
    # Neither part can hold "?", so it keeps host "a" with path "b" apart from host "ab".
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _salt_column(pages: DataFrame) -> Column:
    hashable = [col("row")[name] for name, kind in pages.dtypes if "map<" not in kind]
    return F.hash(*hashable).alias("spread")


def _prefix(digest: str) -> Column:
    return substring(digest, 1, _PREFIX_BYTES).alias("prefix")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """One row per distinct rule with its digest, its verdict and the shape of its expression."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    valid = col("verdict").isin(ALLOW, BLOCK) & (F.length(rule) <= MAX_RULE_LENGTH)
    blocks = when(valid, col("verdict") == BLOCK).otherwise(
        raise_error(concat(lit("unknown verdict or overlong rule: "), rule))
    )
    return (
        rules.filter(col("host") != "")
        .groupBy(
            _digest(host, path).alias("digest"),
            rule.alias("rule"),
            size(split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
            path.endswith("/").alias("is_folder"),
        )
        .agg(when(bool_or(blocks), BLOCK).otherwise(ALLOW).alias("verdict"))
    )


def _build_lookup_keys(compiled: DataFrame) -> Column:
    """The digests of a URL's host suffixes and path prefixes that have the shape of some rule.

    So the rules, and not the length of a URL, bound how many there are.
    """
    # Each of these sets holds numbers up to MAX_RULE_LENGTH.
    label_counts, lengths, open_lengths = compiled.agg(
        collect_set("labels"),
        collect_set("path_length"),
        collect_set(when(~col("is_folder"), col("path_length"))),
    ).first()
    host, path = col("host"), col("path")

    def could_end_at(length: Column) -> Column:
        at_slash = substr(path, length, lit(1)) == "/"
        return at_slash | (length.isin(open_lengths) & (length <= F.length(path)))

    suffixes = transform(
        lit(sorted(label_counts)).cast("array<int>"),
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    prefixes = transform(
        F.filter(lit(sorted(lengths)).cast("array<int>"), could_end_at),
        lambda length: left(path, length),
    )
    return let(
        prefixes,
        lambda paths: flatten(
            transform(
                array_distinct(suffixes),
                lambda suffix: transform(paths, lambda prefix: _digest(suffix, prefix)),
            )
        ),
    )
