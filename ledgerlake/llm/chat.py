"""Format conversations as training text with a loss mask, using only native Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    floor,
    get,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from ledgerlake.llm.columns import let
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.running import with_running_totals
from ledgerlake.sources.storage import materialize

_ESCAPE_CHAR = "\\"
_SPANS_TYPE = "array<struct<start:int,length:int>>"
_PAGE_SIZE = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit turns.

    Consecutive turns with the same role form a block: the role's opener, the texts separated by
    ``joiner``, and the role's closer. For a role not in ``roles``, the role name goes between the
    first two strings of ``other_role``, and the third is the closer.

    Texts are escaped by doubling backslashes and inserting a backslash after the first character of
    each control string. This prevents marker injection and is fully reversible.
    """

    begin: str = "<s>"
    joiner: str = "[MORE]"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        for control in controls:
            if (
                len(control) < 2
                or _ESCAPE_CHAR in control
                or first_chars & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} must have two or more characters, no backslash, and no later "
                    "character with which a control string starts"
                )
            if sum(other.startswith(control) for other in controls) > 1:
                raise ValueError(f"another control string starts with {control!r}")

    @property
    def controls(self) -> list[str]:
        """All control strings."""
        markers = [marker for pair in self.roles.values() for marker in pair]
        return [self.begin, self.joiner, *self.other_role, *markers]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        escaped = replace(text, lit(_ESCAPE_CHAR), lit(_ESCAPE_CHAR * 2))
        for control in self.controls:
            escaped = replace(
                escaped, lit(control), lit(control[0] + _ESCAPE_CHAR + control[1:])
            )
        return escaped

    def opener(self, role: Column) -> Column:
        """Return the opening marker for a block of this role."""
        cases = [when(role == name, opener) for name, (opener, _) in self.roles.items()]
        prefix, suffix, _ = map(lit, self.other_role)
        return coalesce(*cases, concat(prefix, self.escape(role), suffix))

    def closer(self, role: Column) -> Column:
        """Return the closing marker for a block of this role."""
        cases = [when(role == name, closer) for name, (_, closer) in self.roles.items()]
        return coalesce(*cases, lit(self.other_role[2]))


INSTRUCT_TEMPLATE = ChatTemplate()


def unescape(text: Column) -> Column:
    """Undo :meth:`ChatTemplate.escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns one row per conversation with ``conv_id``, ``formatted`` and ``loss_spans``. Each span
    gives the 0-based ``start`` and ``length``, in code points, of a text from a trained role.
    Examples are built in parts of ``turns_per_part`` turns, which does not affect the result. For
    conversations that are too large for one row, use :func:`format_conversation_parts`.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is
    treated as empty, texts are never truncated, duplicate rows are kept as repeated turns, and rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input gives
    empty output.
    """
    parts = format_conversation_parts(turns, template, trained_roles, turns_per_part)
    length = F.length("formatted")
    window = Window.partitionBy("conv_id").orderBy("part")
    offset = (F.sum(length).over(window) - length).cast("int")
    shifted_spans = transform(
        "loss_spans", lambda s: s.withField("start", s["start"] + col("offset"))
    )
    sorted_parts = sort_array(
        collect_list(struct("part", "formatted", shifted_spans.alias("spans")))
    )
    merged = (
        parts.filter(col("n_parts") > 1)
        .withColumn("offset", offset)
        .groupBy("conv_id")
        .agg(
            array_join(sorted_parts["formatted"], "").alias("formatted"),
            flatten(sorted_parts["spans"]).alias("loss_spans"),
        )
    )
    return parts.filter(col("n_parts") == 1).select(merged.columns).unionByName(merged)


def format_conversation_parts(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Like :func:`format_conversations`, but split into parts so no task holds a whole example.

    Each row has a 0-based ``part`` index and the total ``n_parts``. Concatenating the parts gives
    exactly the full example. ``loss_spans`` are relative to the start of their own part.
    """
    turn_is_null = col("turn").isNull().alias("unnumbered")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    df = turns.select("conv_id", struct(turn_is_null, "turn", role, text).alias("said"))
    parts = (
        _assign_parts(df, turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(
            sort_array(collect_list("said")).alias("turns"),
            F.max("before").alias("before"),
        )
    )
    role_before_part = col("before")
    is_last = col("part") == col("n_parts") - 1
    segments = _build_segments(
        col("turns"), role_before_part, is_last, template, trained_roles
    )
    # Explode a single-element array so the example is evaluated once rather than once per field.
    examples = parts.withColumn(
        "example", explode(array(let(segments, _concat_segments)))
    )
    return examples.select("conv_id", "part", "n_parts", "example.*")


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``, plus a row per later part with the prior role in ``before``.

    Only conversations with more than ``turns_per_part`` turns need row numbering.
    """
    # A struct join key is null-safe, so turns with a null conv_id also match.
    keyed = df.withColumns(
        {"key": struct("conv_id"), "before": lit(None).cast("string")}
    )
    n_parts = ceil(count("*") / turns_per_part).cast("int").alias("n_parts")
    oversized = materialize(
        keyed.groupBy("key").agg(n_parts).filter(col("n_parts") > 1)
    )
    single_part_cols = {"part": lit(0), "n_parts": lit(1)}
    if oversized.isEmpty():
        return keyed.withColumns(single_part_cols)
    single_part = lookup_join(keyed, oversized, ["key"], "left_anti").withColumns(
        single_part_cols
    )
    numbered = with_running_totals(
        lookup_join(keyed, oversized, ["key"]),
        ["conv_id"],
        ["said"],
        {"number": lit(1)},
    )
    own_part, next_turn_part = (
        floor((col("number") - offset) / turns_per_part) for offset in (1, 0)
    )
    target_parts = sequence(own_part, least(next_turn_part, col("n_parts") - 1)).cast(
        "array<int>"
    )
    is_own_part = col("part") == own_part
    multi_part = numbered.withColumn("part", explode(target_parts)).withColumns(
        {
            "said": when(is_own_part, col("said")),
            "before": when(~is_own_part, col("said.role")),
        }
    )
    return single_part.unionByName(multi_part.drop("number"))


def _run_length_encode(roles: Column) -> Column:
    """Group consecutive equal roles into runs, each with a 1-based ``start`` and a ``length``."""

    def make_span(start: Column, length: Column) -> Column:
        return struct(start.alias("start"), length.alias("length"))

    def add_role(runs: Column, role: Column) -> Column:
        last = element_at(runs, -1)
        extended = make_span(last["start"], last["length"] + 1)
        return (
            when(size(runs) == 0, array(make_span(lit(1), lit(1))))
            .when(
                element_at(roles, last["start"]) == role,
                concat(F.slice(runs, 1, size(runs) - 1), array(extended)),
            )
            .otherwise(
                concat(runs, array(make_span(last["start"] + last["length"], lit(1))))
            )
        )

    return aggregate(roles, array().cast(_SPANS_TYPE), add_role)


def _build_segments(
    turns: Column,
    role_before_part: Column,
    is_last: Column,
    template: ChatTemplate,
    trained_roles: Sequence[str],
) -> Column:
    """Build marker and escaped text segments from sorted turns, flagging those in the loss mask."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def build_block(run: Column) -> Column:
        role = element_at(turns, run["start"])["role"]
        prev_role = coalesce(get(turns, run["start"] - 2)["role"], role_before_part)
        opening = (
            when(prev_role.isNull(), concat(lit(template.begin), template.opener(role)))
            .when(
                prev_role != role,
                concat(template.closer(prev_role), template.opener(role)),
            )
            .otherwise(template.joiner)
        )
        turn_segments = transform(
            F.slice(turns, run["start"], run["length"])["text"],
            lambda text, index: array(
                make_segment(when(index == 0, opening).otherwise(template.joiner)),
                make_segment(template.escape(text), role.isin(list(trained_roles))),
            ),
        )
        return flatten(turn_segments)

    closing = when(is_last, template.closer(element_at(turns, -1)["role"])).otherwise(
        ""
    )
    return concat(
        flatten(transform(let(turns["role"], _run_length_encode), build_block)),
        array(make_segment(closing)),
    )


def _concat_segments(pieces: Column) -> Column:
    """Concatenate segments into ``formatted`` text, with ``loss_spans`` for the flagged ones."""

    def accumulate(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = array(struct(acc["end"].alias("start"), length.alias("length")))
        spans = when(segment["trained"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((acc["end"] + length).alias("end"), spans.alias("spans"))

    initial = struct(lit(0).alias("end"), array().cast(_SPANS_TYPE).alias("spans"))
    return struct(
        array_join(pieces["text"], "").alias("formatted"),
        aggregate(pieces, initial, accumulate)["spans"].alias("loss_spans"),
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each original turn."""
    role_prefix, role_suffix, other_closer = template.other_role
    closers = [other_closer, *(closer for _, closer in template.roles.values())]

    def split_turns(role: Column, body: Column) -> Column:
        return transform(
            split(body, re.escape(template.joiner)),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    def parse_block(block: Column) -> Column:
        cases = [
            when(
                block.startswith(opener),
                split_turns(lit(name), _strip_prefix(opener, block)),
            )
            for name, (opener, _) in template.roles.items()
        ]
        role_and_body = split(
            _strip_prefix(role_prefix, block), re.escape(role_suffix), 2
        )
        fallback = let(
            role_and_body, lambda pair: split_turns(unescape(pair[0]), get(pair, 1))
        )
        return coalesce(*cases, fallback)

    blocks = split(
        _strip_prefix(template.begin, formatted), "|".join(map(re.escape, closers))
    )
    return flatten(transform(array_remove(blocks, ""), parse_block))


def _strip_prefix(prefix: str, text: Column) -> Column:
    return substr(text, lit(len(prefix) + 1))


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(pages: Column, span: Column) -> Column:
        first_page = floor(span["start"] / _PAGE_SIZE).cast("int")
        offset = span["start"] % _PAGE_SIZE
        n_pages = ceil((offset + span["length"]) / _PAGE_SIZE).cast("int")
        page_text = array_join(F.slice(pages, first_page + 1, n_pages), "")
        return unescape(substr(page_text, offset + 1, span["length"]))

    # substr scans from the start of the string, so split long texts into fixed-size pages first.
    paged = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)
    texts = let(
        paged,
        lambda pages: transform(loss_spans, lambda span: extract_span(pages, span)),
    )
    return array_join(texts, "")


def audit_examples(
    examples: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse each formatted conversation and return counts and SHA-256 digests of its content.

    ``turns_sha256`` covers the role, a line feed, the text and a line feed for each turn.
    ``loss_sha256`` covers the masked text.
    """
    turns = parse_turns(col("formatted"), template)
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = examples.select(
        "conv_id",
        lines.alias("lines"),
        extract_masked_text(col("formatted"), col("loss_spans")).alias("masked"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return parsed.select(
        "conv_id",
        size("lines").cast("long").alias("n_turns"),
        sha2(array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
