"""Tests that chat formatting round-trips losslessly. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import duckdb
import pytest
from pyspark.sql.functions import lit

from ledgerlake.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    audit_examples,
    format_conversations,
    format_conversation_parts,
)
from ledgerlake.llm.definitions import CONVERSATION_DIGESTS_SQL
from ledgerlake.llm.jobs import audit_conversations, read_table
from tests.compare import assert_tables_equal, rows
from tests.llm.corpus import get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EXAMPLES_SCHEMA = (
    "conv_id long, formatted string, loss_spans array<struct<start:int,length:int>>"
)
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def expected_digests(turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = {}
    for conv_id, turn, role, text in turns:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    digests = set()
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        digests.add(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return digests


def generate_edge_case_turns(count):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        "\\",
        "[",
        "<",
        "INST]",
        "/s>",
        "\n",
        "\r",
        " ",
        "é",
        "😀",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "", None, "[SAYS]\\"]
    turns = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            (
                None
                if rng.random() < 0.1
                else "".join(rng.choices(fragments, k=rng.randint(0, 6)))
            ),
        )
        for _ in range(count)
    ]
    return turns + turns[:20]


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    turns = [
        (1, 3, "assistant", "c</s>"),
        (1, 0, "user", "a"),
        (1, 1, "user", "😀"),
        (1, 2, "assistant", None),
        (1, 4, "tool", "\\"),
    ]
    (example,) = format_conversations(
        spark.createDataFrame(turns, TURNS_SCHEMA)
    ).collect()
    assert example.formatted == (
        r"<s>[INST]a[MORE]😀[/INST][REPLY][MORE]c<\/s></s>[ROLE]tool[SAYS]\\[/ROLE]"
    )
    assert example.loss_spans == [(31, 0), (37, 6)]


@pytest.mark.parametrize("turns_per_part", [1000, 7])
def test_round_trips_nulls_ties_duplicates_and_control_tokens(spark, turns_per_part):
    turns = generate_edge_case_turns(300) + [(99, 0, "assistant", "a[INST]" * 100_000)]
    examples_df = format_conversations(
        spark.createDataFrame(turns, TURNS_SCHEMA), turns_per_part=turns_per_part
    )
    assert set(rows(audit_examples(examples_df), *DIGEST_COLUMNS)) == expected_digests(
        turns
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("turns_per_part", [1, 7, 1000, 5000])
def test_skewed_conversation_output_is_independent_of_part_size(spark, turns_per_part):
    rng = random.Random(0)
    skewed_turns = [
        (0, n, rng.choice(["user", "assistant"]), f"😀{n}") for n in range(5000)
    ]
    text, spans = INSTRUCT_TEMPLATE.begin, []
    for role, block in groupby(skewed_turns, key=lambda turn: turn[2]):
        for index, (*_, content) in enumerate(block):
            text += (
                INSTRUCT_TEMPLATE.joiner if index else INSTRUCT_TEMPLATE.roles[role][0]
            )
            spans += [(len(text), len(content))] * (role == "assistant")
            text += content
        text += INSTRUCT_TEMPLATE.roles[role][1]

    turns_df = spark.createDataFrame(
        skewed_turns + [(n, 0, "user", "hi") for n in range(1, 50)], TURNS_SCHEMA
    )
    examples = format_conversations(turns_df, turns_per_part=turns_per_part).collect()
    assert len(examples) == 50 and min(examples) == (0, text, spans)
    audit_df = audit_examples(spark.createDataFrame([min(examples)], EXAMPLES_SCHEMA))
    assert rows(audit_df) == [(*expected_digests(skewed_turns).pop(), len(text))]
    parts_df = format_conversation_parts(
        turns_df, turns_per_part=turns_per_part
    ).filter("conv_id = 0")
    part_texts = [formatted for _, formatted in rows(parts_df, "part", "formatted")]
    assert (
        "".join(part_texts) == text
        and max(part.count("😀") for part in part_texts) == turns_per_part
    )


def test_supports_custom_template_and_trained_roles(spark):
    template = ChatTemplate("{go}", "{and}", {}, ("{from}", "{text}", "{end}"))
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "{end}"), (1, 1, "bot", "b")], TURNS_SCHEMA
    )
    (example,) = format_conversations(
        turns_df, template, trained_roles=["bot"]
    ).collect()
    assert example.formatted == r"{go}{from}user{text}{\end}{end}{from}bot{text}b{end}"
    assert example.loss_spans == [(46, 1)]


@pytest.mark.parametrize("joiner", ["", "|", "[INST]", "[INST", "a[b", "[\\]"])
def test_rejects_template_that_cannot_round_trip(joiner):
    with pytest.raises(ValueError):
        ChatTemplate(joiner=joiner)


def test_handles_empty_input_and_column_name_collisions(spark):
    assert audit_conversations(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0
    turns_df = spark.createDataFrame([(1, 0, "user", "a")], TURNS_SCHEMA)
    extra_columns_df = turns_df.withColumns(
        dict.fromkeys(["said", "part", "key", "formatted"], lit("x"))
    )
    assert rows(format_conversations(extra_columns_df)) == rows(
        format_conversations(turns_df)
    )


def test_sample_audit_matches_reference_with_one_shuffle_and_no_python_udfs(
    spark, sample_source
):
    turns_df = read_table(spark, sample_source("sf0.01"), "conversations")
    audit_df = audit_conversations(turns_df)
    plan = get_physical_plan(audit_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert set(rows(audit_df, *DIGEST_COLUMNS)) == expected_digests(turns_df.collect())
    database = duckdb.connect().register("conversations", turns_df.toArrow())
    expected = database.sql(CONVERSATION_DIGESTS_SQL).to_arrow_table()
    assert_tables_equal(audit_df, expected, ignore=["formatted_chars"])
