"""Tests that the max-plus scan matches SentencePiece token IDs regardless of text chunking."""

from __future__ import annotations

import random
import struct
from functools import reduce
from itertools import product as all_choices

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerlake.llm.jobs import tokenize_documents, read_table
from ledgerlake.llm.kernels import CachedWordKernel
from ledgerlake.llm.max_plus import ViterbiSearch, find_boundary_states, product
from ledgerlake.llm.piece_codec import Decoder, Encoder
from ledgerlake.llm.pieces import CONTROL, NORMAL, UNKNOWN, Vocabulary
from ledgerlake.llm.tokenization import decode_pieces, encode_pieces
from tests.compare import rows
from tests.llm.corpus import collect_by_id, generate_prose, make_texts_df

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "    ",
    "a",
    "aa",
    "-",
    "==",
    "the",
    "tion",
    "\n",
    "\r",
    ";",
    "é",
    "漢",
    "🦕",
    "<s>",
]
TEXT_STRATEGY = st.one_of(
    st.text(max_size=40),
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(ViterbiSearch(vocabulary))


@pytest.fixture(scope="module")
def library(vocabulary):
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)


def encode_in_chunks(encoder, text, chunk_chars):
    chunks = [tuple(chunk.values()) for chunk in encoder.cut(text, chunk_chars)]
    if not chunks:
        return []
    states = find_boundary_states([encoder.transfer_matrix(*chunk) for chunk in chunks])
    paths = [
        encoder.backtrace(*chunk, *bounds)
        for chunk, *bounds in zip(chunks, states, states[1:])
    ]
    return np.concatenate(paths).tolist()


@settings(deadline=None, max_examples=150)
@given(TEXT_STRATEGY, st.sampled_from([1, 3, 7, 20, 50]))
def test_whole_and_chunked_encoding_match_sentencepiece(
    encoder, library, text, chunk_chars
):
    assert encoder.encode(pa.array([text])).to_pylist() == [library.encode(text)]
    assert encode_in_chunks(encoder, text, chunk_chars) == library.encode(text)


def test_random_piece_sequences_match_sentencepiece(encoder, library, vocabulary):
    rng = random.Random(0)
    pieces = list(vocabulary.ids())
    texts = ["".join(rng.choices(pieces, k=5)) for _ in range(5000)]
    texts += [char * length for char in " a-=*" for length in range(1, 70)]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("score_levels", [2**13, 2])
@pytest.mark.parametrize("across_words", [True, False])
def test_unigram_model_matches_sentencepiece(tmp_path, score_levels, across_words):
    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    # Hand-built model without byte pieces. With few score levels, its paths often tie.
    rng = random.Random(0)
    piece_texts = {"".join(rng.choices("ab▁", k=rng.randint(1, 4))) for _ in range(60)}
    piece_texts = {
        piece for piece in piece_texts if across_words or "▁" not in piece[1:]
    }
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [
        (piece, -rng.randint(1, score_levels) / 2**10, NORMAL)
        for piece in sorted(piece_texts)
    ]
    model = b"".join(
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for piece, score, piece_type in pieces
    )
    (tmp_path / "unigram.model").write_bytes(model)
    unigram_encoder = Encoder(ViterbiSearch(Vocabulary(tmp_path / "unigram.model")))
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    for _ in range(60):
        text = "".join(rng.choices("aaabbb ?", k=rng.randint(0, 60)))
        expected = reference.encode(text)
        chunked_ids = encode_in_chunks(unigram_encoder, text, rng.randint(1, 9))
        assert unigram_encoder.encode(pa.array([text])).to_pylist() == [expected]
        assert chunked_ids == expected


def test_product_tree_finds_optimal_states_and_breaks_ties_from_last_chunk():
    rng = np.random.default_rng(0)
    for num_matrices in [*range(1, 8)] * 5:
        sizes = [*rng.integers(1, 4, num_matrices), 1]
        matrices = [
            np.stack([rng.integers(0, 2, shape), rng.random(shape).argsort(axis=0)])
            for shape in zip(sizes, sizes[1:])
        ]

        def score_path(states):
            transitions = np.array(
                [m[:, a, b] for m, a, b in zip(matrices, states, states[1:])]
            )
            return transitions[:, 0].sum(), (-transitions[::-1, 1]).tolist()

        best_states = max(all_choices(*map(range, sizes)), key=score_path)
        assert find_boundary_states(matrices) == list(best_states)
        assert reduce(product, matrices)[0].max() == score_path(best_states)[0]


def test_cache_eviction_keeps_results_correct():
    cache = CachedWordKernel(
        lambda words: pa.array(map(int, words.to_pylist()), pa.int64()), max_bytes=200
    )
    rng = random.Random(0)
    for _ in range(50):
        numbers = rng.choices(range(60), k=10)
        cached_values, indices = cache.look_up(pa.array(map(str, numbers)))
        assert (
            cached_values.take(indices).to_pylist() == numbers
            and len(cached_values) < 30
        )


def test_decodes_null_control_and_invalid_ids(vocabulary, library):
    hello_ids = library.encode("hello")
    id_lists = pa.array(
        [None, [], [1, *hello_ids, 2], [*hello_ids, None, 10**6], [3 + 0xFF]],
        pa.list_(pa.int32()),
    )
    assert Decoder(vocabulary).decode(id_lists).to_pylist() == [
        None,
        "",
        "hello",
        "hello ⁇  ⁇ ",
        "�",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_large_edge_case_and_duplicate_rows_round_trip(spark, vocabulary, library):
    long_text = generate_prose(1, 30_000)
    texts = [
        None,
        "",
        " ",
        "\0 x\r\n",
        long_text,
        long_text,
        "a" * 9000,
        " " * 3000,
        "漢字🦕" * 2000,
    ]
    conflicting_columns = dict.fromkeys(["ids", "digest", "row", "chunk"], lit("x"))
    docs_df = make_texts_df(spark, texts).withColumns(conflicting_columns)
    encoded_df = encode_pieces(docs_df.union(docs_df), vocabulary, chunk_chars=1000)
    actual = rows(
        decode_pieces(encoded_df, vocabulary, text="back"),
        "doc_id",
        "ids",
        "back",
        "digest",
    )
    expected = [
        (n, text and library.encode(text), text, "x") for n, text in enumerate(texts)
    ]
    expected[1] = (1, [], "", "x")
    assert actual[::2] == actual[1::2] == expected
    assert encoded_df.filter("round_trip").count() == 2 * len(texts)
    assert encode_pieces(docs_df.limit(0), vocabulary).count() == 0


def test_flags_text_that_fails_round_trip(spark, vocabulary):
    encoded_df = encode_pieces(
        make_texts_df(spark, ["a▁b", "a▁b" * 20]), vocabulary, chunk_chars=30
    )
    assert rows(encoded_df, "round_trip") == [(False,), (False,)]


def test_sample_documents_match_sentencepiece(spark, sample_source, library):
    actual = collect_by_id(tokenize_documents(spark, sample_source("sf0.01")))
    for doc in read_table(spark, sample_source("sf0.01"), "documents").collect():
        assert (
            actual[doc.doc_id].ids == library.encode(doc.text)
            and actual[doc.doc_id].round_trip
        )


def test_batched_chunks_use_single_cache_lookup(encoder, library, monkeypatch):
    text = generate_prose(3, 400)
    chunks = [tuple(chunk.values()) for chunk in encoder.cut(text, 97)]
    states = find_boundary_states([encoder.transfer_matrix(*chunk) for chunk in chunks])
    calls, original_lookup = [], encoder.memo.look_up
    monkeypatch.setattr(
        encoder.memo, "look_up", lambda words: calls.append(1) or original_lookup(words)
    )
    paths = encoder.backtraces(
        [(*chunk, *bounds) for chunk, *bounds in zip(chunks, states, states[1:])]
    )
    assert np.concatenate(paths).tolist() == library.encode(text)
    assert len(chunks) > 10 and len(calls) == 1


def test_adjacency_checks_are_cached_and_correct_under_slot_collisions(
    encoder, monkeypatch
):
    rules, evaluated_counts = encoder.search.rules, []
    left, right = np.random.default_rng(0).integers(rules.size, size=(2, 100_000))
    evaluate_pairs = rules._judge
    expected = evaluate_pairs(left * rules.size + right)
    monkeypatch.setattr(
        rules,
        "_judge",
        lambda pairs: evaluated_counts.append(len(pairs)) or evaluate_pairs(pairs),
    )
    for _ in range(2):
        assert (rules.may_follow(left, right) == expected).all()
    assert 0 < evaluated_counts[1] < evaluated_counts[0] / 10
