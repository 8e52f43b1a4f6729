"""SentencePiece encoding using a max-plus parallel scan, and decoding.

Large documents are split into fixed-length chunks regardless of token boundaries. Each chunk yields
a small transfer matrix: the best path weight from each piece covering its first character to each
piece covering the next chunk's first character. A document's matrices are combined associatively to
determine the piece at each boundary, and each chunk is then backtraced independently. A document
that fits in one chunk has no boundaries to resolve, so it is backtraced without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)

from ledgerlake.llm.columns import row_as_struct
from ledgerlake.llm.kernels import apply_kernel, limit_arrow_batch_size, broadcast_model
from ledgerlake.llm.max_plus import ViterbiSearch, find_boundary_states
from ledgerlake.llm.piece_codec import Decoder, Encoder
from ledgerlake.llm.pieces import Vocabulary
from ledgerlake.operators.ranking import deduplicate_by_key
from ledgerlake.session import get_shuffle_partitions
from ledgerlake.sources.storage import materialize, scratch_space

_CHUNK_SCHEMA = pa.schema(
    [
        ("digest", pa.string()),
        ("chunk", pa.int32()),
        ("window", pa.string()),
        ("entry", pa.int32()),
        ("exit", pa.int32()),
    ]
)
_CHUNKS_PER_BATCH = 64


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    chunk_chars: int = 1 << 15,
) -> DataFrame:
    """Add token ``ids`` matching the SentencePiece library's output, for texts of any length.

    Ties in a unigram model go to the longer last piece, regardless of how the text is chunked.
    ``round_trip`` indicates whether decoding the ids restores the text. It does unless the model's
    normalisation is lossy; as in the library, a literal U+2581 decodes to a space.

    Null texts get null ids and empty texts an empty array. All rows and columns are preserved, no id
    column is required, and duplicate large texts are encoded once. Empty input produces empty output.
    """
    if chunk_chars < 1:
        raise ValueError("a chunk needs at least one character")
    spark = docs.sparkSession
    decoder = Decoder(vocabulary)
    # The broadcast size is bounded by the vocabulary. A worker reuses its word cache across tasks.
    encoder = broadcast_model(spark, Encoder(ViterbiSearch(vocabulary)))
    rows = docs.select(row_as_struct(docs).alias("row"))
    text_col = col("row")[text]
    is_large = coalesce(octet_length(text_col) > chunk_chars, lit(False))

    def unpack_rows(encoded_df: DataFrame) -> DataFrame:
        row = col("row").withField("ids", when(text_col.isNotNull(), col("ids")))
        output_row = row.withField("round_trip", col("round_trip"))
        return encoded_df.select(output_row.alias("row")).select("row.*")

    encoded_col = apply_kernel(
        spark,
        lambda: partial(_encode_and_check, encoder.value, decoder),
        text_col,
        "struct<ids:array<int>,round_trip:boolean>",
    )
    small_docs = (
        rows.filter(~is_large)
        .select("row", encoded_col.alias("found"))
        .select("row", "found.*")
    )
    large_docs = materialize(
        rows.filter(is_large).withColumn("digest", sha2(text_col, 256))
    )
    if large_docs.isEmpty():
        return unpack_rows(small_docs)

    distinct_texts = deduplicate_by_key(
        large_docs.select("digest", text_col.alias("text")), ["digest"]
    )
    decoded = decode_pieces(_scan(distinct_texts, encoder, chunk_chars), vocabulary)
    round_trip = (sha2("text", 256) == col("digest")).alias("round_trip")
    joined = large_docs.join(
        decoded.select("digest", "ids", round_trip), "digest", "left"
    )
    # A text that normalises to an empty string has no chunks, so the join finds no match for it.
    joined = joined.withColumn("ids", coalesce("ids", array())).fillna(
        {"round_trip": False}
    )
    return unpack_rows(small_docs).union(unpack_rows(joined))


def _encode_and_check(
    encoder: Encoder, decoder: Decoder, texts: pa.Array
) -> pa.StructArray:
    ids = encoder.encode(texts)
    round_trip = pc.equal(decoder.decode(ids), texts.fill_null(""))
    return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])


def decode_pieces(
    rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode each array of token ids into a ``text`` column.

    A null array decodes to null. Control pieces produce no output, a null or out-of-range id is
    treated as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = Decoder(vocabulary)
    decoded = apply_kernel(
        rows.sparkSession, lambda: decoder.decode, col(ids), "string"
    )
    return rows.withColumn(text, decoded)


def _scan(
    texts: DataFrame, broadcast_encoder: Broadcast[Encoder], chunk_chars: int
) -> DataFrame:
    """Encode each ``digest``'s ``text`` into ``ids``, distributing its chunks across the cluster."""
    spark = texts.sparkSession
    limit_arrow_batch_size(spark)

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_encoder.value
        for row in (row for batch in batches for row in batch.to_pylist()):
            chunks = [
                chunk | {"digest": row["digest"], "chunk": index}
                for index, chunk in enumerate(encoder.cut(row["text"], chunk_chars))
            ]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    chunks[start : start + _CHUNKS_PER_BATCH], _CHUNK_SCHEMA
                )

    def compute_transfer_matrices(chunks: pa.Array) -> pa.Array:
        matrices = [
            broadcast_encoder.value.transfer_matrix(*chunk).tolist()
            for chunk in _as_tuples(chunks)
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.list_(pa.float64()))))

    def backtrace_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_encoder.value.backtraces(_as_tuples(chunks)), pa.list_(pa.int32())
        )

    matrix = apply_kernel(
        spark,
        lambda: compute_transfer_matrices,
        struct("window", "entry", "exit"),
        "array<array<array<double>>>",
    )
    best_path = apply_kernel(
        spark,
        lambda: backtrace_chunks,
        struct("window", "entry", "exit", "entry_state", "exit_state"),
        "array<int>",
    )
    chunk_key = ["digest", "chunk"]
    with scratch_space(spark) as scratch:
        chunks = texts.mapInArrow(
            split_into_chunks,
            "digest string, chunk int, window string, entry int, exit int",
        )
        chunks = scratch.keep(chunks).repartition(
            get_shuffle_partitions(spark), *chunk_key
        )
        # Only a document's matrices are shuffled to a single task, never its text.
        states = (
            chunks.select(*chunk_key, matrix.alias("matrix"))
            .groupBy("digest")
            .applyInArrow(
                _combine_chunks,
                "digest string, chunk int, entry_state long, exit_state long",
            )
        )
        chunk_tokens = chunks.join(states.hint("shuffle_hash"), chunk_key).select(
            *chunk_key, best_path.alias("ids")
        )
        sorted_chunks = sort_array(collect_list(struct("chunk", "ids")))
        return materialize(
            chunk_tokens.groupBy("digest").agg(
                flatten(sorted_chunks["ids"]).alias("ids")
            )
        )


def _as_tuples(structs: pa.Array) -> list[tuple]:
    return [tuple(fields.values()) for fields in structs.to_pylist()]


def _combine_chunks(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk")
    states = find_boundary_states(
        [np.array(matrix.as_py()) for matrix in chunks["matrix"]]
    )
    with_entry = chunks.drop_columns("matrix").append_column(
        "entry_state", [states[:-1]]
    )
    return with_entry.append_column("exit_state", [states[1:]])
