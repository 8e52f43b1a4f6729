"""Write pages as WARC web archives, and read them back as one row per capture.

All I/O goes through Spark's built-in file source and sink, so any Spark-supported file system
works, archives of any size are streamed, and task retries do not produce duplicate output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlake.llm.kernels import MAX_BATCH_BYTES, apply_kernel, limit_arrow_batch_size
from ledgerlake.llm.warc_format import (
    DAMAGED,
    LINE_END,
    build_capture_records,
    gzip_members,
    parse_lines,
)
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ranking import deduplicate_by_key
from ledgerlake.sources.storage import Folder, materialize, scratch_space

# Name of the metadata record field that stores the page id.
PAGE_ID = "page-id"

_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.string()),
        ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()),
        ("stated_digest", pa.string()),
        ("start_line", pa.string()),
        ("status", pa.int32()),
        (
            "fields",
            pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
        ),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
_CAPTURE_RECORD_TYPES = ("response", "revisit", "resource")
# Approximate memory overhead of a parsed record, excluding its payload.
_RECORD_BYTES = 2048


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> None:
    """Write pages to the new directory ``path`` as ``.warc.gz`` files, one per partition.

    Each page produces a request, a response and a metadata record containing its id, timestamped
    with ``captured_at`` (default: now). Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id stores the payload, and the others are written as
    revisit records that refer to it.

    Text payloads are encoded as UTF-8 and never truncated; null payloads are written as empty. A
    null URL becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded.
    Duplicate rows produce records with the same ids, which are read back as one capture. Other
    columns are ignored, and empty input produces no records.
    """
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col(payload_column).cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col(id_column).alias("id"),
        col(url_column).alias("url"),
        payload.alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    capture_hash = sha2(to_json(struct("id", "url", "content")), 256)

    def serialize_batch(batch: pa.StructArray) -> pa.Array:
        serialized = []
        for page in batch.to_pylist():
            original = page["original"] and page["original"] | {"date": warc_date}
            records = build_capture_records(
                page["capture"],
                page["url"],
                warc_date,
                page["payload"],
                {PAGE_ID: page["id"]},
                original,
            )
            serialized.append(gzip_members(records, compression_level)[:-1])
        return pa.array(serialized, pa.binary())

    with scratch_space(spark) as scratch:
        originals = scratch.keep(
            hashed_pages.where(length("payload") >= min_revisit_bytes)
            .select(
                "content",
                struct("id", capture_hash.alias("capture"), "url").alias("page"),
            )
            .groupBy("content")
            .agg(F.max("page").alias("original"), count("*").alias("pages"))
            .where(col("pages") > 1)
        )
        joined = lookup_join(
            hashed_pages, originals.drop("pages"), ["content"], "left", ["id"]
        )
        original = when(col("original.capture") != capture_hash, col("original"))
        page = struct(
            "id",
            "url",
            "payload",
            capture_hash.alias("capture"),
            original.alias("original"),
        )
        compressed = apply_kernel(spark, lambda: serialize_batch, page, "binary")
        # The text sink writes bytes verbatim; lineSep restores the trailing NUL stripped above.
        joined.select(compressed.cast("string")).write.text(
            path, compression="none", lineSep="\0"
        )
    folder = Folder(spark, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_records(
    spark: SparkSession, path: str, with_payload: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` files in a directory, returning one row per record.

    Each row has the main WARC headers, the ``start_line``, ``status`` and ``fields`` of an HTTP
    message or metadata block, and the raw ``payload`` with its computed ``payload_bytes`` and
    ``payload_digest``. Malformed records are returned as rows of type ``damaged`` rather than
    dropped. A file that is truncated or otherwise cannot be fully decompressed yields the complete
    records before the failure, followed by one ``damaged`` row. Only truncation exactly at a record
    boundary is undetectable.
    """
    schema = (
        _RECORD_SCHEMA
        if with_payload
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Gzip files are not splittable, so one task receives all fragments of a file, in order.
        fragments = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        buffer, buffer_bytes = [], 0
        for archive, rows in groupby(fragments, itemgetter(0)):
            for record in parse_lines(map(itemgetter(1), rows)):
                buffer.append(record | {"archive": archive})
                buffer_bytes += record.get("payload_bytes", 0) + _RECORD_BYTES
                if buffer_bytes >= MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    limit_arrow_batch_size(spark)
    options = {"pathGlobFilter": "*.warc.gz", "ignoreCorruptFiles": "true"}
    archive = col("_metadata.file_path").alias("archive")
    lines = spark.read.options(**options).text(path, lineSep=LINE_END.decode())
    fragments = lines.select(archive, col("value").cast("binary"))
    records = materialize(
        fragments.mapInArrow(parse_batches, from_arrow_schema(schema))
    )
    non_empty_files = (
        spark.read.format("binaryFile").load(path, **options).where(col("length") > 0)
    )
    parsed_files = records.select("archive").distinct()
    unreadable_files = non_empty_files.select(archive).join(
        parsed_files, "archive", "left_anti"
    )
    return records.unionByName(
        unreadable_files.withColumn("record_type", lit(DAMAGED)), True
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one nested row per response, revisit or resource record from :func:`read_records`.

    Each row has the ``capture_id``, ``target_uri``, ``date`` and ``response``, plus the related
    ``request`` and ``metadata`` fields. Records are joined on ``WARC-Concurrent-To`` in both
    directions, regardless of their order or source file, and deduplicated by id. ``request`` is
    null if there is none; if there are several, the one with the smallest id is used. Orphaned
    records and records without an id are dropped.
    """
    records = materialize(records.where(col("record_id").isNotNull()))
    record_type = col("record_type")
    record_id = col("record_id")
    responses = records.where(record_type.isin(*_CAPTURE_RECORD_TYPES))
    other_records = records.where(~record_type.isin(*_CAPTURE_RECORD_TYPES))
    part = struct("record_id", "record_type", "start_line", "fields").alias("part")

    inbound_refs = other_records.select(
        explode("concurrent_to").alias("capture_id"), part
    )
    outbound_refs = responses.select(
        record_id.alias("capture_id"), explode("concurrent_to").alias("record_id")
    )
    parts = inbound_refs.unionByName(
        outbound_refs.join(other_records, "record_id").select("capture_id", part)
    )
    parts_by_capture = parts.groupBy("capture_id").agg(
        sort_array(collect_set("part")).alias("parts")
    )

    def filter_parts_by_type(type_name: str) -> Column:
        return F.filter("parts", lambda record: record["record_type"] == type_name)

    top_level_columns = ["record_id", "target_uri", "date", "concurrent_to"]
    response = struct(
        *(name for name in records.columns if name not in top_level_columns)
    )
    captures = responses.select(
        record_id.alias("capture_id"),
        *top_level_columns[1:3],
        response.alias("response"),
    )
    metadata = flatten(array_compact(filter_parts_by_type("metadata")["fields"]))
    empty_fields = array().cast(records.schema["fields"].dataType)
    return (
        deduplicate_by_key(captures, ["capture_id"])
        .join(parts_by_capture, "capture_id", "left")
        .withColumn(
            "request", get(filter_parts_by_type("request"), 0).dropFields("record_type")
        )
        .withColumn("metadata", coalesce(metadata, empty_fields))
        .drop("parts")
    )


def get_field_value(fields: Column, name: str) -> Column:
    """Return the first value for ``name`` in an array of header or metadata fields, or null."""
    return get(F.filter(fields, lambda field: field["name"] == name.lower()), 0)[
        "value"
    ]


def resolve_revisits(
    captures: DataFrame, columns: Sequence[str] = ("response",)
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the capture that stores the payload.

    A capture that is not a revisit is its own original. If a revisit's target is missing from
    ``captures``, ``original`` is null. Only revisits are joined, and skewed join keys are salted.
    """
    captures = materialize(captures.drop("original"))
    is_revisit = col("response.record_type") == "revisit"
    originals = captures.where(~is_revisit).withColumn("original", struct(*columns))
    targets = originals.select(col("capture_id").alias("_target"), "original")
    revisits = captures.where(is_revisit).withColumn(
        "_target", col("response.refers_to")
    )
    resolved = lookup_join(revisits, targets, ["_target"], "left", ["capture_id"])
    return originals.unionByName(resolved.drop("_target"))
