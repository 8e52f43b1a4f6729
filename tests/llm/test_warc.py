"""WARC round-trip tests. All pages and records, including the malformed ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_if, lit

from ledgerlake.llm.jobs import verify_archive_round_trip, read_table
from ledgerlake.llm.warc import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from ledgerlake.llm.warc_format import (
    BLANK_LINE,
    LINE_END,
    build_capture_records,
    gzip_members,
    parse_lines,
)
from tests.compare import rows

PAGES_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
FAKE_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
)


def expected_report(pages):
    canonical_ids = {html or "": page_id for page_id, _, html in sorted(pages)}
    report = []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        canonical_id = canonical_ids[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        report.append((page_id, len(payload), digest, *type_and_reference))
    return report


def build_external_record(
    record_type, record_id, block=b"", content_type="application/http", **fields
):
    lines = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        f"Content-Type: {content_type}",
    ]
    lines += [
        f"WARC-{field.replace('_', '-')}: <{value}>" for field, value in fields.items()
    ]
    header = "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + BLANK_LINE + block + BLANK_LINE


@given(
    st.lists(st.sampled_from([b"\r", b"\n", b"\r\n", b"\xff\0", FAKE_RECORD.encode()]))
)
def test_arbitrary_payload_round_trips(parts):
    payload = b"".join(parts)
    data = b"".join(
        build_capture_records("0" * 64, "http://a/", "2024", payload, {"k": "v"}, None)
        * 2
    )
    records = list(parse_lines(iter(data.split(LINE_END))))
    assert [record["record_type"] for record in records] == [
        "request",
        "response",
        "metadata",
    ] * 2
    assert records[1]["payload"] == records[4]["payload"] == payload


def test_gzipped_record_ends_in_zero_byte_regardless_of_size():
    for record in (b"small", bytes(1 << 24)):
        members = gzip_members([record], 1)
        assert members[-1] == 0 and gzip.decompress(members) == record


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_pages_and_skewed_payload_round_trip(spark, tmp_path):
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/ b\r\nWARC-Type: x", FAKE_RECORD),
        (4, "http://é/😀", "é😀\0\r\n"),
        (5, "http://a/", "long " * 2_000_000),
        (-6, "http://a/", "\r\n\r"),
        *((n, f"http://hot/{n}", "<p>same</p>") for n in range(10, 2000)),
    ]
    conflicting_columns = dict.fromkeys(
        ["id", "payload", "content", "original"], lit(0)
    )
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(
        conflicting_columns
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert rows(
        verify_archive_round_trip(spark, str(tmp_path)), *REPORT_COLUMNS
    ) == expected_report(pages)


def test_writes_one_gzip_member_per_record_and_deduplicates_captures(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://a/x?y#z", "hi"), *[(2, "http://b", "hi")] * 2], PAGES_SCHEMA
    )
    archive_dir = tmp_path / "some archives"
    write_archives(
        pages_df.coalesce(1),
        str(archive_dir),
        captured_at=datetime(2024, 1, 2, tzinfo=UTC),
    )
    members = []
    data = b"".join(path.read_bytes() for path in archive_dir.glob("[!.]*.warc.gz"))
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert len(members) == 9
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(BLANK_LINE)
        for member in members
    )

    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(archive_dir)))
    )
    columns = (
        "date",
        "request.start_line",
        "response.record_type",
        "original.response.payload",
    )
    assert rows(captures_df, "target_uri", *columns) == [
        (
            "http://a/x?y#z",
            "2024-01-02T00:00:00Z",
            "GET /x?y HTTP/1.1",
            "revisit",
            b"hi",
        ),
        ("http://b", "2024-01-02T00:00:00Z", "GET / HTTP/1.1", "response", b"hi"),
    ]


def test_payloads_below_min_revisit_bytes_are_written_as_responses(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", "ab" if n < 2 else "abc") for n in range(4)], PAGES_SCHEMA
    )
    write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    type_counts = rows(
        read_records(spark, f"{tmp_path}/out").groupBy("record_type").count()
    )
    assert type_counts == [
        ("metadata", 4),
        ("request", 4),
        ("response", 3),
        ("revisit", 1),
    ]


def test_external_records_join_in_either_direction_across_files(spark, tmp_path):
    http_response = b"HTTP/1.1 404 Not Found\r\nServer: a\r\n b\r\n\r\nbody"
    fields_content_type = "application/warc-fields"
    first_file_records = [
        build_external_record(
            "warcinfo", "info", b"software: x\r\n", fields_content_type
        ),
        build_external_record("request", "q1", b"GET /1 HTTP/1.1\r\n\r\n"),
        build_external_record(
            "metadata", "m1", b"via: a\r\n", fields_content_type, Concurrent_To="r1"
        ),
        b"stray bytes\r\n",
        build_external_record("revisit", "r2", Refers_To="elsewhere"),
    ]
    second_file_records = [
        build_external_record(
            "metadata", "m2", b"via: b\r\n", fields_content_type, Concurrent_To="r1"
        ),
        build_external_record("response", "r1", http_response, Concurrent_To="q1"),
        build_external_record("response", "cut", http_response)[:-9],
    ]
    for name, records in (("a", first_file_records), ("b", second_file_records)):
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    records = read_records(spark, str(tmp_path))
    assert records.filter("record_type = 'damaged'").count() == 2

    capture, revisit = (
        resolve_revisits(assemble_captures(records)).orderBy("capture_id").collect()
    )
    assert (capture.request.start_line, capture.metadata) == (
        "GET /1 HTTP/1.1",
        [("via", "a"), ("via", "b")],
    )
    assert (capture.response.status, capture.response.fields) == (
        404,
        [("server", "a b")],
    )
    assert (revisit.request, revisit.metadata, revisit.original) == (None, [], None)


def test_truncated_file_yields_complete_records_and_one_damaged_row(spark, tmp_path):
    pages = [
        (n, f"http://example.org/{n}", f"\r\n\r{n}\r\n\r\r\n\r\n\r") for n in range(5)
    ]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1)
    write_archives(pages_df, f"{tmp_path}/archives")
    (archive_path,) = (tmp_path / "archives").glob("*.warc.gz")
    content = remaining = archive_path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        decompressor.decompress(remaining)
        start = len(content) - len(remaining)
        remaining = decompressor.unused_data
        for size in (start + 30, len(content) - len(remaining) - 40):
            archive_path.with_name(f"{size:05}.warc.gz").write_bytes(content[:size])
    records_df = read_records(spark, str(archive_path.parent))
    counts_df = records_df.groupBy("archive").agg(
        count("record_id"), count_if(col("record_type") == "damaged")
    )
    expected_truncated_counts = [
        (num_complete, 1) for num_complete in range(15) for _ in range(2)
    ]
    assert [row[1:] for row in rows(counts_df)] == [*expected_truncated_counts, (15, 0)]


def test_empty_input_yields_no_captures(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert verify_archive_round_trip(spark, str(tmp_path)).count() == 0


def test_sample_pages_round_trip(spark, sample_source):
    pages = rows(read_table(spark, sample_source("sf0.01"), "pages"))
    report_df = verify_archive_round_trip(spark, sample_source("sf0.01"))
    assert rows(report_df, *REPORT_COLUMNS) == expected_report(pages)
