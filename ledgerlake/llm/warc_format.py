"""Serialize and parse individual WARC records (ISO 28500)."""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

# Terminates both the record header and the record itself.
BLANK_LINE = b"\r\n\r\n"
LINE_END = BLANK_LINE[:-1]
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Record type assigned to malformed or truncated data.
DAMAGED = "damaged"

_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_STATUS_PATTERN = re.compile(r"HTTP/\S+ (\d{3})")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_TARGET_PATTERN = re.compile(r"://([^/?#]*)([^#]*)")
_CONTROL_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_CONTROL_OR_SPACE_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def _format_fields(fields: Mapping[str, object]) -> str:
    """Format one field per line, percent-encoding control characters to avoid header injection."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    if _CONTROL_PATTERN.search("".join(lines)):
        lines = [
            _CONTROL_PATTERN.sub(lambda match: quote(match[0]), line) for line in lines
        ]
    return "\r\n".join([*lines, ""])


def _serialize_record(
    record_type: str, record_id: str, fields: Mapping[str, object], block: bytes
) -> bytes:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **fields,
        "Content-Length": len(block),
    }
    return f"WARC/1.1\r\n{_format_fields(header)}\r\n".encode() + block + BLANK_LINE


def _make_record_id(capture_hash: str, record_index: int = 0) -> str:
    """Build a version 8 UUID from a capture's hex hash and the record's index in that capture."""
    parts = (
        capture_hash[:8],
        capture_hash[8:12],
        f"8{capture_hash[12:15]}",
        f"8{capture_hash[15:18]}",
        capture_hash[18:29],
    )
    return f"<urn:uuid:{'-'.join(parts)}{record_index}>"


def _encode_target_uri(url: str | None) -> str:
    return _CONTROL_OR_SPACE_PATTERN.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )


def build_capture_records(
    capture_hash: str,
    url: str | None,
    date: str,
    payload: bytes,
    metadata: Mapping[str, str],
    original: Mapping[str, str] | None,
) -> list[bytes]:
    """Build a page's request, response and metadata records, linked by ``WARC-Concurrent-To``.

    If an ``original`` capture with the same payload is given, a revisit replaces the response.
    """
    uri = _encode_target_uri(url)
    response_id = _make_record_id(capture_hash)
    common_fields = {"WARC-Date": date, "WARC-Target-URI": uri}
    concurrent_fields = common_fields | {"WARC-Concurrent-To": response_id}
    host, path = match.groups() if (match := _TARGET_PATTERN.search(uri)) else ("", "")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    response_fields = common_fields | {
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
    }
    if original:
        response_fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original["capture"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
        response = _serialize_record(
            "revisit", response_id, response_fields, http_header
        )
    else:
        response = _serialize_record(
            "response", response_id, response_fields, http_header + payload
        )
    request_fields = concurrent_fields | {
        "Content-Type": "application/http; msgtype=request"
    }
    metadata_fields = concurrent_fields | {"Content-Type": "application/warc-fields"}
    return [
        _serialize_record(
            "request", _make_record_id(capture_hash, 1), request_fields, request
        ),
        response,
        _serialize_record(
            "metadata",
            _make_record_id(capture_hash, 2),
            metadata_fields,
            _format_fields(metadata).encode(),
        ),
    ]


def gzip_members(records: Iterable[bytes], level: int) -> bytes:
    """Compress each record as a separate gzip member, as the WARC standard recommends.

    The output always ends in a NUL byte. A gzip member ends with the most significant byte of its
    uncompressed size, so an empty member is appended if that byte is nonzero.
    """
    members = b"".join(zlib.compress(record, level, wbits=31) for record in records)
    return members + zlib.compress(b"", level, wbits=31) if members[-1] else members


def _parse_fields(text: str) -> list[tuple[str, str]]:
    """Parse header lines into (name, value) pairs, unfolding lines and lowercasing names."""
    unfolded = text.replace("\r\n ", " ").replace("\r\n\t", " ")
    split_lines = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip().lower(), value.strip(" \t\r"))
        for name, colon, value in split_lines
        if colon
    ]


def parse_lines(lines: Iterator[bytes]) -> Iterator[dict]:
    """Parse the records of one archive that has been split on ``LINE_END``.

    An archive ends with a blank line, whose last byte forms a separate chunk that the reader only
    emits on reaching EOF. If that chunk is missing, the last record yielded is a damaged one.
    """
    is_exhausted = False

    def iter_fragments() -> Iterator[bytes]:
        nonlocal is_exhausted
        parts = [next(lines)]
        for line in lines:
            if line.startswith(b"\n"):
                yield LINE_END.join(parts)
                parts, line = [], line[1:]
            parts.append(line)
        is_exhausted = True
        yield LINE_END.join(parts)

    for record in parse_archive(iter_fragments()):
        yield record
        if is_exhausted and record["record_type"] != DAMAGED:
            yield _make_damaged_record(b"")


def parse_archive(fragments: Iterator[bytes]) -> Iterator[dict]:
    """Parse the records of one archive that has been split on blank lines.

    Block boundaries are determined by ``Content-Length``, regardless of block content. Malformed
    data is yielded as a ``DAMAGED`` record, and parsing resumes at the next header.
    """
    for fragment in fragments:
        version_match = _VERSION_PATTERN.search(fragment)
        skipped = fragment[: version_match.start()] if version_match else fragment
        if skipped.strip():
            yield _make_damaged_record(skipped)
        if not version_match:
            continue
        fields = _parse_fields(fragment[version_match.end() :].decode(errors="replace"))
        header = dict(fields)
        if not _LENGTH_PATTERN.fullmatch(header.get("content-length", "")):
            yield _make_damaged_record(fragment[version_match.start() :])
            continue
        content_length = int(header["content-length"])
        parts = []
        bytes_read = -len(BLANK_LINE)
        while (
            bytes_read < content_length and (part := next(fragments, None)) is not None
        ):
            parts.append(part)
            bytes_read += len(BLANK_LINE) + len(part)
            # If a block ends in CRLF, the blank-line delimiter matches two bytes early.
            if bytes_read == content_length - 2:
                parts[-1] += b"\r\n"
                bytes_read = content_length
        if bytes_read == content_length:
            yield _parse_record(header, fields, BLANK_LINE.join(parts))
        else:
            yield _make_damaged_record(
                BLANK_LINE.join([fragment[version_match.start() :], *parts])
            )


def _make_damaged_record(data: bytes) -> dict:
    return {"record_type": DAMAGED, "payload": data, "payload_bytes": len(data)}


def _parse_record(
    header: dict[str, str], fields: list[tuple[str, str]], block: bytes
) -> dict:
    record_type = header.get("warc-type")
    content_type = header.get("content-type", "")
    record = {
        "record_type": record_type,
        "record_id": header.get("warc-record-id"),
        "target_uri": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to"),
        "stated_digest": header.get("warc-payload-digest"),
    }
    if content_type.startswith("application/http"):
        http_header, _, block = block.partition(BLANK_LINE)
        start_line, _, header_lines = http_header.decode(errors="replace").partition(
            "\r\n"
        )
        status_match = _STATUS_PATTERN.match(start_line)
        record |= {
            "start_line": start_line,
            "status": status_match and int(status_match[1]),
        }
        record["fields"] = _parse_fields(header_lines)
    elif content_type.startswith("application/warc-fields"):
        record["fields"], block = _parse_fields(block.decode(errors="replace")), b""
    if block or record_type in ("response", "resource"):
        record |= {"payload": block, "payload_bytes": len(block)}
        record["payload_digest"] = sha1_base32(block)
    return record
