"""Normalization of free text, contact details and column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    trim,
    unhex,
    when,
)

MIN_PHONE_DIGITS = 7

# (pattern, replacement) pairs, applied in order. The regexes behave the same in Python and Java.
_SNAKE_CASE_STEPS = (
    (r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_"),
    (r"[^A-Za-z0-9]+", "_"),
    (r"^_|_$", ""),
)


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces; null if the result is empty."""
    return empty_to_null(trim(text))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, and strip its plus tag.

    Returns null unless the result has exactly one ``@`` with a non-empty local part and domain.
    """
    untagged = regexp_replace(lower(trim(email)), r"\A([^@+]*+)\+[^@]*+@", "$1@")
    return empty_to_null(regexp_extract(untagged, r"\A[^@]++@[^@]++\z", 0))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number; null if too few digits remain to identify a person."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def snake_case(name: Column | str) -> Column:
    """Convert a string column to snake_case, e.g. ``TXNRef#`` becomes ``txn_ref``."""
    for pattern, replacement in _SNAKE_CASE_STEPS:
        name = regexp_replace(name, pattern, replacement)
    return lower(name)


def snake_case_name(name: str) -> str:
    """Convert a Python string to snake_case using the same rules as :func:`snake_case`."""
    for pattern, replacement in _SNAKE_CASE_STEPS:
        name = re.sub(pattern, replacement, name)
    return name.lower()


def split_lines(content: Column | str) -> Column:
    """Split text into lines on LF or CRLF."""
    return split(content, r"\r?\n")


def first_line(content: Column | str) -> Column:
    """Return the text before the first LF or CRLF."""
    return split(content, r"\r?\n", 2)[0]


def fingerprint(*cols: Column | str) -> Column:
    """Hash string columns to a 32-byte SHA-256 digest.

    Values are length-prefixed, which distinguishes null from empty and ``a, bc`` from ``ab, c``.
    """
    length_prefixed = [
        coalesce(concat(octet_length(col).cast("string"), lit(":"), col), lit("-"))
        for col in cols
    ]
    return unhex(sha2(concat(*length_prefixed), 256))
