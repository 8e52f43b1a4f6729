"""Tests that PII erasure covers loans from every source. All people and files are synthetic."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import trim
from ledgerlake.lakehouse import Table
from ledgerlake.loans import all_sources
from ledgerlake.loans.documents import parse_uploads
from ledgerlake.loans.erasure import erase_expired
from ledgerlake.loans.personal_data import (
    ERASED_LINE,
    redact_uploads,
    redact_records,
)
from ledgerlake.operators.conform import flatten_structs
from ledgerlake.sources.feeds import read_feed
from ledgerlake.sources.storage import scratch_space
from tests.builders import (
    make_feed_df,
    make_loan,
    make_upload,
)
from tests.compare import rows


@pytest.mark.usefixtures("as_if_large")
def test_redacts_only_lines_of_target_loans(spark):
    other_line = '{"loan_id": "B", "note": "about A", "phone": "1"}'
    target_line = json.dumps(
        {"loan_id": " A ", "nickname": "Jo", "loan_terms": {"term_months": 3}}
    )
    lines = [
        other_line,
        target_line,
        "",
        '{"loan_id": "A", "borrower_det',
        other_line + target_line,
        '{"loan_i',
    ]
    target_upload = make_upload("\r\n".join(lines) + "\r\n")
    uploads_df = make_feed_df(
        spark,
        "loan_uploads",
        [
            target_upload,
            target_upload,
            make_upload(f"{other_line}\r\n"),
            make_upload(None),
        ],
    )
    target_ids_df = spark.createDataFrame([("A",)], "loan_id string")
    with scratch_space(spark) as scratch:
        redacted_rows = rows(
            redact_uploads(uploads_df, target_ids_df, scratch), "upload_id", "content"
        )
    redacted_line = '{"loan_id":" A ","loan_terms":{"term_months":3}}'
    expected = "\n".join(
        [other_line, redacted_line, "", ERASED_LINE, ERASED_LINE, '{"loan_i', ""]
    )
    assert [content for _, content in redacted_rows] == [
        expected,
        expected,
        f"{other_line}\r\n",
        None,
    ]


def test_redacted_sample_files_parse_identically_except_for_pii(spark, sample_source):
    def collect_json_rows(parsed_df):
        flat_df = flatten_structs(
            parsed_df.select("upload_id", "line_number", "corrupt", "loan")
        )
        return rows(flat_df.selectExpr("to_json(struct(*))"))

    uploads_df = read_feed(spark, sample_source("sf0.1"), "loan_uploads")
    original_df = parse_uploads(uploads_df)
    loan_ids_df = original_df.select(trim("loan.loan_id").alias("loan_id")).distinct()
    with scratch_space(spark) as scratch:
        target_ids_df = scratch.keep(loan_ids_df.filter(F.hash("loan_id") > 0))
        redacted_df = parse_uploads(redact_uploads(uploads_df, target_ids_df, scratch))
        expected = collect_json_rows(
            redact_records(original_df, target_ids_df, "loan.loan_id")
        )
        assert (
            collect_json_rows(redacted_df) == expected != collect_json_rows(original_df)
        )
