"""Fuzz tests comparing JSON parsing with Python's parser on valid, randomly generated documents."""

from __future__ import annotations

import json
from random import Random

from ledgerlake.loans.documents import parse_uploads
from ledgerlake.operators.conform import flatten_structs
from ledgerlake.rates import payloads
from tests.builders import make_feed_df, response, make_upload

SCALARS = [
    None,
    True,
    0,
    -7,
    2**31,
    2**63,
    2.5,
    1e-9,
    3.0,
    "",
    "5",
    "NaN",
    'a"\\:',
    "{}",
]


def random_object(rng, keys, depth):
    def random_value():
        kind = rng.randrange(5) if depth else 0
        if kind < 2:
            return rng.choice(SCALARS)
        nested = random_object(rng, keys, depth - 1)
        return [nested, 1][: rng.randrange(3)] if kind == 2 else nested

    return {
        key: random_value() for key in rng.sample(keys, rng.randrange(len(keys) + 1))
    }


def get_at_path(document, path):
    for key in path.split("."):
        document = document.get(key) if isinstance(document, dict) else None
    return document


def number(value):
    return float(value) if type(value) in (int, float) else None


def int_or_none(value, bits):
    return value if type(value) is int and abs(value) < 2 ** (bits - 1) else None


def test_payload_type_mismatch_affects_only_its_own_column(spark):
    rng = Random(8)
    keys = ["rates", "base_code", "time_last_update_unix", "Rates", "PHP"]
    documents = [random_object(rng, keys, 2) for _ in range(3_000)]
    responses_df = make_feed_df(
        spark, "fx_responses", [response(json.dumps(doc)) for doc in documents]
    )
    bronze_df = payloads.to_bronze_rows(
        payloads.extract_valid_payloads(responses_df)
    ).orderBy("fetch_id")

    for row, document in zip(bronze_df.collect(), documents, strict=True):
        rates, base_code = document.get("rates"), document.get("base_code")
        if isinstance(rates, dict):
            assert row.rates == {
                currency: number(rate) for currency, rate in rates.items()
            }, document
        else:
            assert row.rates is None and row.rate_entries is None, document
        expected_timestamp = int_or_none(document.get("time_last_update_unix"), 64)
        assert row.time_last_update_unix == expected_timestamp, document
        assert row.base_code == base_code or not isinstance(
            base_code, str | None
        ), document


def test_loan_type_mismatch_does_not_affect_other_fields(spark):
    rng = Random(9)
    keys = "loan_id loan_terms term_months monthly_emi device_metadata gps_coordinates lat".split()
    documents = [random_object(rng, keys, 3) for _ in range(3_000)]
    uploads_df = make_feed_df(
        spark, "loan_uploads", [make_upload("\n".join(map(json.dumps, documents)))]
    )
    parsed_df = flatten_structs(parse_uploads(uploads_df)).orderBy("line_number")

    for row, document in zip(parsed_df.collect(), documents, strict=True):
        assert (row.corrupt, row.term_months, row.monthly_emi, row.lat) == (
            False,
            int_or_none(get_at_path(document, "loan_terms.term_months"), 32),
            number(get_at_path(document, "loan_terms.monthly_emi")),
            number(get_at_path(document, "device_metadata.gps_coordinates.lat")),
        ), document
        loan_id = document.get("loan_id")
        assert row.loan_id == loan_id or not isinstance(loan_id, str | None), document
