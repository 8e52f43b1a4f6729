"""Tests for loan pricing and branch loan uploads."""

from __future__ import annotations

import json
import math
from itertools import product

import pytest
from ledgerlake.loans import pricing
from ledgerlake.operators.conform import flatten_structs
from ledgerlake.plans.loans.jobs import branch_loans
from tests.builders import write_feed_file, make_loan, make_clean_loans_df, make_upload
from tests.compare import rows


def present_value(instalment, term, monthly_factor):
    return math.fsum(
        instalment * monthly_factor**-month for month in range(1, term + 1)
    )


def test_effective_rates_solve_present_value_equation_across_valid_range(spark):
    amounts = [
        0.01,
        0.37,
        2.0,
        33.0,
        399.99,
        400.0,
        1200.0,
        1200.01,
        240000.0,
        999999999999.99,
    ]
    cases = list(product(amounts, amounts, [1, 2, 3, 36, 600]))
    loans_df = make_clean_loans_df(
        spark,
        *(
            make_loan(
                str(i),
                principal_amount=principal,
                monthly_emi=instalment,
                term_months=term,
            )
            for i, (principal, instalment, term) in enumerate(cases)
        ),
    )
    results = pricing.compute_effective_rates(loans_df).collect()
    assert len(results) == len(cases)
    for row in results:
        principal, instalment, term = cases[int(row.loan_id)]
        low, high = (row.monthly_factor * (1 + error) for error in (-1e-12, 1e-12))
        assert present_value(instalment, term, low) > principal, cases[int(row.loan_id)]
        assert present_value(instalment, term, high) < principal, cases[
            int(row.loan_id)
        ]
        assert row.yearly_factor == pytest.approx(row.monthly_factor**12, rel=1e-12)


def test_branch_loans_use_latest_version_of_each_file(spark, tmp_path):
    def to_ndjson(*records):
        return "\n".join(json.dumps(record, default=str) for record in records)

    corrected = to_ndjson(
        make_loan("A", currency="usd"),
        None,
        make_loan(" A", currency="eur"),
        make_loan("B", None),
    )
    write_feed_file(
        tmp_path,
        "loan_uploads",
        [
            make_upload(to_ndjson(make_loan("withdrawn")), hour=8),
            make_upload(corrected),
        ],
    )
    cleaned_df = branch_loans(spark, str(tmp_path))
    assert cleaned_df.dtypes == make_clean_loans_df(spark).dtypes
    assert rows(cleaned_df, "loan_id", "currency") == [("A", "EUR")]
