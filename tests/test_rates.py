"""Test the exchange rate pipeline. The malformed payloads are synthetic test data."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import from_json

from ledgerlake.lakehouse import Lakehouse, tables
from ledgerlake.operators.conform import with_audit_time
from ledgerlake.plans.rates.jobs import fx_end_to_end
from ledgerlake.rates import (
    conversion,
    daily,
    inferred,
    payload_schema,
    payloads,
    pipeline,
)
from tests.builders import (
    write_feed_file,
    make_feed_df,
    make_payment,
    make_clean_payments_df,
    make_quote_response,
    response,
)
from tests.compare import rows

JULY_RESPONSES = [
    make_quote_response("2026-07-01", {"PHP": 56.12344, "EUR": 0.9}),
    make_quote_response("2026-07-01", {"PHP": 56.12344, "EUR": 0.9}),
    make_quote_response("2026-07-01 12:00", {"PHP": 57}),
    make_quote_response("2026-07-02", {"PHP": 56.12346, "EUR": None}),
    make_quote_response("2026-07-05", {"PHP": 55.5, "EUR": 0.91}),
    make_quote_response("2026-07-06", None),
]


def parse_quotes(spark, responses):
    return payloads.extract_quotes(make_feed_df(spark, "fx_responses", responses))


def test_daily_rates_use_first_quote_and_round_after_computing_change(spark):
    quotes_df = parse_quotes(spark, JULY_RESPONSES)
    assert quotes_df.count() == 8
    assert daily.order_rates(daily.daily_rate_changes(quotes_df)).collect() == [
        (date(2026, 7, 5), "USD", "EUR", 0.91, 0.9, 0.01),
        (date(2026, 7, 5), "USD", "PHP", 55.5, 56.1235, -0.6235),
        (date(2026, 7, 2), "USD", "PHP", 56.1235, 56.1234, 0.0),
        (date(2026, 7, 1), "USD", "EUR", 0.9, None, None),
        (date(2026, 7, 1), "USD", "PHP", 56.1234, None, None),
    ]


def test_rate_is_forward_filled_for_seven_days_and_never_backfilled(spark):
    days = ["2026-06-30", "2026-07-05", "2026-07-12", "2026-07-13"]
    payments_df = make_clean_payments_df(
        spark, *(make_payment("555", f"{day} 09:00:00") for day in days)
    )
    converted_df = conversion.payments_in_usd(
        payments_df, daily.rate_calendar(parse_quotes(spark, JULY_RESPONSES))
    )
    assert [usd for _, usd in rows(converted_df, "payment_date", "amount_usd")] == [
        None,
        10,
        10,
        None,
    ]


def test_invalid_rate_entry_is_dropped_without_affecting_others(spark):
    entries = '"A": 1e999, "B": "2", "C": {"x": 1, "x": 2}, "D": 0.1234567890123456789, "E": -0.0'
    oversized_int = 12345678901234567890123
    body = f'{{"rates": {{{entries}, "F": {oversized_int}}}, "time_last_update_unix": {oversized_int}}}'
    assert rows(
        parse_quotes(spark, [response(body)]), "target_currency", "exchange_rate"
    ) == [
        ("D", 0.1234567890123456789),
        ("E", 0.0),
        ("F", float(oversized_int)),
    ]


def test_bronze_counts_all_entries_and_silver_keeps_only_finite_rates(spark):
    invalid_values = [
        "null",
        '"5"',
        '""',
        '"NaN"',
        '"Infinity"',
        "true",
        "[2]",
        '{"B": 2}',
        "-1e999",
    ]
    responses = [
        response(f'{{"rates": {{"A": {value}, "B": 1}}}}') for value in invalid_values
    ]
    valid_df = payloads.extract_valid_payloads(
        make_feed_df(spark, "fx_responses", responses)
    )
    bronze_df = payloads.to_bronze_rows(valid_df)
    assert rows(bronze_df, "rate_entries") == [(2,)] * len(invalid_values)
    assert rows(payloads.to_silver_rows(bronze_df), "exchange_rate") == [(1,)] * len(
        invalid_values
    )


def test_landing_preserves_payloads_and_is_idempotent(spark, lake):
    document = {
        "notice": 'Über "x"\n\N{LINE SEPARATOR}',
        "rates": {"NEW": 1e-7},
        "tags": [None],
    }
    body = json.dumps(document, indent=2, ensure_ascii=False)
    responses = [response(body), response("{}", status=503)]
    pipeline.land(lake, make_feed_df(spark, "fx_responses", responses))
    pipeline.land(
        lake, make_feed_df(spark, "fx_responses", [*responses, response("{")])
    )

    landed, *failed = rows(pipeline.read_fetch_outcomes(lake))
    assert json.loads(landed[3]) == document and "\n" not in landed[3]
    assert [outcome for _, _, outcome, _ in failed] == ["http_error", "bad_body"]
    assert rows(lake.read(tables.FX_FAILED_FETCHES), "status_code") == [(200,), (503,)]
    assert "landing_date=2024-03-01" in lake.landing("exchange_rates").names()
    assert json.loads(pipeline.load_bronze(lake).first().payload) == document


def test_landing_does_not_publish_uncommitted_files_from_killed_job(spark, lake):
    fetch_response = response("{}")
    # Simulate the task output left behind when a job is killed before the final commit.
    landing_dir = Path(urlparse(lake.landing("exchange_rates").path).path)
    orphan_file = (
        landing_dir
        / "_temporary/0/task_1_0001_m_000000/landing_date=2024-03-01/part-0.json"
    )
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_text(
        json.dumps({"fetch_id": fetch_response["fetch_id"], "payload": "{}"})
    )

    pipeline.land(lake, make_feed_df(spark, "fx_responses", [fetch_response]))
    assert pipeline.read_landed_payloads(lake).count() == 1


def test_rerun_is_idempotent_and_late_quote_updates_two_days(spark, tmp_path):
    source = str(tmp_path / "source")
    root = str(tmp_path / "lake")
    write_feed_file(source, "fx_responses", JULY_RESPONSES)
    first_run_rows = rows(fx_end_to_end(spark, source, "rerun", root))
    lake = Lakehouse(spark, root, "rerun")
    silver_rows = rows(lake.read(tables.FX_SILVER))
    assert all(
        ingested_at <= processed_at for *_, ingested_at, processed_at in silver_rows
    )

    assert rows(fx_end_to_end(spark, source, "rerun", root)) == first_run_rows
    assert rows(lake.read(tables.FX_SILVER)) == silver_rows

    write_feed_file(
        source,
        "fx_responses",
        [make_quote_response("2026-07-03", {"EUR": 0.8}, fetched_at="2026-07-09")],
    )
    assert set(rows(fx_end_to_end(spark, source, "rerun", root))) - set(
        first_run_rows
    ) == {
        ("rerun", date(2026, 7, 3), "USD", "EUR", 0.8, 0.9, -0.1, 1),
        ("rerun", date(2026, 7, 5), "USD", "EUR", 0.91, 0.8, 0.11, 1),
    }


def test_evolved_schema_parses_payloads_that_widened_it(spark, lake):
    for fetch_response in (
        make_quote_response("2024-01-01", {"PEG": 2}),
        make_quote_response("2024-01-02", {"PEG": 2.5, "A.B": 3}),
    ):
        pipeline.land(lake, make_feed_df(spark, "fx_responses", [fetch_response]))
        schema = payload_schema.to_struct_type(pipeline.evolve_schema(lake))
    assert schema["rates"].dataType.simpleString() == "struct<A.B:bigint,PEG:double>"

    parsed_df = pipeline.read_landed_payloads(lake).select(
        from_json("payload", schema).alias("payload")
    )
    quotes_df = payloads.to_silver_rows(
        with_audit_time(parsed_df.select("payload.*"), "ingestion_timestamp")
    )
    rates = rows(quotes_df, "target_currency", "exchange_rate")
    assert rates == [("A.B", 3), ("PEG", 2), ("PEG", 2.5)]


def test_bronze_rows_stay_readable_as_inferred_schema_evolves(spark, lake):
    responses = [
        response("{}"),
        make_quote_response("2024-01-01", {"PEG": 2, "TXT": 1, "YES": True}),
        make_quote_response(
            "2024-01-02", {"PEG": 2.5, "peg": 3, "TXT": "4e0", "NO": " 5"}
        ),
    ]
    for run_number, fetch_response in enumerate(responses):
        pipeline.land(lake, make_feed_df(spark, "fx_responses", [fetch_response]))
        inferred.load(lake, run_number)
    assert rows(
        inferred.load(lake, 9), "run_number", "target_currency", "exchange_rate"
    ) == [
        (1, "PEG", 2),
        (1, "TXT", 1),
        (2, "PEG", 2.5),
        (2, "TXT", 4),
        (2, "peg", 3),
    ]
    bronze_rows = rows(
        inferred.read_bronze(lake), "fields.rates.PEG", "fields.rates.TXT"
    )
    assert bronze_rows == [(None, None), (2, "1"), (2.5, "4e0")]
