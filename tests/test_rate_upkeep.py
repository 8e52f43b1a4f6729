"""Test that rates and quote controls update incrementally and match a full rebuild."""

from __future__ import annotations

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake.lakehouse import tables
from ledgerlake.marts.controls import run_quote_controls
from ledgerlake.marts.data_quality import STANDARD_RULES
from ledgerlake.marts.dimensions import currency_dimension
from ledgerlake.marts.markets import build_standard_currencies
from ledgerlake.operators.quality import build_quality_report
from ledgerlake.rates.daily import daily_rate_changes, rate_calendar
from ledgerlake.rates.payloads import extract_quotes
from ledgerlake.rates.summaries import upsert_daily_summaries
from ledgerlake.sources.storage import JsonStateStore
from tests.awkward import awkward_feeds
from tests.builders import make_feed_df, make_quote_response
from tests.compare import rows

QUOTE_RULES = [rule for rule in STANDARD_RULES if rule.table == "quotes"]


def append_fx_quotes(lake, *responses):
    lake.table(tables.FX_SILVER).append(
        extract_quotes(make_feed_df(lake.spark, "fx_responses", responses))
    )


def test_out_of_order_edge_case_quotes_match_full_rebuild(spark, lake):
    responses = list(awkward_feeds()["fx_responses"])
    random.Random(0).shuffle(responses)
    for batch in (responses[::2], responses[1::2] + responses[:20]):
        append_fx_quotes(lake, *batch)
        summary_quotes_df, controls = upsert_daily_summaries(lake), run_quote_controls(
            lake, QUOTE_RULES
        )
    quotes_df = lake.read(tables.FX_SILVER)
    build_dimension = partial(currency_dimension, build_standard_currencies(spark))
    for transform in (daily_rate_changes, rate_calendar, build_dimension):
        assert rows(transform(summary_quotes_df)) == rows(transform(quotes_df)) != []
    expected = rows(
        build_quality_report({"quotes": quotes_df}, QUOTE_RULES).drop("passed")
    )
    assert sorted(control[:3] for control in controls) == expected


def test_month_partition_is_rewritten_only_when_quote_changes_summary(lake):
    def upsert_and_get_rates(*quotes):
        append_fx_quotes(
            lake,
            *(
                make_quote_response(quoted_at, {"PHP": rate})
                for quoted_at, rate in quotes
            ),
        )
        return [rate for (rate,) in rows(upsert_daily_summaries(lake), "exchange_rate")]

    get_versions = lake.table(tables.FX_DAY_SUMMARIES).versions
    initial_quotes = [
        ("2024-01-05 01:00", 0),
        ("2024-01-05 02:00", 50),
        ("2024-01-05 20:00", 53),
    ]
    assert upsert_and_get_rates(*initial_quotes, ("2024-02-05", 60)) == [0, 50, 53, 60]
    versions_before = get_versions()
    assert upsert_and_get_rates(
        *initial_quotes, ("2024-01-05 12:00", 1), ("2024-01-05 20:00", 54)
    ) == [0, 50, 53, 60]
    assert get_versions() == versions_before
    assert upsert_and_get_rates(("2024-01-05 20:00", 52), ("2024-01-05 23:00", -1)) == [
        0,
        50,
        52,
        60,
    ]
    assert [
        day.month
        for day, version in get_versions().items()
        if version != versions_before[day]
    ] == [1]


def test_batch_interrupted_after_saving_state_is_counted_exactly_once(
    lake, monkeypatch
):
    def save_and_fail(store, state):
        original_save(store, state)
        raise OSError("cut off")

    original_save = JsonStateStore.save
    append_fx_quotes(lake, make_quote_response("2024-01-05", {"PHP": 50, "EUR": 0}))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(JsonStateStore, "save", save_and_fail)
        run_quote_controls(lake, QUOTE_RULES)
    append_fx_quotes(lake, make_quote_response("2024-01-06", {"PHP": -1}))
    assert [control[1:3] for control in run_quote_controls(lake, QUOTE_RULES)] == [
        (3, 2),
        (3, 0),
    ]
    assert [control[1:3] for control in run_quote_controls(lake, QUOTE_RULES[:1])] == [
        (3, 2)
    ]
