"""Edge-case tests for column functions. Email addresses and malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from ledgerlake.functions import csv_text, dates, json_text, money, text
from tests.builders import utc


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function and return a dict mapping each input value to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, (row[0] for row in df.select(column_fn(col("value"))).collect()))
    )


def test_parses_mixed_date_formats(spark):
    expected = {
        "2024-03-04": date(2024, 3, 4),
        " 2024-3-4 ": date(2024, 3, 4),
        "03/04/2024": date(2024, 3, 4),
        "2/29/2024": date(2024, 2, 29),
        "1900-01-01": date(1900, 1, 1),
        "12/31/2099": date(2099, 12, 31),
    }
    invalid = [
        "2/29/2023",
        "31/01/2024",
        "1/1/2100",
        "2024-03",
        "2024-03-04 10:00",
        "",
        None,
    ]
    expected |= dict.fromkeys([*invalid, "2024-03-04\n", "\t2024-03-04", "2024-0-1"])
    assert evaluate(spark, dates.parse_mixed_date, list(expected)) == expected


def test_iso_only_parsing_uses_fallback_for_slash_dates(spark):
    def parse(value):
        return dates.parse_mixed_date(value, fallback=date(2026, 7, 28), iso_only=True)

    expected = {"2026-06-28": date(2026, 6, 28), "06/28/2026": date(2026, 7, 28)}
    assert evaluate(spark, parse, list(expected)) == expected


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(spark):
    expected = {
        raw_value: utc(raw_value.strip()).timestamp()
        for raw_value in (
            "2024-03-10 02:30:00",
            " 1900-01-01 00:00:00 ",
            "2099-12-31 23:59:59",
        )
    }
    invalid = ["2024-03-10 23:59:60", "2024-03-10 02:30:00Z", "2023-02-29 01:00:00"]
    expected |= dict.fromkeys(invalid)

    def to_epoch_seconds(value):
        return unix_seconds(dates.parse_utc_timestamp(value))

    assert evaluate(spark, to_epoch_seconds, list(expected)) == expected


def test_utc_date_changes_at_utc_midnight(spark):
    expected = {
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        86_400: date(1970, 1, 2),
    }
    days = evaluate(
        spark, lambda s: dates.utc_date(timestamp_seconds(s)), list(expected), "long"
    )
    assert days == expected


def test_month_end_range_includes_both_bounds(spark):
    expected = {
        date(2024, 1, 30): None,
        date(2024, 1, 31): [date(2024, 1, 31)],
        date(2024, 3, 30): [date(2024, 1, 31), date(2024, 2, 29)],
    }

    def month_ends_since_january(end_date):
        return dates.month_end_range(lit(date(2024, 1, 31)), end_date)

    assert evaluate(spark, month_ends_since_january, list(expected), "date") == expected


def test_normalizes_emails(spark):
    expected = {
        " Ana+7@Example.org ": "ana@example.org",
        "a.b+c+d@x+y.example": "a.b@x+y.example",
        "ÅS A@x.example": "ås a@x.example",
    }
    expected |= dict.fromkeys(["+tag@x.example", "a@", "a+b@c@d", "none", "", None])
    assert evaluate(spark, text.normalize_email, list(expected)) == expected


def test_money_rounds_half_up_from_shortest_decimal_representation(spark):
    expected = {2.675: Decimal("2.68"), 1.005: Decimal("1.01"), 0.005: Decimal("0.01")}
    expected |= dict.fromkeys([0.004, -3.0, 1e12, 1e300, float("inf")])
    assert evaluate(spark, money.positive_money, list(expected), "double") == expected


def test_monthly_emi_matches_exact_arithmetic(spark):
    rng = Random(1)
    cases = [(100_000, 2_000, 3), (1, 0, 2), (10**14 - 1, 99_999, 1)] + [
        (rng.randrange(1, 10**7), rng.randrange(4_000), rng.randint(1, 600))
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        [
            (Decimal(cents) / 100, Decimal(apr_bps) / 100, term)
            for cents, apr_bps, term in cases
        ],
        "principal decimal(18, 2), apr decimal(5, 2), term int",
    )
    actual = df.select(money.monthly_emi(*map(col, df.columns))).collect()
    assert [row[0] * 100 for row in actual] == [
        floor(Fraction(cents * (10_000 + apr_bps), 10_000 * term) + Fraction(1, 2))
        for cents, apr_bps, term in cases
    ]


def test_convert_currency_matches_sql_function(spark):
    money.register_sql_functions(spark)
    df = spark.createDataFrame(
        [(555.0, 55.5), (1.0, 0.0), (1.0, None)], "x double, r double"
    )
    converted_df = df.select(
        money.convert_currency(col("x"), col("r"), 2.0),
        expr("convert_currency(x, r, 2)"),
        expr("convert_currency(x, r)"),
    )
    assert converted_df.collect() == [(20.0, 20.0, 10.0), (None,) * 3, (None,) * 3]


def test_snake_case_column_function_matches_python_version(spark):
    rng = Random(2)
    names = ["TXNRef#", "Status2Code", "\N{BOM}loan-ID\n", "#"]
    names += ["".join(rng.choices("aZY9_ é\n", k=7)) for _ in range(300)]
    actual = evaluate(spark, text.snake_case, names)
    assert [actual[name] for name in names[:4]] == [
        "txn_ref",
        "status2_code",
        "loan_id",
        "",
    ]
    assert actual == {name: text.snake_case_name(name) for name in names}


@given(st.text())
def test_snake_case_is_idempotent(name):
    normalized = text.snake_case_name(name)
    assert text.snake_case_name(normalized) == normalized


def test_fingerprint_avoids_concatenation_collisions(spark):
    pairs = [
        ("a", "bc"),
        ("ab", "c"),
        ("", None),
        (None, ""),
        ("-", None),
        (None, None),
        ("", ""),
    ]
    hash_df = spark.createDataFrame(pairs, "x string, y string").select(
        text.fingerprint("x", "y")
    )
    assert hash_df.distinct().count() == len(pairs)


def is_strict_json_object(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(body, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_is_json_object_matches_strict_parser(spark):
    rng = Random(3)
    valid_json = (
        '{"a": [1, -2.5e3, {"marker": null}], "b\\"": "x\\u00e9\\n", "marker": true} '
    )
    bodies = ["{}", "{},{}", "{}]", '{},{"marker":"1"}]', "{'a':1}", '{"a":NaN}']
    bodies += ['{"a":1,}', "[{}]"]
    bodies += [
        '{"a":01}',
        '{"a":1,"a":2}',
        '{"a":1e999}',
        '{"a":"\t"}',
        "\f{}",
        "{}/**/",
        "",
        "1",
    ]
    for _ in range(3_000):
        pos = rng.randrange(len(valid_json))
        inserted = rng.choice(["", *'{}[]",:\\ 0-.e\n\t'])
        bodies.append(
            valid_json[:pos] + inserted + valid_json[pos + rng.choice([0, 1, 1, 9]) :]
        )
    assert evaluate(spark, json_text.is_json_object, bodies) == {
        body: is_strict_json_object(body) for body in bodies
    }


def test_infers_json_value_types(spark):
    expected = {
        "null": "void",
        '"5"': "string",
        '"{\\"a\\": \\"b\\\\"': "string",
        "false": "boolean",
        '{"x": 1, "x": "2"}': "struct",
        '["a"]': "array",
        "-9223372036854775808": "bigint",
        "9223372036854775808": "double",
        "5.0": "double",
        "5e0": "double",
        "1e999": "double",
    }

    def infer_field_type(value):
        masked = json_text.with_strings_emptied(concat(lit('{":" : '), value, lit("}")))
        return json_text.infer_value_type(
            json_text.parse_json(masked, "map<string, string>")[":"]
        )

    assert evaluate(spark, infer_field_type, list(expected)) == expected


def test_parses_very_long_strings_without_truncation(spark):
    body = json.dumps({"notice": 'a"\\' * 200_000, "n": 1})
    assert (
        evaluate(spark, json_text.with_strings_emptied, [body])[body]
        == '{"notice": "", "n": 1}'
    )
    line = '"' + 'a"",' * 200_000 + '",b'

    def parse_first_field(value):
        return csv_text.unquote(csv_text.split_csv_line(value, 2)[0])

    assert evaluate(spark, parse_first_field, [line])[line] == 'a",' * 200_000
