"""Tests that hash-based URL rule matching agrees with brute force. The URLs are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pytest
from pyspark.sql.functions import lit

from ledgerlake.llm import urls
from ledgerlake.llm.definitions import URL_VERDICTS_SQL
from ledgerlake.llm.jobs import URL_RULES, classify_urls
from ledgerlake.llm.urls import drop_blocked, apply_url_rules
from tests.compare import assert_tables_equal, rows

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string"


def get_url_verdicts(spark, page_urls, rules=URL_RULES, **options):
    pages_df = spark.createDataFrame(list(enumerate(page_urls)), PAGES_SCHEMA)
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **options
    )
    return [row[2:] for row in rows(result_df)]


def test_known_urls_get_expected_verdicts(spark):
    cases = {
        "https://WWW.Example.NET/en/a?b=/c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/#top": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://a.net?x=http://b.org/fr/": ("a.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert get_url_verdicts(spark, cases) == list(cases.values())


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_with_prefix_collisions_and_skewed_url(spark, monkeypatch):
    monkeypatch.setattr(urls, "_PREFIX_BYTES", 1)
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 3)))

    def random_path():
        return "".join(["/", *rng.choices("xy/", k=rng.randint(0, 4))])[
            : rng.randint(0, 5)
        ]

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    page_urls = [f"http://{random_host()}{random_path()}" for _ in range(1000)] + [
        "http://a.b/x/y"
    ] * 2000

    def brute_force_verdict(url):
        host, path = re.search("://([^/]*)(.*)", url).groups()
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return (host, path, *max(matches, default=(0, 0, None, "block"))[2:])

    assert get_url_verdicts(spark, page_urls, rules, default="block") == list(
        map(brute_force_verdict, page_urls)
    )


def test_handles_long_url_and_edge_case_rules(spark):
    long_url = f"http://{'a.' * 50_000}net{'/x' * 50_000}"
    rules = [
        ("NET", None, "allow"),
        ("net", "", "block"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    assert [row[2:] for row in get_url_verdicts(spark, [long_url, None], rules)] == [
        ("net", "block"),
        (None, "allow"),
    ]
    with pytest.raises(Exception, match="unknown verdict"):
        get_url_verdicts(spark, [long_url], [("net", "/", None)])


def test_handles_empty_inputs_duplicates_and_column_name_conflicts(spark):
    assert get_url_verdicts(spark, []) == []
    assert get_url_verdicts(spark, ["http://a.net/"], rules=[]) == [
        ("a.net", "/", None, "allow")
    ]
    pages_df = spark.createDataFrame(
        [(1, "http://a.org/")] * 2 + [(2, "http://a.net/")], PAGES_SCHEMA
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["verdict", "host", "row", "_salt", "a.b"], lit(7))
    )
    rules_df = spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    assert rows(drop_blocked(pages_df, rules_df)) == rows(
        pages_df.filter("page_id = 1")
    )
    assert rows(apply_url_rules(pages_df, rules_df), "verdict", "_salt") == [
        ("allow", 7)
    ] * 2 + [("block", 7)]


def test_sample_pages_match_reference_sql(spark, sample_source):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_source('sf0.1')}/pages.parquet").create_view(
        "pages"
    )
    expected = connection.sql(URL_VERDICTS_SQL).to_arrow_table()
    assert_tables_equal(classify_urls(spark, sample_source("sf0.1")), expected)
