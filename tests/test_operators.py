"""Test generic operators against reference implementations, with skewed keys and large-input plans."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from hashlib import md5
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lag,
    levenshtein,
    lit,
    overlay,
    raise_error,
    row_number,
    spark_partition_id,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from ledgerlake.operators import conform
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.frequent import find_frequent_values
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.quality import (
    KeyViolation,
    Rule,
    build_quality_report,
    require_primary_key,
)
from ledgerlake.operators.ranking import filter_latest_extract
from ledgerlake.operators.running import with_running_totals
from ledgerlake.operators.sampling import stratified_sample
from ledgerlake.operators.sessions import with_close_predecessor, with_session_start
from ledgerlake.operators.similarity import (
    generate_candidate_pairs,
    join_within_two_edits,
)
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share key 0 and one timestamp; some keys are null."""
    return spark.range(8_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 501 END AS key",
        "timestamp_seconds(if(id % 2 = 0, 0, hash(id) % 9000)) AS time",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 300).selectExpr("id AS key", "id * 2 AS detail")
    assert rows(lookup_join(skewed, lookup_df, ["key"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = lookup_join(skewed, spark.range(501).toDF("key"), ["key"], "left")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "key").collect()
    )
    assert max(partition_sizes.values()) < 8_000 / 5


def test_running_totals_match_plain_window(skewed):
    order_by = ["time", desc("id")]
    window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = skewed.select(
        "*", row_number().over(window), F.sum("id").over(window)
    )
    totals_df = with_running_totals(
        skewed, ["key"], order_by, {"number": lit(1), "sum": col("id")}
    )
    assert rows(totals_df) == rows(expected_df)


def test_running_totals_spread_hot_key_with_tied_timestamps(skewed):
    totals_df = with_running_totals(skewed, ["key"], ["time", "id"], {"number": lit(1)})
    partitioned_rows = totals_df.select(spark_partition_id(), "key", "number").collect()
    assert len({partition for partition, key, _ in partitioned_rows if key == 0}) > 1


def test_close_predecessors_match_plain_lag(skewed):
    previous = lag(struct("id", "time")).over(
        Window.partitionBy("key").orderBy("time", "id")
    )
    gap = unix_seconds("time") - unix_seconds("previous.time")
    expected_df = skewed.withColumn("previous", previous).filter(gap <= 300)
    assert rows(with_close_predecessor(skewed, ["key"], "time", "id", 300)) == rows(
        expected_df
    )


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    seconds = [-11, -1, 9, 9, 19, 30, 31, 100]
    events_df = spark.createDataFrame(
        [("k", second) for second in seconds], "key string, s int"
    )
    timestamped_df = events_df.withColumn("time", timestamp_seconds("s"))
    sessions_df = with_session_start(timestamped_df, ["key"], "time", 10).select(
        "s", unix_seconds("session_start")
    )
    assert rows(sessions_df) == list(
        zip(seconds, [-11, -11, -11, -11, -11, 30, 30, 100])
    )


@pytest.mark.parametrize("max_sorted_rows", [1, 2, 1_000])
def test_stratified_sample_is_exact_when_quota_ends_inside_hash_bucket(
    spark, max_sorted_rows
):
    hashed_ids = sorted(
        (md5(f"5:{n}".encode()).hexdigest(), str(n)) for n in range(2_000)
    )
    quota = next(
        n for n in range(900, 2_000) if hashed_ids[n - 1][0][:4] == hashed_ids[n][0][:4]
    )
    population_df = spark.range(2_003).selectExpr(
        "string(id) AS id", "if(id < 2000, 'a', 'b') AS pool"
    )
    fractions = {
        "a": Fraction(quota, 2_000),
        "b": Fraction(33, 100),
        "absent": Fraction(1),
    }
    sample_df = stratified_sample(
        population_df, "pool", fractions, "id", 5, max_sorted_rows
    )
    assert rows(sample_df, "draw_key", "id") == hashed_ids[:quota]


def test_connected_components_handle_long_chains_and_high_degree_links(spark):
    chain = [(node, f"chain {node + step}") for node in range(300) for step in (0, 1)]
    star = [(node, "crowd") for node in range(1_000, 3_000)]
    isolated = [(5_000, "own"), (5_000, "own")]
    memberships_df = spark.createDataFrame(
        chain + star + isolated, "node int, link string"
    )
    grouped = connected_components(memberships_df).groupBy("component")
    assert rows(
        grouped.agg(F.min("node"), F.max("node"), F.count("*")).drop("component")
    ) == [
        (0, 299, 300),
        (1_000, 2_999, 2_000),
    ]


def test_connected_components_are_empty_without_shared_links(spark):
    memberships_df = spark.createDataFrame(
        [(1, "a"), (2, "b")], "node int, link string"
    )
    assert connected_components(memberships_df).isEmpty()


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right, 1):
            substitution_cost = previous[column - 1] + (a != b)
            current.append(
                min(substitution_cost, previous[column] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def test_fuzzy_join_matches_brute_force(spark):
    rng = Random(4)
    known_words = {
        "".join(rng.choices("ab😀", k=rng.randrange(16))) for _ in range(150)
    }
    edited_words = set()
    for word in sorted(known_words):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos] + rng.choice(["", "a", "é"]) + word[pos + rng.randrange(2) :]
            )
        edited_words.add(word)
    left_df = spark.createDataFrame(
        [(1, word) for word in edited_words], "block int, typed string"
    )
    right_df = spark.createDataFrame(
        [(1, word) for word in known_words], "block int, known string"
    )
    distances = [(a, b, edit_distance(a, b)) for a in edited_words for b in known_words]
    matches_df = join_within_two_edits(
        left_df, right_df, ["block"], "typed", "known"
    ).drop("block")
    assert rows(matches_df) == sorted(pair for pair in distances if pair[2] <= 2)


def test_frequent_values_are_exact_at_threshold(spark):
    values = ["often"] * 10 + ["nearly"] * 9 + [str(n) for n in range(81)] + [None] * 50
    df = spark.createDataFrame([(value,) for value in values], "value string")
    assert rows(find_frequent_values(df, "value", Fraction(1, 10))) == [
        ("often", 10, 100)
    ]


def test_filter_latest_extract_handles_empty_input(spark):
    assert filter_latest_extract(
        spark.createDataFrame([], "file string"), "file"
    ).isEmpty()


def test_flatten_structs_prefixes_only_colliding_fields(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, struct(2 AS id, struct(3 AS `a.b`) AS deep) AS part"
    )
    assert conform.flatten_structs(nested_df).first().asDict() == {
        "id": 1,
        "part_id": 2,
        "a.b": 3,
    }


def test_snake_case_columns_raises_on_name_collision(spark):
    assert conform.snake_case_columns(spark.sql("SELECT 1 AS `Loan ID`")).columns == [
        "loan_id"
    ]
    with pytest.raises(ValueError, match="loan_id"):
        conform.snake_case_columns(spark.sql("SELECT 1 AS `Loan ID`, 2 AS loanId"))


def test_conform_schema_splits_all_rows_into_valid_and_rejected(spark):
    raw_df = spark.createDataFrame(
        [("1", "2.5"), ("2", None), ("3", "x"), (None, "y")], "id string, rate string"
    )
    schema = StructType().add("id", "integer", nullable=False).add("rate", "double")
    valid_df, rejected_df = conform.conform_schema(raw_df, schema)
    assert rows(valid_df) == [(1, 2.5), (2, None)]
    assert rows(rejected_df) == [(None, "y", "id", 2), ("3", "x", "rate", 1)]


def test_quality_report_evaluates_every_configured_rule(spark):
    tables = {
        "child": spark.createDataFrame([(1,), (1,), (3,), (None,), (None,)], "n int"),
        "parent": spark.createDataFrame([(1,), (1,)], "id int"),
        "empty": spark.createDataFrame([], "n int"),
    }
    rules = [
        Rule("present", "child", "n", "not_null"),
        Rule("once", "child", "n", "unique"),
        Rule("known", "child", "n", "references", ("parent", "id")),
        Rule("small", "child", "n", "range", (1, 3)),
        Rule("nothing", "empty", "n", "unique"),
    ]
    assert rows(build_quality_report(tables, rules)) == [
        ("known", 5, 1, False),
        ("nothing", 0, 0, True),
        ("once", 5, 2, False),
        ("present", 5, 2, False),
        ("small", 5, 0, True),
    ]
    with pytest.raises(ValueError, match="unknown test"):
        Rule("typo", "child", "n", "notnull")


@pytest.mark.parametrize("keys", [[(1, "a"), (1, "a")], [(1, None)]])
def test_require_primary_key_rejects_duplicate_and_null_keys(spark, keys):
    with pytest.raises(KeyViolation):
        require_primary_key(
            spark.createDataFrame(keys, "n int, s string"), ["n", "s"], "table"
        )


def test_candidate_pairs_scale_linearly_with_full_recall_for_shared_prefixes(spark):
    rng = Random(6)

    def make_names_df(count, column):
        names = [
            "maria cristina " + "".join(rng.choices(ascii_lowercase, k=7))
            for _ in range(count)
        ]
        return spark.createDataFrame(
            [(1, name) for name in names], f"block int, {column} string"
        )

    pair_counts = []
    for count in (500, 1000):
        known_df = make_names_df(count, "known")
        edited_df = known_df.select(
            "block", overlay("known", lit("#"), 18, 2).alias("typed")
        )
        pairs_df = generate_candidate_pairs(
            edited_df, known_df, ["block"], "typed", "known"
        )
        matched_name = when(levenshtein("typed", "known") <= 2, col("known"))
        pair_count, match_count = pairs_df.agg(
            F.count("*"), count_distinct(matched_name)
        ).first()
        assert match_count == count
        pair_counts.append(pair_count)
    assert pair_counts[1] < 2.3 * pair_counts[0] and pair_counts[1] < 50 * 1000


@pytest.mark.usefixtures("as_if_large")
def test_likely_keys_detect_hot_key_without_evaluating_input(spark, skewed):
    lookup_df = spark.range(501).toDF("key")
    likely_keys_df = skewed.select("key")
    failing_df = skewed.withColumn("key", raise_error(lit("computed")).cast("long"))
    lookup_join(failing_df, lookup_df, ["key"], likely_keys=likely_keys_df)
    joined_df = lookup_join(
        skewed, lookup_df, ["key"], "left", likely_keys=likely_keys_df
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "key").collect()
    )
    assert (
        sum(partition_sizes.values()) == 8_000
        and max(partition_sizes.values()) < 8_000 / 5
    )
