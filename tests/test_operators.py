"""Tests that generic operators match plain or brute-force versions and distribute hot keys."""

import random
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from hubwright.operators.as_of import as_of_join
from hubwright.operators.components import connected_components
from hubwright.operators.grouping import get_first_row_per_key
from hubwright.operators.ordering import number_rows, add_running_total
from hubwright.operators.skew import lookup_join, lookup_columns, tiled_join
from tests.comparing import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_FACT_ROWS = 600_000


@pytest.fixture
def facts(spark) -> DataFrame:
    """Skewed fact table in which 50% of rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 1000 END AS key"
    return spark.range(NUM_FACT_ROWS).selectExpr("id", key_expr)


def compute_checksum(df: DataFrame) -> tuple:
    return tuple(df.agg(F.count("*"), F.sum(F.hash(*sorted(df.columns)))).first())


def get_max_hot_key_share(df: DataFrame) -> float:
    hot_key_df = df.withColumn("task", F.spark_partition_id()).filter("key = 0")
    partition_counts = [
        count for _, count in hot_key_df.groupBy("task").count().collect()
    ]
    return max(partition_counts) / sum(partition_counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(frame, facts, how):
    dimension_df = frame(
        "key BIGINT, name STRING", (0, "a"), (0, "b"), (3, "c"), (None, "d")
    )
    salted_df = lookup_join(facts, dimension_df, ["key"], how)
    assert compute_checksum(salted_df) == compute_checksum(
        facts.join(dimension_df, "key", how)
    )


def test_lookup_join_distributes_hot_key(frame, facts):
    assert (
        get_max_hot_key_share(lookup_join(facts, frame("key BIGINT", (0,)), ["key"]))
        < 0.5
    )


def test_lookup_columns_distributes_hot_key_in_last_column(spark, facts):
    facts = facts.withColumn("other", F.col("id") % 900)
    actual_df = lookup_columns(
        facts, spark.range(800).selectExpr("id", "-id"), ["other", "key"]
    )
    expected_df = facts.filter("key < 800 AND other < 800").selectExpr(
        "id", "-key key", "-other other"
    )
    assert compute_checksum(actual_df) == compute_checksum(expected_df)
    assert get_max_hot_key_share(actual_df) < 0.5


def test_lookup_join_rejects_join_types_incompatible_with_salting(facts):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, facts, ["key"], "full")


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df = spark.range(4000).selectExpr("id AS a", "IF(id < 3500, 0, id) AS key")
    right_df = spark.range(4000).selectExpr("id AS b", "IF(id < 1500, 0, id) AS key")
    tiled_df = tiled_join(left_df, right_df, ["key"])
    assert compute_checksum(tiled_df) == compute_checksum(left_df.join(right_df, "key"))
    assert get_max_hot_key_share(tiled_df) < 0.6


def test_as_of_join_selects_latest_version_at_or_before_event_time(frame, facts):
    versions_df = frame(
        "key BIGINT, since BIGINT, name STRING",
        *[(0, 10, "a"), (0, 500, None), (0, 9000, "c"), (3, 1003, "d")],
        *[(3, None, "undated"), (None, 0, "keyless")],
    )
    facts = facts.withColumn("time", F.when(F.col("id") % 7 > 0, F.col("id")))
    joined_df = as_of_join(facts, versions_df, ["key"], "time", "since")
    expected_df = facts.selectExpr(
        "*",
        """CASE WHEN key = 0 AND time >= 9000 THEN 9000 WHEN key = 0 AND time >= 500 THEN 500
                WHEN key = 0 AND time >= 10 THEN 10 WHEN key = 3 AND time >= 1003 THEN 1003L
           END AS since""",
        "decode(since, 10, 'a', 9000, 'c', 1003, 'd') AS name",
    )
    assert compute_checksum(joined_df) == compute_checksum(expected_df)
    assert get_max_hot_key_share(joined_df) < 0.5


def test_first_row_per_key_breaks_ties_by_remaining_columns(frame):
    rows = [(1, 2, "a"), (1, 1, "c"), (1, 1, "b"), (None, 5, "x"), (None, None, "y")]
    first_rows_df = get_first_row_per_key(
        frame("key INT, rank INT, `a.b` STRING", *rows), ["key"], ["rank"]
    )
    assert collect_sorted_tuples(first_rows_df) == [(None, None, "y"), (1, 1, "b")]


@pytest.mark.parametrize("size", [0, 1000])
def test_row_numbers_are_consecutive_across_partitions(spark, size):
    df = spark.range(size).select(F.md5(F.col("id").cast("string")).alias("name"))
    numbered_rows = collect_sorted_tuples(number_rows(df, ["name"], "number", start=5))
    assert [row_number for _, row_number in numbered_rows] == list(range(5, 5 + size))


def test_running_total_accumulates_across_partitions_for_hot_key(frame):
    rng = random.Random(1)
    rows = [
        (rng.choice("abbbbbbc"), n, rng.choice([None, -2, 0, 7])) for n in range(800)
    ]
    totals_df = add_running_total(
        frame("key STRING, n INT, v INT", *rows), ["key"], ["n"], "v", "total"
    )
    actual = collect_sorted_tuples(totals_df, "key", "n", "total")
    for key in "abc":
        expected = accumulate(
            value or 0 for row_key, _, value in rows if row_key == key
        )
        assert [total for row_key, _, total in actual if row_key == key] == list(
            expected
        )


def test_connected_components_on_chain_star_and_random_edges(frame):
    rng = random.Random(2)
    chain = rng.sample(range(120), 120)
    edges = list(zip(chain, chain[1:])) + [(1300, leaf) for leaf in range(1000, 1300)]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    edges += [(3000, 3000), *edges[:5]]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected |= dict.fromkeys(merged, merged)

    labels = connected_components(frame("a INT, b INT", *edges)).collect()
    sizes = Counter(component for _, component in labels)
    assert sorted(node for node, _ in labels) == sorted(expected)
    for node, component in labels:
        assert component in expected[node] and sizes[component] == len(expected[node])


def test_connected_components_is_empty_without_edges(frame):
    assert connected_components(frame("a INT, b INT")).isEmpty()


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )
