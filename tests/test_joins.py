"""Tests for joins with skewed keys and broadcast limits, and for substring matching."""

import random

import pytest
from pyspark.sql import functions as F

from roadtoll.operators.joins import (
    attach_child_summary,
    lookup_join,
    shuffle_join,
    skew_safe_join,
    star_join,
)
from roadtoll.operators.lineage import BROADCAST_LIMIT_SETTING
from roadtoll.operators.matching import join_first_containing_match
from tests.helpers import assert_same_rows, frame, get_physical_plan, rows, settings

# Lower the AQE thresholds so that a small table counts as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize(("hot_key", "how"), [("7", "left_semi"), ("NULL", "left")])
def test_skew_safe_join_splits_hot_key_when_plain_join_does_not(spark, hot_key, how):
    facts_df = spark.range(30_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    lookup_df = spark.range(20_000).groupBy(F.expr("id % 15000 AS key")).count()
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        plain_df, skew_safe_df = (
            join(facts_df, lookup_df, ["key"], how)
            for join in (shuffle_join, skew_safe_join)
        )
        assert_same_rows(skew_safe_df.collect(), plain_df.collect())
    assert "skew=true" in get_physical_plan(skew_safe_df)
    assert "skew=true" not in get_physical_plan(plain_df)


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_safe_join(
            frame(spark, "key int", [1]), frame(spark, "key bigint", [1]), ["key"]
        )


@pytest.mark.parametrize(
    ("limit", "strategy"), [("5000", "BroadcastHashJoin"), ("500", "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_within_size_limit(spark, limit, strategy):
    lookup_df = frame(spark, "key int, note string", [(1, "x" * 1000)])
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = lookup_join(
            frame(spark, "key int", [1, 2, None]), lookup_df, ["key"]
        )
    assert_same_rows(joined_df.collect(), [(1, "x" * 1000), (2, None), (None, None)])
    assert strategy in get_physical_plan(joined_df)


def test_child_summary_ignores_children_with_null_keys(spark):
    parents_df = frame(spark, "id int", [1, 2, None])
    children_df = frame(spark, "id int", [1, 1, None])
    assert_same_rows(
        rows(attach_child_summary(parents_df, children_df, "id", "n")),
        [(1, 2), (2, 0), (None, 0)],
    )


def test_star_join_matches_plain_join_and_aggregate(spark):
    rng = random.Random(2)
    keys = [1, 1, 1, 2, 3, None]
    facts_df = frame(
        spark, "a int, b int, n int", [(*rng.choices(keys, k=2), n) for n in range(40)]
    )
    dim_a_df = frame(
        spark, "a int, x string", [(rng.choice(keys), x) for x in ["p", "q", None] * 3]
    )
    dim_b_df = frame(
        spark, "b int, y string", [(rng.choice(keys), y) for y in ["r", "s"] * 3]
    )
    totals_df = star_join(facts_df, {"a": dim_a_df, "b": dim_b_df}, ["n"])
    assert_same_rows(
        rows(totals_df),
        rows(
            facts_df.join(dim_a_df, "a").join(dim_b_df, "b").groupBy("x", "y").sum("n")
        ),
    )


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(3)

    def generate_word(length_bound):
        return "".join(rng.choices("ab.(\N{KANGAROO}", k=rng.randrange(length_bound)))

    names = list({generate_word(5) for _ in range(200)})
    entries = [(line, generate_word(12), line * 10) for line in range(30)]
    matched_df = join_first_containing_match(
        frame(spark, "name string", [*names, None]),
        "name",
        frame(
            spark,
            "line int, text string, figure int",
            [*reversed(entries), (-1, None, 5)],
        ),
        "text",
        ["line"],
    )
    expected = [
        (name, next((value for _, text, value in entries if name in text), None))
        for name in names
    ]
    assert_same_rows(rows(matched_df), [*expected, (None, None)])
