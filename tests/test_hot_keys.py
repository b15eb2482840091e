"""Tests for salted joins: equivalence to plain joins, and task skew with adaptive query execution (AQE) disabled."""

from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from roadtoll.operators.hot_keys import (
    MIN_HOT_ROWS_SETTING,
    find_heavy_hitters,
    salted_full_join,
    salted_join,
    sample_key_frequencies,
)
from roadtoll.operators.joins import (
    attach_child_summary,
    lookup_join,
    shuffle_join,
    skew_safe_join,
)
from roadtoll.operators.lineage import BROADCAST_LIMIT_SETTING
from roadtoll.quality.queries import victim_crash_ledger
from roadtoll.reports.queries import rate_by_demographics
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    rows,
    settings,
    shuffled_rows,
)

NUM_TASKS = 24


@pytest.fixture(autouse=True)
def without_adaptive_execution(spark):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        MIN_HOT_ROWS_SETTING: "1000",
        BROADCAST_LIMIT_SETTING: "0",
    }
    with settings(spark, conf):
        yield


def create_skewed_facts_df(spark, hot_key, num_rows=30_000):
    return spark.range(num_rows, numPartitions=4).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )


def create_lookup_df(spark):
    return spark.range(25_000).selectExpr("id % 20000 AS key", "id AS value")


def compute_task_skew_ratio(joined_df):
    rows_per_task = dict(
        rows(
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    )
    return max(rows_per_task.values()) / max(
        median(rows_per_task.get(task, 0) for task in range(NUM_TASKS)), 1
    )


def test_only_keys_that_would_overload_a_task_are_hot(spark):
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 10 = 1 THEN 1 WHEN id % 50 = 2 THEN 2 ELSE id END"
    )
    frequencies = sample_key_frequencies(spark.range(150_000), key, NUM_TASKS)
    assert frequencies.rows == pytest.approx(150_000, rel=0.05)
    assert frequencies.hot(NUM_TASKS) == pytest.approx(
        {None: NUM_TASKS / 3, 1: NUM_TASKS / 15}, rel=0.1
    )
    assert sample_key_frequencies(spark.range(0), key, NUM_TASKS).hot(NUM_TASKS) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    left = create_skewed_facts_df(spark, "array(7, NULL, -1)[id % 9 div 3]", 15_000)
    salted_df = salted_join(left, create_lookup_df(spark), ["key"], how)
    assert "lane" in get_physical_plan(salted_df)
    assert_same_rows(
        rows(salted_df), rows(left.join(create_lookup_df(spark), "key", how))
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize(
    "join",
    [
        skew_safe_join,
        lookup_join,
        lambda parents, children, on: attach_child_summary(parents, children, *on, "n"),
    ],
    ids=["skew_safe_join", "lookup_join", "attach_child_summary"],
)
def test_skewed_join_keeps_task_load_below_twice_the_median(spark, join, hot_key):
    left = create_skewed_facts_df(spark, hot_key)
    right = create_lookup_df(spark).filter("value < 20000")
    assert compute_task_skew_ratio(shuffle_join(left, right, ["key"], "left")) > 10
    assert compute_task_skew_ratio(join(left, right, ["key"])) < 2


def test_two_sided_salting_spreads_key_hot_on_both_sides(spark):
    with settings(spark, {MIN_HOT_ROWS_SETTING: "100"}):
        left = create_skewed_facts_df(spark, 7, 900)
        right = create_skewed_facts_df(spark, "7 + id % 2", 1200).toDF("key", "other")
        salted_df = salted_join(left, right, ["key"], both_sides=True)
    assert sorted(rows(salted_df)) == sorted(rows(left.join(right, "key")))
    assert compute_task_skew_ratio(salted_df) < 2.5


def test_salting_is_skipped_without_hot_keys(spark):
    assert "Generate" not in get_physical_plan(
        salted_join(
            create_skewed_facts_df(spark, "id"),
            create_lookup_df(spark),
            ["key"],
            both_sides=True,
        )
    )


def test_salted_join_supports_composite_keys_and_map_columns(spark):
    left = create_skewed_facts_df(spark, 7).withColumns(
        {"name": F.expr("struct(string(key))"), "notes": F.expr("map(id, id)")}
    )
    right = (
        create_lookup_df(spark)
        .filter("value < 20000")
        .withColumn("name", F.expr("struct(string(key))"))
    )
    assert (
        compute_task_skew_ratio(salted_join(left, right, ["key", "name"], "left")) < 2
    )


@pytest.mark.parametrize(
    ("how", "both_sides"), [("full", False), ("right", False), ("left", True)]
)
def test_salted_join_rejects_join_types_that_duplicate_unmatched_rows(
    spark, how, both_sides
):
    with pytest.raises(ValueError):
        salted_join(
            create_skewed_facts_df(spark, 7),
            create_lookup_df(spark),
            ["key"],
            how,
            both_sides=both_sides,
        )


@pytest.mark.parametrize("both_sides", [False, True])
def test_salted_full_join_returns_each_unmatched_row_once(spark, both_sides):
    # Key 1 is hot on both sides, 2 and 3 are hot on one side and rare on the other, and 4 and 5 exist on one side only.
    def create_side_df(hot_keys, rare_key, key_offset, value_col):
        key_expr = f"CASE WHEN id < 400 THEN array({hot_keys}, NULL)[id % 4] WHEN id < 402 THEN {rare_key} ELSE id + {key_offset} END"
        return spark.range(500, numPartitions=2).selectExpr(
            f"int({key_expr}) AS key", f"id % 3 AS {value_col}"
        )

    left = create_side_df("1, 2, 4", 3, 0, "a")
    right = create_side_df("1, 3, 5", 2, 50, "b")
    with settings(spark, {MIN_HOT_ROWS_SETTING: "50"}):
        salted_df = salted_full_join(left, right, "key", both_sides=both_sides)
    assert (
        "_left_lane" in get_physical_plan(salted_df)
        and ("_right_lane" in get_physical_plan(salted_df)) == both_sides
    )
    assert Counter(rows(salted_df)) == Counter(rows(left.join(right, "key", "full")))


@pytest.mark.parametrize("adaptive", ["false", "true"])
def test_full_join_needs_salting_even_with_aqe(spark, adaptive):
    low_skew_threshold_conf = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    left = create_skewed_facts_df(spark, 7)
    right = create_lookup_df(spark).filter("value < 20000")
    with settings(spark, low_skew_threshold_conf):
        assert compute_task_skew_ratio(shuffle_join(left, right, ["key"], "full")) > 8
        assert compute_task_skew_ratio(salted_full_join(left, right, "key")) < 2


def test_salted_full_join_rejects_string_key(spark):
    string_keys_df = spark.range(1).selectExpr("string(id) AS key")
    with pytest.raises(TypeError):
        salted_full_join(string_keys_df, string_keys_df, "key")


@pytest.mark.parametrize("cells", [1, 64])
def test_heavy_hitters_are_exact_despite_hash_collisions(spark, monkeypatch, cells):
    monkeypatch.setattr("roadtoll.operators.hot_keys.CELLS_PER_HEAVY_VALUE", cells)
    boundary_expr = "CASE WHEN id < 100 THEN -1 WHEN id < 199 THEN -2 WHEN id < 500 THEN NULL ELSE id END"
    df = spark.range(2000).selectExpr(
        f"{boundary_expr} AS value", "string(int(log2(id + 1))) AS `cell.no`"
    )
    counts = Counter(
        (name, value) for row in rows(df) for name, value in zip(df.columns, row)
    )
    expected = [
        (name, value and str(value), n, 2000)
        for (name, value), n in counts.items()
        if n >= 100
    ]
    assert_same_rows(rows(find_heavy_hitters(df, df.columns, 20)), expected)


def test_heavy_hitters_avoid_shuffling_infrequent_values(spark):
    heavy_hitters_df = find_heavy_hitters(
        create_skewed_facts_df(spark, 7, 300_000), ["key"], 10
    )
    assert [tuple(row) for row in heavy_hitters_df.collect()] == [
        ("key", "7", 100_001, 300_000)
    ]
    assert 0 < shuffled_rows(heavy_hitters_df) < 5000
