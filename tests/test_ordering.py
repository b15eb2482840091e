"""Tests for consecutive row numbers, ranks and first-row-per-key selection across many partitions."""

import random

from pyspark.sql import functions as F

from roadtoll.operators.ordering import (
    ascending,
    first_row_per_key,
    collect_lowest_values,
    add_row_numbers,
    rank_rows,
)
from tests.helpers import assert_same_rows, frame, get_physical_plan, rows, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


def test_row_numbers_follow_sort_order_across_partitions(spark):
    values = [*random.Random(4).sample(range(1000), 300), *[500] * 150]
    with settings(spark, MANY_PARTITIONS_CONF):
        df = frame(spark, "value int", [None, *values]).repartition(5)
        numbered_df = add_row_numbers(df, ascending("value"), "id")
    assert sorted(rows(numbered_df)) == list(
        enumerate([*sorted(values), None], start=1)
    )


def test_ties_share_a_rank(spark):
    scores_df = frame(
        spark,
        "name string, score double",
        [("a", 1.0), ("b", 3.0), ("c", 3.0), ("d", 0.5)],
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        ranked_df = rank_rows(scores_df, F.col("score"), "rank")
    assert dict(rows(ranked_df.select("name", "rank"))) == {
        "b": 1,
        "c": 1,
        "a": 3,
        "d": 4,
    }


def test_collect_lowest_values_applies_limit_before_shuffle(spark):
    lowest_df = collect_lowest_values(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], "id", 3, "ids"
    )
    assert_same_rows(rows(lowest_df), [(0, (0, 2, 4)), (1, (1, 3, 5))])
    assert "3, Partial" in get_physical_plan(lowest_df)


def test_first_row_per_key_sorts_nulls_lowest(spark):
    df = frame(
        spark,
        "key int, at int, no int",
        [(1, None, 9), (1, 5, 1), (1, 5, 2), (None, 1, 1)],
    )
    first_df = first_row_per_key(df, ["key"], ["at", "no"])
    last_df = first_row_per_key(df, ["key"], ["at", "no"], descending=True)
    assert_same_rows(rows(first_df), [(1, None, 9), (None, 1, 1)])
    assert_same_rows(rows(last_df), [(1, 5, 2), (None, 1, 1)])
