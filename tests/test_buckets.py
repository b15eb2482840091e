"""Tests for bucketing, which lets loaded tables join on crash ID without a shuffle while still spreading hot keys."""

import re

import pytest

from roadtoll.mining import baskets
from roadtoll.plans.load import load_warehouse
from roadtoll.plans.publish import MINING_INPUTS
from roadtoll.sources import tables
from roadtoll.sources.buckets import Buckets
from roadtoll.warehouse.store import Warehouse
from tests.helpers import assert_same_rows, rows, settings

HOT_ID = 20151000


@pytest.mark.parametrize("hot_keys", [(), (None,), (3,), (None, 3, 4)])
def test_bucketed_write_round_trips_rows_and_sorts_each_file(spark, tmp_path, hot_keys):
    df = spark.range(200).selectExpr(
        "nullif(id % 9, 0) AS crash_id", "id AS `Odd Name`"
    )
    warehouse = Warehouse(spark, tmp_path / "with space")
    warehouse.write("notes", df, Buckets("crash_id", 3, hot_keys))
    assert_same_rows(rows(warehouse.untyped("notes")), rows(df))
    for file in (tmp_path / "with space" / "notes").glob("part-*"):
        ids = [crash_id or 0 for crash_id, _ in rows(spark.read.parquet(str(file)))]
        assert ids == sorted(ids) and re.search(r"_0000[012]\.", file.name)


def test_group_by_on_union_of_bucketed_tables_returns_one_row_per_key(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for name in ("first", "second"):
        warehouse.write(name, spark.range(100), Buckets("id", 4))
    counts_df = (
        warehouse.untyped("first")
        .union(warehouse.untyped("second"))
        .groupBy("id")
        .count()
    )
    assert sorted(rows(counts_df)) == [(n, 2) for n in range(100)]


def test_bucket_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("roadtoll.sources.buckets.MAX_BUCKET_ROWS", 100_000)
    assert Buckets.plan([spark.range(10)], "id") == Buckets("id", 2)
    assert Buckets.plan([spark.range(10_000_000)], "id").count == pytest.approx(
        100, rel=0.05
    )


def test_bucket_size_is_bounded_regardless_of_core_count(spark):
    row_count = 2_000_000 * spark.sparkContext.defaultParallelism
    assert row_count / Buckets.plan([spark.range(row_count)] * 2, "id").count < 500_000
