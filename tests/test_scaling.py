"""Tests that large tables are not shuffled and task sizes stay bounded as they grow. The crashes are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from roadtoll.amendments.changes import diff_table_rows
from roadtoll.amendments.history import CrashHistory
from roadtoll.amendments.register import CrashRegister
from roadtoll.amendments.star import apply_amendments, compare_editions
from roadtoll.operators.hot_keys import MIN_HOT_ROWS_SETTING
from roadtoll.operators.lattice import Lattice
from roadtoll.operators.lineage import BROADCAST_LIMIT_SETTING
from roadtoll.operators.ordering import first_row_per_key
from roadtoll.plans.load import FULL_LOAD_TABLES, build_scratch_warehouse
from roadtoll.quality.queries import warehouse_table_summary
from roadtoll.sources.raw import raw_tables_from_folder
from roadtoll.streaming.feeds import replay_as_feed
from roadtoll.warehouse.star import derive_star
from tests.helpers import (
    get_physical_plan,
    create_raw_df,
    rows,
    settings,
    shuffled_rows,
    write_data_dir,
)

NUM_CRASHES = 2000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    common_fields = {
        "year": "2015",
        "month": 3,
        "state": "WA",
        "number_fatalities": 1,
        "age": 30.0,
    }
    crashes = [{"crash_id": 20151000 + n, **common_fields} for n in range(NUM_CRASHES)]
    notices = [crashes[0] | {"update_id": 1, "state": "NT"}]
    return write_data_dir(
        tmp_path_factory.mktemp("many"),
        crashes=crashes,
        fatalities=crashes,
        crash_updates=notices,
    )


@pytest.fixture(scope="module")
def editions(spark, data_dir):
    before = build_scratch_warehouse(spark, data_dir, FULL_LOAD_TABLES)
    raw = raw_tables_from_folder(spark, data_dir)
    return before, apply_amendments(before, raw, raw("crash_updates"))


def test_amended_crashes_avoid_full_shuffle_when_notices_exceed_broadcast_limit(
    spark, editions
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        records_df = editions[1].table("crash_records")
    assert len(records_df.collect()) == NUM_CRASHES and shuffled_rows(records_df) < 20


def test_compare_editions_shuffles_only_fact_tables(editions):
    comparison_df = compare_editions(*editions)
    assert ("dim_location", NUM_CRASHES, NUM_CRASHES, 1, 1, NUM_CRASHES) in map(
        tuple, comparison_df.collect()
    )
    assert shuffled_rows(comparison_df) < 2 * NUM_CRASHES + 300


def test_change_feed_does_not_shuffle_unchanged_rows_when_broadcast_is_disabled(
    spark, editions, monkeypatch
):
    monkeypatch.setattr("roadtoll.sources.layers.MAX_LISTED_KEYS", 0)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        changes_df = diff_table_rows(*editions, "dim_location")
    assert sorted((row.state, row.row_change) for row in changes_df.collect()) == [
        ("NT", 1),
        ("WA", -1),
    ]
    assert shuffled_rows(changes_df) < 20


def test_table_summary_aggregates_dimensions_per_bucket(spark, data_dir):
    summary_df = warehouse_table_summary(spark, data_dir)
    assert sum(row.row_count for row in summary_df.collect()) == 7 * NUM_CRASHES
    assert shuffled_rows(summary_df) < 2 * NUM_CRASHES + 100


def test_cube_cells_are_shuffled_before_expansion(spark):
    lattice = Lattice([("a",), ("b",), ("c",), ("d",)])
    base_df = spark.range(500).selectExpr(
        *[f"id * {n} AS {name}" for n, name in enumerate("abcd", 1)], "1L AS n"
    )
    cell_counts_df = lattice.all_cells(base_df, ["n"]).groupBy("grouping_code").count()
    assert dict(cell_counts_df.collect()) == dict.fromkeys(lattice.codes, 500) | {
        "0000": 1
    }
    assert shuffled_rows(cell_counts_df) < 10 * 500


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr("roadtoll.sources.buckets.MAX_BUCKET_ROWS", 200)
    with settings(spark, {MIN_HOT_ROWS_SETTING: "100"}):
        yield


@pytest.mark.parametrize("store", [CrashRegister, CrashHistory])
def test_original_crashes_are_deduplicated_in_bounded_tasks(
    spark, data_dir, tmp_path, small_tasks, store
):
    store(spark, str(tmp_path)).start(
        raw_tables_from_folder(spark, data_dir)("crashes")
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "originals").rglob("part-*")
    ]
    assert sum(row_counts) == NUM_CRASHES and max(row_counts) < 300


def test_reports_deduplicate_crashes_in_bounded_tasks_without_map_side_aggregation(
    spark, data_dir, small_tasks
):
    crashes_df = derive_star(spark, data_dir).crashes("state")
    partition_sizes = [
        count for _, count in rows(crashes_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == NUM_CRASHES and max(partition_sizes) < 300
    assert "Aggregate" not in get_physical_plan(crashes_df).partition("Exchange")[2]


def test_large_table_is_replayed_in_bounded_batches(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        "roadtoll.streaming.feeds.BATCH_ROWS_PER_CORE",
        200 / spark.sparkContext.defaultParallelism,
    )
    feed = replay_as_feed(spark, data_dir, "crashes")
    row_counts = [
        count
        for _, count in rows(
            spark.read.parquet(feed.folder).groupBy("_metadata.file_path").count()
        )
    ]
    assert (
        sum(row_counts) == NUM_CRASHES and max(row_counts) * feed.files_per_batch <= 200
    )


@pytest.fixture
def many_notices(spark):
    notices = [
        {"update_id": n, "crash_id": n // 2, "year": "2015"} for n in range(NUM_CRASHES)
    ]
    return create_raw_df(spark, "crash_updates", notices).coalesce(1)


def _track_task_sizes(monkeypatch, module_name):
    task_sizes = []

    def spy_first_row_per_key(notices_df, *args, **kwargs):
        task_sizes.extend(
            count
            for _, count in rows(notices_df.groupBy(F.spark_partition_id()).count())
        )
        return first_row_per_key(notices_df, *args, **kwargs)

    monkeypatch.setattr(
        f"roadtoll.amendments.{module_name}.first_row_per_key", spy_first_row_per_key
    )
    return task_sizes


def test_history_sorts_notices_in_bounded_tasks(
    spark, many_notices, tmp_path, small_tasks, monkeypatch
):
    history = CrashHistory(spark, str(tmp_path))
    task_sizes = _track_task_sizes(monkeypatch, "history")
    history.add(many_notices)
    assert sorted(rows(history.versions().select("update_id"))) == [
        (n,) for n in range(1, NUM_CRASHES, 2)
    ]
    assert max(task_sizes) < 300


def test_register_sorts_notices_in_bounded_tasks(
    spark, many_notices, tmp_path, small_tasks, monkeypatch
):
    register = CrashRegister(spark, str(tmp_path))
    task_sizes = _track_task_sizes(monkeypatch, "notices")
    register.merge(many_notices)
    assert sorted(rows(register.crashes().select("update_id"))) == [
        (n,) for n in range(1, NUM_CRASHES, 2)
    ]
    assert max(task_sizes) < 300
