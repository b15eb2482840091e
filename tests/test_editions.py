"""Tests for warehouse editions (snapshots that share files) and the single-writer lease. The rows are synthetic."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from contextvars import Context
from threading import Barrier

import pyarrow.parquet as pq
import pytest

from roadtoll.errors import RoadtollError, WarehouseLockedError
from roadtoll.operators.lineage import BROADCAST_LIMIT_SETTING, measure
from roadtoll.plans import load, repair
from roadtoll.sources import layers
from roadtoll.sources.buckets import Buckets
from roadtoll.sources.raw import raw_tables_from_frames
from roadtoll.warehouse.lease import LEASE_SECONDS_SETTING
from roadtoll.warehouse.store import Warehouse
from tests.helpers import (
    assert_same_rows,
    collect_column,
    frame,
    create_raw_df,
    rows,
    settings,
    shuffled_rows,
)

ROADS = "dim_road_condition"
COLUMNS = "crash_id bigint, speed_limit int, national_road_type string"
TWO_TABLES = ["dim_vehicle", ROADS]


def exchange(warehouse, ids, new_rows):
    previous_edition = Warehouse(warehouse.spark, warehouse.root, warehouse.file_format)
    keys = measure(frame(warehouse.spark, "crash_id bigint", ids))
    with warehouse.new_edition() as edition:
        edition.exchange(
            ROADS, previous_edition, keys, frame(warehouse.spark, COLUMNS, new_rows)
        )


def count_written_rows(directory):
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def load_ids(warehouse, *ids, tables=TWO_TABLES):
    crashes_df = create_raw_df(
        warehouse.spark,
        "crashes",
        [{"crash_id": crash_id, "year": "2015"} for crash_id in ids],
    )
    load.load_warehouse(raw_tables_from_frames(crashes=crashes_df), warehouse, tables)


def collect_crash_ids(warehouse):
    return [
        sorted(collect_column(warehouse.table(name), "crash_id")) for name in TWO_TABLES
    ]


def run_in_new_context(func, *args):
    return Context().run(func, *args)


def takes_the_lease(warehouse, run_id=None):
    try:
        with warehouse.writing(run_id):
            return True
    except WarehouseLockedError:
        return False


@pytest.mark.parametrize(
    ("file_format", "buckets", "broadcast_limit"),
    [
        ("parquet", None, "0"),
        ("parquet", Buckets("crash_id", 2, (3,)), "100000"),
        ("csv", None, "100000"),
    ],
)
def test_editions_are_unchanged_by_later_patches_and_rewrites(
    spark, tmp_path, monkeypatch, file_format, buckets, broadcast_limit
):
    monkeypatch.setattr(layers, "MAX_PATCHES", 3)
    rng = random.Random(6)
    warehouse = Warehouse(spark, tmp_path, file_format)
    snapshots = [[(rng.choice([*range(8), None]), n, "first") for n in range(30)]]
    warehouse.write(ROADS, frame(spark, COLUMNS, snapshots[0]), buckets)
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        for edition in range(1, 6):
            ids = rng.sample(range(10), 4)
            new_rows = [
                (crash_id, edition, "new") for crash_id in rng.choices(ids, k=4)
            ]
            exchange(warehouse, ids, new_rows)
            snapshots.append(
                [row for row in snapshots[-1] if row[0] not in ids] + new_rows
            )
        for edition, expected in enumerate(snapshots):
            assert_same_rows(
                rows(Warehouse(spark, tmp_path, file_format, edition).table(ROADS)),
                expected,
            )
    expected_dirs = [
        f"editions/{subdir}/{ROADS}"
        for subdir in ([5] if file_format == "csv" else [4, "5/patches", 5])
    ]
    assert collect_column(warehouse.status(), "folder") == expected_dirs


@pytest.mark.parametrize("broadcast_limit", ["0", "100000"])
def test_patch_writes_and_shuffles_only_changed_rows(spark, tmp_path, broadcast_limit):
    warehouse = Warehouse(spark, tmp_path / "first")
    warehouse.write(
        ROADS,
        frame(spark, COLUMNS, [(n, 60, "Local") for n in range(5000)]),
        Buckets("crash_id", 4),
    )
    exchange(warehouse, [1, 2, 9000], [(2, 80, "Highway"), (9000, 40, None)])
    assert count_written_rows(tmp_path / "first" / "editions") == 3 + 2

    copied_warehouse = Warehouse(
        spark, shutil.copytree(tmp_path / "first", tmp_path / "copy")
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        counts_df = copied_warehouse.table(ROADS).groupBy("crash_id").count()
    assert len(counts_df.collect()) == 5000 and shuffled_rows(counts_df) < 20
    assert all("/copy/" in file for file in counts_df.inputFiles())


def test_large_change_triggers_full_rewrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "ALWAYS_PATCHED_KEYS", 0)
    warehouse = Warehouse(spark, tmp_path)
    warehouse.write(
        ROADS, frame(spark, COLUMNS, [(n, 60, "Local") for n in range(100)])
    )
    for ids in (range(20), range(20, 40)):
        exchange(warehouse, list(ids), [])
    assert [
        count_written_rows(tmp_path / "editions" / edition) for edition in "12"
    ] == [20, 60]


def test_load_isolates_readers_and_rejects_concurrent_writers(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    original_write = Warehouse.write
    observed_ids = []
    load_ids(warehouse, 1)
    early_reader = Warehouse(spark, tmp_path)

    def write_and_check_isolation(*args):
        original_write(*args)
        observed_ids.append(collect_crash_ids(Warehouse(spark, tmp_path)))
        for job, arg in ((load_ids, 3), (repair.repair_times, "rival")):
            with pytest.raises(WarehouseLockedError):
                run_in_new_context(job, Warehouse(spark, tmp_path), arg)

    monkeypatch.setattr(Warehouse, "write", write_and_check_isolation)
    load_ids(warehouse, 2)
    assert observed_ids == [[[1], [1]]] * 3 and collect_crash_ids(early_reader) == [
        [1],
        [1],
    ]
    assert (
        collect_crash_ids(warehouse)
        == collect_crash_ids(Warehouse(spark, tmp_path))
        == [[2], [2]]
    )


def test_failed_load_changes_nothing_and_partial_load_preserves_other_tables(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    load_ids(warehouse, 1)
    stale_warehouse = Warehouse(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(load, "total_weight", lambda *_: 1 / 0)
        load_ids(warehouse, 2)
    assert collect_crash_ids(Warehouse(spark, tmp_path)) == [[1], [1]]
    load_ids(warehouse, 3, tables=[ROADS])
    assert collect_crash_ids(Warehouse(spark, tmp_path)) == [[1], [3]]
    with pytest.raises(RoadtollError, match="newer edition"):
        stale_warehouse.write("dim_vehicle", spark.range(0))


def test_exactly_one_concurrent_job_acquires_lease(spark, tmp_path):
    num_jobs = 8
    barrier = Barrier(num_jobs, timeout=60)

    def try_acquire_lease(warehouse):
        barrier.wait()
        try:
            with warehouse.writing():
                barrier.wait()
                return True
        except WarehouseLockedError:
            barrier.wait()
            return False

    with ThreadPoolExecutor(num_jobs) as pool:
        for _ in range(10):
            assert (
                sum(
                    pool.map(
                        try_acquire_lease,
                        [Warehouse(spark, tmp_path) for _ in range(num_jobs)],
                    )
                )
                == 1
            )


def test_running_job_renews_lease(spark, tmp_path):
    with settings(spark, {LEASE_SECONDS_SETTING: "3"}), Warehouse(
        spark, tmp_path
    ).writing():
        time.sleep(4)
        assert not run_in_new_context(takes_the_lease, Warehouse(spark, tmp_path))
    assert takes_the_lease(Warehouse(spark, tmp_path))


def test_stalled_job_cannot_publish_after_lease_takeover(spark, tmp_path):
    stalled_writer = Warehouse(spark, tmp_path)
    load_ids(stalled_writer, 1)
    with pytest.raises(
        WarehouseLockedError, match="taken over"
    ), stalled_writer.new_edition():
        for file in (tmp_path / "leases").rglob("*"):
            os.utime(file, (0, 0))
        run_in_new_context(load_ids, Warehouse(spark, tmp_path), 2)
    assert collect_crash_ids(Warehouse(spark, tmp_path)) == [[2], [2]]


def test_restart_with_same_run_id_reacquires_lease_immediately(spark, tmp_path):
    killed_writer = Warehouse(spark, tmp_path)
    with killed_writer.writing("nightly"):
        assert not run_in_new_context(
            takes_the_lease, Warehouse(spark, tmp_path), "weekly"
        )
        assert run_in_new_context(
            takes_the_lease, Warehouse(spark, tmp_path), "nightly"
        )
        with pytest.raises(WarehouseLockedError):
            killed_writer.write(ROADS, spark.range(0))
