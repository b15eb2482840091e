"""Tests for row-level changes between editions, checked against a full-table diff. The rows are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from roadtoll import cli
from roadtoll.amendments.changes import diff_table_rows
from roadtoll.errors import MissingInputError
from roadtoll.operators.lineage import BROADCAST_LIMIT_SETTING
from roadtoll.schemas import PER_CRASH_TABLES
from roadtoll.session import map_concurrently
from roadtoll.sources import layers
from roadtoll.sources.buckets import Buckets
from roadtoll.warehouse.store import Warehouse
from tests.helpers import (
    assert_same_rows,
    frame,
    rows,
    count_scanned_rows,
    settings,
    shuffled_rows,
)
from tests.test_editions import COLUMNS, ROADS, exchange, load_ids


@pytest.mark.parametrize(
    ("buckets", "broadcast_limit"),
    [(None, "0"), (Buckets("crash_id", 2, (3,)), "100000")],
)
def test_changes_between_any_two_editions_match_full_diff(
    spark, tmp_path, monkeypatch, buckets, broadcast_limit
):
    monkeypatch.setattr(layers, "MAX_PATCHES", 3)
    monkeypatch.setattr(layers, "MAX_LISTED_KEYS", 4)
    rng = random.Random(2)
    warehouse = Warehouse(spark, tmp_path)
    snapshots = [
        [
            (rng.choice([*range(6), None]), rng.choice([60, None]), None)
            for _ in range(20)
        ]
    ]
    warehouse.write(ROADS, frame(spark, COLUMNS, snapshots[0]), buckets)

    def assert_diff_matches(editions):
        row_deltas = Counter(snapshots[editions[1]])
        row_deltas.subtract(snapshots[editions[0]])
        changes_df = diff_table_rows(*map(warehouse.as_of, editions), ROADS)
        assert_same_rows(
            rows(changes_df),
            [(*row, delta) for row, delta in row_deltas.items() if delta],
        )

    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        for _ in range(4):
            ids = [3, *rng.sample([0, 1, 2, 4, 5, 6, 7], 3)]
            new_rows = [
                (crash_id, rng.choice([60, 80, None]), None)
                for crash_id in rng.choices(ids, k=5)
            ]
            exchange(warehouse, ids, new_rows)
            snapshots.append(
                [row for row in snapshots[-1] if row[0] not in ids] + new_rows
            )
        map_concurrently(
            spark, assert_diff_matches, [*combinations(range(5), 2), (2, 2), (3, 1)]
        )


@pytest.mark.parametrize("broadcast_limit", ["0", "100000"])
def test_diff_shuffles_only_patched_crashes(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(layers, "MAX_LISTED_KEYS", 0)
    warehouse = Warehouse(spark, tmp_path)
    warehouse.write(
        ROADS,
        frame(spark, COLUMNS, [(n, 60, "Local") for n in range(5000)]),
        Buckets("crash_id", 4),
    )
    exchange(warehouse, [7], [(7, 50, "Local")])
    exchange(warehouse, [1, 2, 7], [(2, 60, "Local"), (7, 80, None)])
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        changes_df = diff_table_rows(warehouse.as_of(1), warehouse, ROADS)
        actual = [tuple(row) for row in changes_df.collect()]
    assert_same_rows(
        actual, [(1, 60, "Local", -1), (7, 50, "Local", -1), (7, 80, None, 1)]
    )
    assert shuffled_rows(changes_df) < 50


def test_diff_of_small_patch_avoids_full_scan(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    row_count = 1_000_000
    roads_df = spark.range(row_count).selectExpr(
        "id AS crash_id", "60 AS speed_limit", "'Local' AS national_road_type"
    )
    warehouse.write(ROADS, roads_df, Buckets("crash_id", 4))
    ids = list(range(500_000, 500_020))
    exchange(warehouse, ids, [])
    changes_df = diff_table_rows(warehouse.as_of(0), warehouse, ROADS)
    assert_same_rows(
        [tuple(row) for row in changes_df.collect()],
        [(crash_id, 60, "Local", -1) for crash_id in ids],
    )
    assert 0 < count_scanned_rows(changes_df) < row_count / 10


def test_as_of_rejects_uncommitted_edition(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.write(ROADS, frame(spark, COLUMNS, [(1, 60, None)]))
    with pytest.raises(InterruptedError), warehouse.new_edition() as edition:
        edition.write(ROADS, frame(spark, COLUMNS, []))
        raise InterruptedError
    with pytest.raises(MissingInputError):
        warehouse.as_of(edition.edition)


def test_changes_command_exports_diff_between_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for ids in ([1, 2], [2, 3]):
        load_ids(warehouse, *ids, tables=PER_CRASH_TABLES)
    assert (
        cli.main(
            f"changes --warehouse {warehouse.root} --since 0 --output {tmp_path}/feed".split()
        )
        == 0
    )
    exported_df = spark.read.parquet(f"{tmp_path}/feed/dim_time").select(
        "crash_id", "row_change"
    )
    assert_same_rows(rows(exported_df), [(1, -1), (3, 1)])
