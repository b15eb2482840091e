"""Tests for table overwrites, CSV round trips, versioned writes and the shared work folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from roadtoll import folders
from roadtoll.errors import UnsafeOverwriteError, RoadtollError
from roadtoll.operators.lineage import materialize
from roadtoll.session import run_concurrently
from roadtoll.sources.numbered import AppendTable, ChangeLog, SnapshotTable
from roadtoll.sources.tables import read_csv, write_csv, write_table
from tests.helpers import assert_same_rows, frame, rows

# Synthetic strings that exercise CSV quoting, escaping and null handling.
EDGE_CASE_STRINGS = ["", None, " ", " a\t", 'say "hi", then', '"', '""', "\\", '\\"']
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb", "a\rb", "\n", "\r"]
EDGE_CASE_STRINGS += [
    "#1",
    "null",
    "NULL",
    "\\N",
    "007",
    "first",
    "é\N{KANGAROO}",
    "\0",
    "a\0b",
    "x" * 100_000,
]


@pytest.mark.parametrize("keep_empty_text", [False, True])
def test_csv_round_trip(spark, tmp_path, keep_empty_text):
    df = frame(
        spark,
        "first string, n int, last string",
        [(text, None, text) for text in EDGE_CASE_STRINGS],
    )
    write_csv(df, str(tmp_path))
    expected_strings = [
        text if keep_empty_text else text or None for text in EDGE_CASE_STRINGS
    ]
    actual_df = read_csv(
        spark, str(tmp_path), df.schema, keep_empty_text=keep_empty_text
    )
    assert_same_rows(rows(actual_df), [(text, None, text) for text in expected_strings])


def test_export_fully_overwrites_previous_export(spark, tmp_path):
    write_csv(spark.range(100, numPartitions=4), str(tmp_path))
    write_csv(spark.range(1), str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), "id int")) == [(0,)]


def test_write_refuses_to_overwrite_non_table_paths(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(UnsafeOverwriteError):
            write_table(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"


def inject_write_failure(df):
    """Return the DataFrame with an assertion that fails when it is written."""
    return df.filter("assert_true(id < 0) IS NULL").repartition(1)


def test_batch_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path, {"id": "bigint"})
    table.append(0, spark.range(1))
    with pytest.raises(Exception, match="is not true"):
        table.append(1, inject_write_failure(spark.range(1, 2)))
    assert table.numbers() == [0]
    for _ in range(2):
        table.append(1, spark.range(1, 2))
    assert sorted(rows(table.read())) == [(0,), (1,)]
    assert rows(table.read(before=1)) == [(0,)]


def test_change_log_compaction_merges_folders_and_preserves_all_versions(
    spark, tmp_path
):
    ChangeLog(spark, tmp_path, {"id": "bigint"}, fan_in=3).append(spark.range(1, 2))
    log = ChangeLog(spark, tmp_path, {"id": "bigint"}, fan_in=3)
    for version in range(2, 14):
        log.append(spark.range(version, version + 1, numPartitions=1))
    assert sorted(rows(log.read())) == [(version, version) for version in range(1, 14)]
    assert sorted(rows(log.read(after=7, as_of=10))) == [(8, 8), (9, 9), (10, 10)]
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 3

    # Besides the three active folders, the previous run's folder and the most recently superseded ones are retained.
    version_ranges = [
        tuple(map(int, folder.name.split("-"))) for folder in sorted(tmp_path.iterdir())
    ]
    assert version_ranges == [
        (1, 1),
        (1, 9),
        (10, 10),
        (10, 12),
        (11, 11),
        (12, 12),
        (13, 13),
    ]


def test_run_retains_only_its_latest_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SnapshotTable, "KEPT_VERSIONS", 2)
    table = SnapshotTable(spark, tmp_path, {"id": "bigint"})
    for version in range(4):
        table.write(version, spark.range(version, version + 1))
    assert (table.numbers(), rows(table.read()), rows(table.read(as_of=2))) == (
        [2, 3],
        [(3,)],
        [(2,)],
    )


def test_scratch_context_cleans_up_work_folders_from_any_thread(spark):
    unscoped_folder = folders.new_work_folder(spark, "test")
    with folders.scratch():
        (scoped_folder,) = run_concurrently(
            spark, lambda: folders.new_work_folder(spark, "test")
        )
        assert Path(scoped_folder).exists()
    assert Path(unscoped_folder).exists() and not Path(scoped_folder).exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RoadtollError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
