"""Tests that each stream still matches its equivalent SQL query after a mid-run failure and restart."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadtoll.sources.numbered import AppendTable
from roadtoll.streaming.feeds import FileFeed, replay_as_feed
from roadtoll.streaming.notices import QualityMonitor
from roadtoll.streaming.victim_join import VictimCrashJoin
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import write_raw_file


def create_shuffled_feed(folder, table_name, files=3):
    records = generate_edge_case_tables()[table_name]
    random.Random(9).shuffle(records)
    for i in range(files):
        write_raw_file(
            folder / f"{table_name}.parquet" / f"{i}.parquet",
            table_name,
            records[i::files],
        )
    return FileFeed(str(folder / f"{table_name}.parquet"), files_per_batch=1)


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Return a runner that fails a job after the last write of its second batch, then restarts it."""

    def run_with_restart(job_cls, last_table, *feeds):
        original_write = last_table._write
        completed_writes = []

        def fail_after_second_write(*args):
            completed_writes.append(original_write(*args))
            if len(completed_writes) == 2:
                raise InterruptedError("lost power")

        monkeypatch.setattr(last_table, "_write", fail_after_second_write)
        with pytest.raises(StreamingQueryException, match="lost power"):
            job_cls(spark, tmp_path / "job").run(*feeds)
        resumed_job = job_cls(spark, tmp_path / "job")
        resumed_job.run(*feeds)
        return resumed_job

    return run_with_restart


def test_join_matches_late_record_with_constant_state_lookups_per_batch(
    spark, tmp_path, monkeypatch
):
    for batch in range(20):
        batch_records = [
            {"crash_id": 50 * batch + i, "year": "2015"} for i in range(50)
        ]
        late_records = [{"crash_id": 0, "year": "2015", "gender": "late"}] * (
            batch == 19
        )
        for table, records in (
            ("crashes", batch_records),
            ("fatalities", batch_records + late_records),
        ):
            write_raw_file(tmp_path / table / f"{batch}.parquet", table, records)
            os.utime(tmp_path / table / f"{batch}.parquet", (batch, batch))
    progress, original_stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress.extend(query.recentProgress) or original_stop(query),
    )
    monkeypatch.setattr(
        AppendTable,
        "read",
        lambda *_, **__: pytest.fail("A batch read the earlier ones"),
    )

    job = VictimCrashJoin(spark, tmp_path / "job", state_stores=1)
    job.run(
        *[
            FileFeed(str(tmp_path / table), files_per_batch=1)
            for table in ("crashes", "fatalities")
        ]
    )
    assert dict(job.result().select("gender", "victim_count").collect()) == {
        None: 1000,
        "late": 1,
    }
    lookups = [
        sum(state.customMetrics["rocksdbGetCount"] for state in batch.stateOperators)
        for batch in progress
    ]
    assert len(lookups) == 20 and 0 < lookups[-1] <= 1.1 * lookups[1]


def test_stream_tolerates_static_config_and_leaves_session_conf_unchanged(
    spark, tmp_path
):
    SparkSession.builder.config("spark.executor.memory", "2g").getOrCreate()
    original_conf = spark.conf.getAll
    QualityMonitor(spark, tmp_path / "job").run(
        create_shuffled_feed(tmp_path, "crash_updates", files=1)
    )
    assert spark.conf.getAll == original_conf


def test_replay_uses_multiple_batches_and_copies_table_only_when_needed(
    spark, small_dir, tmp_path
):
    in_place_feed = create_shuffled_feed(tmp_path, "crashes", files=6)
    assert replay_as_feed(spark, str(tmp_path), "crashes") == FileFeed(
        in_place_feed.folder, files_per_batch=2
    )
    copied_feed = replay_as_feed(spark, small_dir, "crashes")
    assert (
        len(spark.read.parquet(copied_feed.folder).inputFiles()),
        copied_feed.files_per_batch,
    ) == (3, 1)
