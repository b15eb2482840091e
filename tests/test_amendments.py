"""Tests for merging crash updates under batching, replays and interruptions. The updates are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadtoll.amendments.history import CrashHistory
from roadtoll.amendments.register import CrashRegister
from roadtoll.amendments.star import apply_amendments
from roadtoll.amendments.totals import MonthlyTotals
from roadtoll.errors import WarehouseLockedError
from roadtoll.plans import repair
from roadtoll.plans.load import load_warehouse
from roadtoll.schemas import PER_CRASH_TABLES
from roadtoll.sources.numbered import ChangeLog
from roadtoll.sources.raw import raw_tables_from_folder
from roadtoll.streaming.feeds import FileFeed
from roadtoll.streaming.notices import NoticeUpsert
from roadtoll.warehouse import dimensions
from roadtoll.warehouse.star import DerivedStar
from roadtoll.warehouse.store import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import assert_same_rows, create_raw_df, rows, write_data_dir

OLD, RECENT = 20051001, 20201001


def make_crash(crash_id, month, deaths=1):
    return {
        "crash_id": crash_id,
        "year": "2020",
        "month": month,
        "number_fatalities": deaths,
    }


def create_update_df(spark, update_id, change_type, fields):
    issued_at = datetime(2025, 1, update_id, tzinfo=UTC)
    metadata = {
        "update_id": update_id,
        "change_type": change_type,
        "issued_at": issued_at,
    }
    return create_raw_df(spark, "crash_updates", [metadata | fields])


def collect_crash_months(register):
    return rows(register.crashes().select("crash_id", "month"))


@pytest.fixture
def register(spark, tmp_path):
    crash_register = CrashRegister(spark, tmp_path / "register")
    crashes = [
        make_crash(OLD, 1),
        make_crash(RECENT, 2),
        make_crash(RECENT, 3),
        make_crash(None, 1),
    ]
    crash_register.start(create_raw_df(spark, "crashes", crashes))
    return crash_register


def count_stored_rows(directory):
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def test_merge_replaces_all_rows_for_crash_and_is_idempotent(spark, register):
    revision_df = create_update_df(spark, 1, "revise", make_crash(RECENT, 5))
    assert register.merge(revision_df)
    assert not register.merge(revision_df)
    assert_same_rows(collect_crash_months(register), [(OLD, 1), (RECENT, 5), (None, 1)])
    assert register.version() == 1


def test_merge_writes_one_row_per_amended_crash_across_years(spark, tmp_path):
    ids = [
        year * 10_000 + 1000 + serial
        for serial in range(40)
        for year in range(2001, 2024)
    ]
    register = CrashRegister(spark, tmp_path)
    register.start(
        create_raw_df(spark, "crashes", [make_crash(crash_id, 1) for crash_id in ids])
    )
    for update_id, num_amended in enumerate([23, 92]):
        count_before = count_stored_rows(tmp_path)
        updates = [
            make_crash(crash_id, 5) | {"update_id": update_id}
            for crash_id in ids[:num_amended]
        ]
        register.merge(create_raw_df(spark, "crash_updates", updates * 2))
        assert count_stored_rows(tmp_path) - count_before == num_amended
    assert_same_rows(
        collect_crash_months(register),
        [(crash_id, 5 if i < 92 else 1) for i, crash_id in enumerate(ids)],
    )


def test_only_newer_update_restores_withdrawn_crash(spark, register):
    register.merge(create_update_df(spark, 2, "withdraw", {"crash_id": RECENT}))
    register.merge(create_update_df(spark, 1, "revise", make_crash(RECENT, 5)))
    assert_same_rows(collect_crash_months(register), [(OLD, 1), (None, 1)])
    register.merge(create_update_df(spark, 3, "revise", make_crash(RECENT, 6)))
    assert (RECENT, 6) in collect_crash_months(register)


def test_interrupted_merge_loses_no_rows(spark, register, monkeypatch):
    rows_before = collect_crash_months(register)
    revision_df = create_update_df(spark, 1, "revise", make_crash(OLD, 5))
    original_append = ChangeLog.append

    def failing_append(log, new_rows):
        original_append(
            log, new_rows.filter("assert_true(month < 5, 'lost power') IS NULL")
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost power"):
        patch.setattr(ChangeLog, "append", failing_append)
        register.merge(revision_df)
    assert_same_rows(collect_crash_months(register), rows_before)
    assert register.merge(revision_df)
    assert (OLD, 5) in collect_crash_months(register)


def test_concurrent_merge_is_rejected_and_succeeds_on_retry(
    spark, register, tmp_path, monkeypatch
):
    other_writer = CrashRegister(spark, tmp_path / "register")
    original_append = ChangeLog.append
    other_update_df = create_update_df(spark, 2, "revise", make_crash(RECENT, 7))

    def append_after_concurrent_merge(log, new_rows):
        with pytest.raises(WarehouseLockedError):
            other_writer.merge(other_update_df)
        original_append(log, new_rows)

    with monkeypatch.context() as patch:
        patch.setattr(ChangeLog, "append", append_after_concurrent_merge)
        register.merge(create_update_df(spark, 1, "revise", make_crash(OLD, 5)))
    assert other_writer.merge(other_update_df)
    assert_same_rows(collect_crash_months(register), [(OLD, 5), (RECENT, 7), (None, 1)])


def test_stream_locks_out_other_writers_but_is_fenced_by_its_restart(
    spark, register, tmp_path, monkeypatch
):
    create_update_df(spark, 1, "revise", make_crash(OLD, 5)).write.parquet(
        str(tmp_path / "feed")
    )
    feed = FileFeed(str(tmp_path / "feed"))
    late_df = create_update_df(spark, 2, "withdraw", {"crash_id": OLD})

    def simulate_stall(stream, write_batch, interval):
        with pytest.raises(WarehouseLockedError):
            register.merge(late_df)
        NoticeUpsert(spark, tmp_path).run(feed)
        write_batch(late_df, 0)

    stalled_job = NoticeUpsert(spark, tmp_path)
    monkeypatch.setattr(stalled_job, "_follow", simulate_stall)
    with pytest.raises(WarehouseLockedError, match="taken over"):
        stalled_job.run(feed)
    assert (OLD, 5) in collect_crash_months(register) and register.version() == 1


def test_history_rejects_concurrent_writers(spark, tmp_path):
    with CrashHistory(spark, tmp_path).writing(), pytest.raises(WarehouseLockedError):
        CrashHistory(spark, tmp_path).add(
            create_update_df(spark, 1, "revise", make_crash(OLD, 5))
        )


def test_totals_refresh_applies_multiple_pending_merges(spark, register, tmp_path):
    totals = MonthlyTotals(spark, tmp_path / "totals")
    totals.refresh(register)
    register.merge(create_update_df(spark, 1, "revise", make_crash(RECENT, 5)))
    register.merge(
        create_update_df(spark, 2, "revise", make_crash(RECENT, 6, deaths=4))
    )
    assert totals.refresh(register)
    assert not totals.refresh(register)
    assert sorted(rows(totals.changes_since(0).drop("year"))) == [
        (1, 2, 2, 2, 2, False),
        (2, 1, 1, 0, 0, True),
        (3, 1, 1, 0, 0, True),
        (6, 0, 0, 1, 4, True),
    ]


def test_late_arriving_update_adjusts_only_preceding_validity_period(spark, tmp_path):
    history = CrashHistory(spark, tmp_path)
    history.start(
        create_raw_df(spark, "crashes", [make_crash(OLD, 1), make_crash(RECENT, 2)])
    )
    assert history.add(create_update_df(spark, 2, "revise", make_crash(RECENT, 5))) == 1
    assert (
        history.add(create_update_df(spark, 9, "withdraw", {"crash_id": RECENT})) == 2
    )
    late_df = create_update_df(spark, 4, "revise", make_crash(RECENT, 6))
    assert (history.add(late_df), history.add(late_df)) == (2, 0)
    periods_df = history.versions().selectExpr(
        "crash_id", "month", "day(valid_from)", "day(valid_to)"
    )
    assert_same_rows(
        rows(periods_df),
        [
            (OLD, 1, None, None),
            (RECENT, 2, None, 2),
            (RECENT, 5, 2, 4),
            (RECENT, 6, 4, 9),
        ],
    )


def build_amended_tables():
    tables = generate_edge_case_tables()
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    sorted_updates = sorted(
        tables["crash_updates"],
        key=lambda row: (row["issued_at"] or min_timestamp, row["update_id"]),
    )
    latest_by_id = {
        row["crash_id"]: row
        for row in sorted_updates
        if row["crash_id"] not in (None, -9)
    }
    unchanged = [
        row for row in tables["crashes"] if row["crash_id"] not in latest_by_id
    ]
    return tables | {
        "crashes": unchanged
        + [row for row in latest_by_id.values() if row["change_type"] != "withdraw"]
    }


def test_amendments_write_only_affected_crashes_and_preserve_repair_flags(
    spark, tmp_path
):
    crashes = [
        make_crash(RECENT + n, 1) | {"time": "dusk" if n < 2 else "09:30"}
        for n in range(500)
    ]
    victims = [
        {"crash_id": RECENT + n, "year": "2020", "age": age}
        for n, age in enumerate([None, 30.0, 50.0])
    ]
    raw = raw_tables_from_folder(
        spark, write_data_dir(tmp_path / "data", crashes=crashes, fatalities=victims)
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    load_warehouse(raw, warehouse)
    warehouse.write(
        "dim_driver", dimensions.driver(DerivedStar(spark, raw).unfilled_people)
    )
    assert [
        job(warehouse, "first").rows_changed
        for job in (repair.repair_times, repair.repair_ages)
    ] == [2, 1]

    late_df = create_update_df(spark, 1, "revise", make_crash(RECENT + 9, 9))
    withdrawal_df = create_update_df(spark, 3, "withdraw", {"crash_id": RECENT + 1})
    for updates_df in (
        create_update_df(
            spark, 2, "revise", make_crash(RECENT + 9, 2) | {"time": "dawn"}
        ),
        withdrawal_df.union(late_df),
    ):
        warehouse = apply_amendments(warehouse, raw, updates_df)
        for name in (*PER_CRASH_TABLES, "crash_records"):
            written_files = Path(warehouse.table_path(name)).rglob("*.parquet")
            assert sum(pq.read_metadata(file).num_rows for file in written_files) <= 2
    assert apply_amendments(warehouse, raw, late_df) is warehouse

    expected_flagged = [(RECENT, 1, "00:00"), (RECENT + 9, 2, "00:00")]
    assert repair.repair_times(warehouse, "second").rows_changed == 0
    for source in (warehouse.backups("second"), warehouse):
        times_df = source.stored("dim_time")
        assert (
            sorted(
                rows(
                    times_df.filter("time_was_bad").select("crash_id", "month", "time")
                )
            )
            == expected_flagged
        )
        assert times_df.filter("NOT time_was_bad").count() == 497
    assert sorted(
        rows(warehouse.stored("dim_driver").select("age", "age_was_null"))
    ) == [(50.0, False), (50.0, True)]
