"""Tests for repair backups, reports and idempotency. The invalid values are synthetic."""

import pytest

from roadtoll import folders
from roadtoll.plans import repair
from roadtoll.quality import age_gaps
from roadtoll.quality.star_checks import KEYED_DIMENSIONS
from roadtoll.schemas import STAR_TABLES
from roadtoll.session import create_small_df
from roadtoll.warehouse import repairs
from roadtoll.warehouse.store import Warehouse
from tests.helpers import assert_same_rows, frame, rows

PEOPLE_SCHEMA = "crash_id bigint, age double, age_group string"
TIMES_SCHEMA = "crash_id bigint, time string, time_of_day string, note string"
INVALID_TIMES = [
    (1, "dusk", "Night", "kept"),
    (2, "09:30", "Day", None),
    (3, None, None, None),
]
REPAIRED_TIMES = [
    (1, "00:00", "Night", "kept", True),
    *[(*row, False) for row in INVALID_TIMES[1:]],
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path, "csv")


def test_age_repair_imputes_backs_up_and_reports(spark, warehouse):
    people = [
        (1, 20.0, "young"),
        (2, 23.0, "young"),
        (3, None, "young"),
        (4, None, None),
        (5, 80.0, "old"),
    ]
    warehouse.write("dim_driver", frame(spark, PEOPLE_SCHEMA, people))
    result = repair.repair_ages(warehouse, "first")
    assert result.rows_changed == 2
    assert_same_rows(rows(warehouse.backups("first").stored("dim_driver")), people)
    imputed_df = (
        warehouse.stored("dim_driver").filter("age_was_null").select("crash_id", "age")
    )
    assert sorted(rows(imputed_df)) == [(3, 21.5), (4, 23.0)]
    assert rows(result.reports["faults"]) == [("age", 5, 5, 2, 1, 0)]
    assert rows(result.reports["examples"]) == people[2:4]
    medians_df = result.reports["age_group_medians"].select("age_group", "median_age")
    assert dict(rows(medians_df)) == {"young": 21.5, "old": 80.0, None: None}


def test_reports_imputation_stage_for_each_age_group(spark):
    # Imputing 20 for the three "young" rows and 50 for the "Unknown" row lowers the overall median to 20.
    ages = [(20.0, "young"), (50.0, "old"), (80.0, "old"), *[(None, "young")] * 3]
    people_df = frame(
        spark,
        "age double, age_group string",
        [*ages, (None, "Unknown"), (None, "Not stated")],
    )
    assert sorted(rows(age_gaps.medians_by_age_group(people_df))) == [
        ("Not stated", 0, 1, None, 20.0, "after_filling"),
        ("Unknown", 0, 1, None, 50.0, "overall"),
        ("old", 2, 0, 65.0, None, None),
        ("young", 1, 3, 20.0, 20.0, "group"),
    ]


def test_age_repair_is_noop_without_missing_ages(spark, warehouse, tmp_path):
    warehouse.write("dim_driver", frame(spark, PEOPLE_SCHEMA, [(1, 20.0, "young")]))
    original_files = set((tmp_path / "dim_driver").iterdir())
    assert repair.repair_ages(warehouse, "first").rows_changed == 0
    assert set((tmp_path / "dim_driver").iterdir()) == original_files
    assert not (tmp_path / "backups").exists()


def test_location_repair_is_idempotent(spark, warehouse):
    locations = [
        (1, "WA", None, None, None),
        (1, "WA", None, "Unknown", None),
        (2, None, None, "", "Alder"),
    ]
    for name in KEYED_DIMENSIONS:
        warehouse.write(
            name,
            create_small_df(
                spark, locations if name == "dim_location" else [], STAR_TABLES[name]
            ),
        )
    result = repair.repair_locations(warehouse, "first")
    repaired_rows = rows(warehouse.stored("dim_location"))
    assert result.rows_changed == 2
    assert rows(result.reports["missing_both_names"]) == [(3, 1, 33.33)]
    assert result.reports["dimension_nulls"].count() == 6
    nulls_df = result.reports["dimension_column_nulls"].select(
        "table_name", "column_name", "null_count", "null_pct"
    )
    assert {("dim_location", "state", 1, 33.33), ("dim_time", "time", 0, None)} <= set(
        rows(nulls_df)
    )

    assert repair.repair_locations(warehouse, "second").rows_changed == 0
    assert_same_rows(rows(warehouse.stored("dim_location")), repaired_rows)
    assert_same_rows(rows(warehouse.backups("first").stored("dim_location")), locations)


def test_time_repair_fixes_times_and_fact_dates_and_keeps_other_columns(
    spark, warehouse
):
    warehouse.write("dim_time", frame(spark, TIMES_SCHEMA, INVALID_TIMES))
    warehouse.write(
        "fact_monthly",
        frame(spark, "Crash_ID int, Date string", [(1, "2015-3-1 00:00:00")]),
    )
    assert repair.repair_times(warehouse, "first").rows_changed == 1
    assert_same_rows(rows(warehouse.stored("dim_time")), REPAIRED_TIMES)
    assert rows(warehouse.untyped("fact_monthly")) == [("1", "2015-03-01")]
    assert rows(warehouse.backups("first").untyped("fact_monthly")) == [
        ("1", "2015-3-1 00:00:00")
    ]


def test_repair_preserves_external_headers_and_unrepaired_values(spark, warehouse):
    def write_string_table(name, headers, values):
        df = frame(
            spark, ", ".join(f"c{i} string" for i in range(len(headers))), values
        )
        warehouse.write(name, df.toDF(*headers))

    write_string_table(
        "dim_time",
        ["Year", "Time", "Time of Day"],
        [("2015.0", "dusk", "Night"), ("unknown", "09:30", "")],
    )
    write_string_table(
        "fact_monthly",
        ["Number Fatalities", "Date"],
        [("2.0", "01/03/2015"), ("1.0", "2015-3-1")],
    )
    write_string_table(
        "dim_driver",
        ["Crash ID", "Age", "Age Group"],
        [("7.0", "030", "a"), ("8.0", None, "a")],
    )
    date_report_df = repair.repair_times(warehouse, "first").reports["dates"]
    repair.repair_ages(warehouse, "first")

    assert warehouse.untyped("dim_time").columns == [
        "Year",
        "Time",
        "Time of Day",
        "time_was_bad",
    ]
    assert sorted(rows(warehouse.untyped("dim_time"))) == [
        ("2015.0", "00:00", "Night", "true"),
        ("unknown", "09:30", "", "false"),
    ]
    assert sorted(rows(warehouse.untyped("fact_monthly"))) == [
        ("1.0", "2015-03-01"),
        ("2.0", "01/03/2015"),
    ]
    assert sorted(rows(warehouse.untyped("dim_driver"))) == [
        ("7.0", "030", "a", "false"),
        ("8.0", "30.0", "a", "true"),
    ]
    assert rows(date_report_df.select("table_name", "bad_dates")) == [
        ("fact_monthly", 1)
    ]
    assert sorted(
        rows(warehouse.stored("fact_monthly").select("number_fatalities"))
    ) == [(1,), (2,)]
    with pytest.raises(Exception, match="year holds a value that is no int: unknown"):
        warehouse.stored("dim_time").collect()


def load_times(spark, warehouse, time_rows):
    warehouse.write("dim_time", frame(spark, TIMES_SCHEMA, time_rows))
    warehouse.write("fact_monthly", frame(spark, "crash_id bigint", [1]))


def test_repair_with_reused_run_id_processes_latest_load(spark, warehouse):
    for num_copies in (1, 3):
        load_times(spark, warehouse, INVALID_TIMES * num_copies)
        assert repair.repair_times(warehouse, "nightly").rows_changed == num_copies
    assert_same_rows(rows(warehouse.stored("dim_time")), REPAIRED_TIMES * 3)
    assert_same_rows(
        rows(warehouse.backups("nightly").stored("dim_time")), INVALID_TIMES * 3
    )
    assert warehouse.backups("nightly").untyped("dim_time.1").count() == len(
        INVALID_TIMES
    )


def test_repair_write_failure_leaves_table_unchanged(spark, warehouse, monkeypatch):
    load_times(spark, warehouse, INVALID_TIMES)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="is not true"):
        patch.setattr(
            repairs,
            "fix_times",
            lambda df: df.filter("assert_true(crash_id < 2) IS NULL"),
        )
        repair.repair_times(warehouse, "first")
    assert_same_rows(rows(warehouse.stored("dim_time")), INVALID_TIMES)
    assert repair.repair_times(warehouse, "first").rows_changed == 1


# The first rename acquires the lease, and the next two swap the tables.
@pytest.mark.parametrize("moves", [1, 2, 3])
def test_repair_recovers_from_failure_during_table_swap(
    spark, warehouse, monkeypatch, moves
):
    load_times(spark, warehouse, INVALID_TIMES)
    original_rename = folders.rename
    remaining_moves = iter(range(moves - 1, -1, -1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            folders,
            "rename",
            lambda *args: original_rename(*args) or 1 / next(remaining_moves),
        )
        repair.repair_times(warehouse, "first")

    assert repair.repair_times(warehouse, "first").rows_changed == 1
    assert_same_rows(rows(warehouse.stored("dim_time")), REPAIRED_TIMES)
    assert_same_rows(rows(warehouse.backups("first").stored("dim_time")), INVALID_TIMES)
    assert not warehouse.backups("first").has("fact_monthly")
