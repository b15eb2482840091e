"""Tests for conflict handling and shuffles in the denormalized victim table. The rows are synthetic."""

from roadtoll.plans.load import build_scratch_warehouse
from roadtoll.reports.circumstances import INPUT_TABLES, denormalize_victims
from roadtoll.reports.queries import victim_circumstances
from roadtoll.sources.buckets import Buckets
from roadtoll.warehouse.staging import stage_victims
from tests.helpers import (
    assert_same_rows,
    frame,
    get_physical_plan,
    rows,
    settings,
    write_data_dir,
)


def test_returns_one_row_per_victim_with_multiple_or_missing_dimension_rows(
    spark, tmp_path
):
    versions = [(1, "WA", 60), (1, "SA", 80), (2, "NT", 100)]
    crashes = [
        {"crash_id": n, "year": "2015", "state": state, "speed_limit": limit}
        for n, state, limit in versions
    ]
    victims = [
        {"crash_id": n, "year": "2015", "age": age}
        for n, age in [(1, 20.0), (1, 30.0), (2, 40.0)]
    ]
    warehouse = build_scratch_warehouse(
        spark,
        write_data_dir(tmp_path, crashes=crashes, fatalities=victims),
        INPUT_TABLES,
    )
    roads_df = frame(
        spark,
        "crash_id bigint, speed_limit int, national_road_type string",
        [(1, 60, ""), (1, 80, "")],
    )
    warehouse.write("dim_road_condition", roads_df)
    result_df = denormalize_victims(warehouse).select(
        "driver_id", "year", "state", "speed_limit", "disputed_columns"
    )
    conflicting_rows = [(n, 2015, None, None, ("speed_limit", "state")) for n in (1, 2)]
    assert_same_rows(rows(result_df), [*conflicting_rows, (3, 2015, "NT", None, ())])


def test_joins_six_bucketed_tables_without_shuffle(spark, awkward_dir):
    df = victim_circumstances(spark, awkward_dir)
    assert (
        df.collect()
        and "Bucketed: true" in get_physical_plan(df)
        and "Exchange" not in get_physical_plan(df)
    )


def test_bucketed_join_matches_victims_to_crashes_without_aggregating_crash_ids(spark):
    crashes_df = frame(spark, "crash_id bigint", [1, 1, 2, None])
    victims_df = frame(
        spark,
        "crash_id bigint, age double",
        [(1, 20.0), (1, 20.0), (3, 30.0), (None, 40.0)],
    )
    matched_df = stage_victims(victims_df, crashes_df, Buckets("crash_id", 2).join)
    assert rows(matched_df) == [
        (1, 20.0),
        (1, 20.0),
    ] and "Aggregate" not in get_physical_plan(matched_df)
