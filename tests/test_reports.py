"""Tests for the reports' physical plans and for report options that the named queries don't use."""

import re

from roadtoll.reports import cube, queries, standard
from roadtoll.schemas import CRASHES
from roadtoll.sources.raw import raw_tables_from_frames
from roadtoll.warehouse.queries import dim_road_condition
from roadtoll.warehouse.star import DerivedStar, derive_star
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    create_raw_df,
    rows,
    settings,
)

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def build_star(spark):
    months = {1: 7, 2: 7, 3: 9, 4: 10}
    crashes = [
        {"crash_id": n, "year": "2015", "month": months[n], "number_fatalities": n}
        for n in months
    ]
    victims = [{"crash_id": n, "year": "2015", "gender": "Male"} for n in (1, 3)]
    tables = {"crashes": crashes, "fatalities": victims}
    return DerivedStar(
        spark,
        raw_tables_from_frames(
            **{name: create_raw_df(spark, name, tables[name]) for name in tables}
        ),
    )


def test_drill_down_follows_given_path(spark):
    monthly_df = cube.drill_down(build_star(spark), cube.CALENDAR, [2015, 3])
    assert_same_rows(
        rows(monthly_df), [(3, 2015, 3, 7, 2, 3, 150.0), (3, 2015, 3, 9, 1, 3, 300.0)]
    )


def test_default_labels_preserve_season_names(spark):
    star = build_star(spark)
    relabelled_df = standard.by_clean_season(
        star, standard.default_season_labels(spark)
    )
    assert [row[0] for row in rows(relabelled_df)] == ["Spring", "Winter"]


def test_slice_predicate_is_pushed_down_to_scan(spark, small_dir):
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        assert "EqualTo(state,NSW)" in get_physical_plan(
            queries.olap_slice(spark, small_dir)
        )


def test_dimension_scan_prunes_unused_columns(spark, small_dir):
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_physical_plan(dim_road_condition(spark, small_dir))
    assert (
        "struct<crash_id:bigint,year:string,speed_limit:int,national_road_type:string>"
        in plan
    )


def test_victims_are_deduplicated_before_join_to_crashes(spark, small_dir):
    plan = get_physical_plan(derive_star(spark, small_dir).unfilled_people)
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")


def test_deduplication_shuffles_on_all_columns_to_avoid_skew(spark, small_dir):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        shuffles = re.findall(
            r"hashpartitioning\((.*)\)",
            get_physical_plan(queries.rate_by_state(spark, small_dir)),
        )
    assert [set(re.findall(r"(\w+)#", keys)) for keys in shuffles] == [
        {"state"},
        set(CRASHES),
    ]
