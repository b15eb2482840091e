"""The standard reports with the legacy SQL's join conditions, for validating a migration.

Those conditions fan out or mismatch rows: for example, a fact joins to every time row in its month,
or to the victim whose id happens to equal its victim count. The totals are therefore inflated and
only useful for comparison. The fan-out is never materialized: both sides are pre-aggregated by join
key and the counts are multiplied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import DEATHS, VEHICLE_FLAGS
from roadtoll.functions.calendar import season_id, time_id
from roadtoll.functions.crash import YES, holiday_status
from roadtoll.functions.ratios import to_wide_integer
from roadtoll.operators.joins import attach_child_summary, star_join
from roadtoll.operators.unions import union_tagged
from roadtoll.reports.measures import (
    FATALITIES,
    RATE,
    TOTALS,
    sort_by_measure_desc,
    aggregate_totals,
    with_fatality_rate,
)
from roadtoll.reports.standard import relabel_seasons
from roadtoll.warehouse.star import VICTIM_GROUP, Star


def _build_report(
    totals_df: DataFrame, group_columns: Sequence[str], sort_measure: str
) -> DataFrame:
    total_exprs = [F.col(name).cast("bigint").alias(name) for name in TOTALS]
    return sort_by_measure_desc(
        with_fatality_rate(totals_df.select(*group_columns, *total_exprs)), sort_measure
    )


def _by_month(star: Star, group_exprs: dict[str, Column]) -> DataFrame:
    month_key = time_id(F.col("year"), F.col("month")).alias("time_id")
    facts_df = aggregate_totals(star.crashes("year", "month", DEATHS), month_key)
    times_df = (
        star.table("dim_time").withColumns(group_exprs).select(month_key, *group_exprs)
    )
    return _build_report(
        star_join(facts_df, {"time_id": times_df}, TOTALS),
        list(group_exprs),
        FATALITIES,
    )


def by_time_of_day(star: Star) -> DataFrame:
    """Return rates by time of day and day of week, joining each crash to every ``dim_time`` row in its month."""
    return _by_month(
        star, {name: F.col(name) for name in ("time_of_day", "day_of_week")}
    )


def by_holiday(star: Star) -> DataFrame:
    """Return rates by holiday status, joining each crash to every ``dim_time`` row in its month."""
    return _by_month(star, {"holiday_status": holiday_status()})


def _report_joined_on_crash_id(
    star: Star, dimension_df: DataFrame, group_column: str
) -> DataFrame:
    facts_df = aggregate_totals(star.crashes("crash_id", DEATHS), "crash_id")
    joined_df = star_join(
        facts_df, {"crash_id": dimension_df.select("crash_id", group_column)}, TOTALS
    )
    return _build_report(joined_df, [group_column], RATE)


def by_state(star: Star) -> DataFrame:
    """Return rates by state, joining each crash to every ``dim_location`` row with its crash id."""
    return _report_joined_on_crash_id(star, star.table("dim_location"), "state")


def by_vehicle_type(star: Star) -> DataFrame:
    """Return rates by vehicle type, joining each crash to every ``dim_vehicle`` row with its crash id."""
    vehicle_conditions = {
        label: F.col(flag) == YES for label, flag in VEHICLE_FLAGS.items()
    }
    vehicles_df = union_tagged(
        star.table("dim_vehicle"), vehicle_conditions, "vehicle_type"
    )
    return _report_joined_on_crash_id(star, vehicles_df, "vehicle_type")


def _with_victim_count(star: Star, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Return crashes with their ``driver_count``, and victims with ``driver_id`` aliased to that join key."""
    drivers_df = star.table("dim_driver")
    crashes_df = star.crashes("crash_id", DEATHS, *columns)
    return (
        attach_child_summary(crashes_df, drivers_df, "crash_id", "driver_count"),
        drivers_df.select(F.col("driver_id").alias("driver_count"), *VICTIM_GROUP),
    )


def by_demographics(star: Star) -> DataFrame:
    """Return rates by age group and gender, joining each crash to the victim whose id equals its victim count."""
    crashes_df, drivers_df = _with_victim_count(star)
    joined_df = star_join(
        aggregate_totals(crashes_df, "driver_count"),
        {"driver_count": drivers_df},
        TOTALS,
    )
    return _build_report(joined_df, VICTIM_GROUP, RATE)


_SEASONAL_GROUPS = ("season", "state", *VICTIM_GROUP)


def _seasonal_cells(star: Star) -> DataFrame:
    crashes_df, drivers_df = _with_victim_count(star, "year", "month")
    quarter_key = season_id(F.col("year"), F.col("month")).alias("season_id")
    dimensions = {
        "crash_id": star.table("dim_location").select("crash_id", "state"),
        "driver_count": drivers_df,
        "season_id": star.table("dim_season").select("season_id", "season"),
    }
    return star_join(
        aggregate_totals(crashes_df, "crash_id", "driver_count", quarter_key),
        dimensions,
        TOTALS,
    )


def by_season_state_demographics(star: Star) -> DataFrame:
    """Combine the ``by_state`` and ``by_demographics`` joins, also counting each crash once per month of its quarter."""
    return _build_report(_seasonal_cells(star), _SEASONAL_GROUPS, RATE)


def by_season_label(star: Star, labels_df: DataFrame) -> DataFrame:
    """Relabel ``by_season_state_demographics``, multiplying the totals by each label's number of occurrences."""
    relabelled_df = relabel_seasons(_seasonal_cells(star), labels_df)
    weighted_df = relabelled_df.withColumns(
        {name: to_wide_integer(F.col(name)) * F.col("listed") for name in TOTALS}
    )
    return _build_report(weighted_df, _SEASONAL_GROUPS, RATE)
