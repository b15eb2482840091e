"""Entry points that compute each report directly from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from roadtoll import folders
from roadtoll.plans.load import load_warehouse, build_scratch_warehouse
from roadtoll.reports import (
    areas,
    circumstances,
    cube,
    dashboard,
    legacy,
    standard,
    trends,
)
from roadtoll.reports.summaries import materialize_summaries
from roadtoll.sources.raw import raw_tables_from_folder
from roadtoll.sources.tables import write_table
from roadtoll.warehouse.places import place_spellings
from roadtoll.warehouse.star import derive_star
from roadtoll.warehouse.store import Warehouse


def rate_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths per 100 crashes involving a bus, a rigid truck or an articulated truck."""
    return standard.by_vehicle_type(derive_star(spark, data_dir))


def rate_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths per 100 crashes by victim age group and gender."""
    return standard.by_demographics(derive_star(spark, data_dir))


def rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crashes, deaths and deaths per 100 crashes by state."""
    return standard.by_state(derive_star(spark, data_dir))


def rate_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths by day/night and weekday/weekend."""
    return standard.by_time_of_day(derive_star(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crashes and deaths by year."""
    return standard.by_year(derive_star(spark, data_dir))


def rate_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths per 100 crashes for the Christmas and Easter periods and the rest of the year."""
    return standard.by_holiday(derive_star(spark, data_dir))


def rate_by_season_state_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths per 100 crashes by season, state, age group and gender."""
    return standard.by_season_state_demographics(derive_star(spark, data_dir))


def rate_by_clean_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal report with labels from the manually maintained ``season_labels`` table."""
    star = derive_star(spark, data_dir)
    return standard.by_clean_season(star, star.raw("season_labels"))


def rate_by_vehicle_type_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy vehicle report, which joins facts to vehicles on crash id."""
    return legacy.by_vehicle_type(derive_star(spark, data_dir))


def rate_by_demographics_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy demographic report, which incorrectly joins victim count to victim id."""
    return legacy.by_demographics(derive_star(spark, data_dir))


def rate_by_state_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy state report, which joins facts to locations on crash id."""
    return legacy.by_state(derive_star(spark, data_dir))


def rate_by_time_of_day_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy time-of-day report, which joins facts to ``dim_time`` on year and month only."""
    return legacy.by_time_of_day(derive_star(spark, data_dir))


def rate_by_holiday_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy holiday report, which joins facts to ``dim_time`` on year and month only."""
    return legacy.by_holiday(derive_star(spark, data_dir))


def rate_by_season_state_demographics_as_written(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Reproduce the legacy seasonal report, which joins three dimensions on non-unique or incorrect keys."""
    return legacy.by_season_state_demographics(derive_star(spark, data_dir))


def rate_by_clean_season_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy relabelled seasonal report, which double-counts duplicate labels."""
    star = derive_star(spark, data_dir)
    return legacy.by_season_label(star, star.raw("season_labels"))


def olap_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NSW crash totals by speed limit and road type."""
    star = derive_star(spark, data_dir)
    return cube.slice_at(star, "state", "NSW", by=["speed_limit", "national_road_type"])


def olap_dice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by crash type for high-speed roads in NSW, Vic and Qld during peak tourism seasons."""
    filters = {
        "state": ["NSW", "Vic", "Qld"],
        "tourism_season": ["Peak", "Secondary Peak"],
        "speed_limit": [80, 100, 110],
    }
    return cube.dice(derive_star(spark, data_dir), filters, by=["crash_type"])


def olap_rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by month, quarter and year, plus the grand total."""
    return cube.roll_up(derive_star(spark, data_dir), cube.CALENDAR)


def olap_rollup_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by local government area (LGA), statistical area (SA4) and state, plus the grand total."""
    return cube.roll_up(derive_star(spark, data_dir), cube.GEOGRAPHY)


def olap_rollup_conformed_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geography rollup with canonical place names, so spelling variants don't split an area."""
    warehouse = build_scratch_warehouse(
        spark, data_dir, ["crash_records", "dim_location"]
    )
    return cube.roll_up_clean_places(
        warehouse, place_spellings(warehouse.table("dim_location"))
    )


def olap_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for all states, the SA4s of the deadliest state, and the LGAs of its deadliest SA4."""
    return cube.drill_into_deadliest(derive_star(spark, data_dir), cube.GEOGRAPHY)


def olap_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for all 32 grouping sets of year, state, season, time of day and crash type."""
    dimensions = ["year", "state", "season", "time_of_day", "crash_type"]
    return cube.full_cube(derive_star(spark, data_dir), dimensions)


def olap_aggregate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the six summary tables that most reduce scan cost, and return each grouping's size and source."""
    return materialize_summaries(
        build_scratch_warehouse(spark, data_dir, ["crash_records"])
    ).groupings


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one denormalized row per crash for dashboard tools, and return the written table."""
    extract_df = dashboard.flatten(derive_star(spark, data_dir))
    return write_table(extract_df, folders.new_work_folder(spark, "dashboard"))


def victim_circumstances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema into bucketed tables, and return one row per victim with all crash attributes."""
    warehouse = Warehouse(spark, folders.new_work_folder(spark, "warehouse"))
    load_warehouse(
        raw_tables_from_folder(spark, data_dir), warehouse, circumstances.INPUT_TABLES
    )
    return circumstances.denormalize_victims(warehouse)


def state_deaths_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return road deaths per 100,000 residents by state and year, with the prior year's rate."""
    star = derive_star(spark, data_dir)
    return trends.deaths_per_capita(star, star.raw("state_populations"))


def monthly_rolling_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly deaths by state, with a rolling 12-month total and a prior-year comparison."""
    return trends.rolling_deaths(derive_star(spark, data_dir))


def lga_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank LGAs by road deaths per capita."""
    return areas.rank_areas_by_risk(derive_star(spark, data_dir))


def median_age_by_lga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median victim age and most frequent road user type for each LGA."""
    return areas.victim_profiles(derive_star(spark, data_dir).victims)


def lga_crash_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which an LGA had far more crashes than expected from its share over the previous three years."""
    return areas.detect_crash_spikes(derive_star(spark, data_dir))
