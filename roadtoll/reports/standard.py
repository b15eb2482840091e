"""The eight standard reports.

They read one row per crash, which carries its own attributes. Joining to the dimensions for those
attributes would count a crash once per version of its id; ``legacy`` reproduces that overcount.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.domain import DEATHS, VEHICLE_FLAGS
from roadtoll.functions.calendar import SEASONS, is_valid_month, season_of
from roadtoll.functions.crash import YES, holiday_status
from roadtoll.operators.unions import union_tagged
from roadtoll.reports.measures import (
    CRASHES,
    FATALITIES,
    RATE,
    fatality_rates,
    sort_by_measure_desc,
)
from roadtoll.warehouse.star import VICTIM_GROUP, Star


def by_vehicle_type(star: Star) -> DataFrame:
    """Return rates for crashes involving a bus, a rigid truck or an articulated truck. The groups overlap."""
    vehicle_conditions = {
        label: F.col(flag) == YES for label, flag in VEHICLE_FLAGS.items()
    }
    tagged_df = union_tagged(
        star.crashes(*VEHICLE_FLAGS.values(), DEATHS),
        vehicle_conditions,
        "vehicle_type",
    )
    return sort_by_measure_desc(fatality_rates(tagged_df, "vehicle_type"), RATE)


def _join_victim_groups(star: Star, crashes_df: DataFrame) -> DataFrame:
    join_fn = star.id_join("crash_records", "dim_driver")
    return join_fn(crashes_df, star.victim_groups(), ["crash_id"], "inner")


def by_demographics(star: Star) -> DataFrame:
    """Return rates by age group and gender. All of a crash's deaths count toward each group with a victim in it."""
    crashes_df = _join_victim_groups(star, star.crashes("crash_id", DEATHS))
    return sort_by_measure_desc(fatality_rates(crashes_df, *VICTIM_GROUP), RATE)


def by_state(star: Star) -> DataFrame:
    """Return rates by state, without normalizing state names."""
    return sort_by_measure_desc(
        fatality_rates(star.crashes("state", DEATHS), "state"), RATE
    )


def by_time_of_day(star: Star) -> DataFrame:
    """Return rates by day/night and weekday/weekend, sorted by deaths in descending order."""
    group_columns = ("time_of_day", "day_of_week")
    return sort_by_measure_desc(
        fatality_rates(star.crashes(*group_columns, DEATHS), *group_columns), FATALITIES
    )


def by_year(star: Star) -> DataFrame:
    """Count distinct crash ids and sum deaths across all crash rows for each year."""
    crashes_df = star.crashes("year", "crash_id", DEATHS)
    return (
        crashes_df.groupBy("year")
        .agg(
            F.count_distinct("crash_id").alias(CRASHES), F.sum(DEATHS).alias(FATALITIES)
        )
        .orderBy("year")
    )


def by_holiday(star: Star) -> DataFrame:
    """Return rates for the Christmas and Easter periods and the rest of the year."""
    crashes_df = star.crashes("christmas_period", "easter_period", DEATHS)
    rates_df = fatality_rates(crashes_df, holiday_status().alias("holiday_status"))
    return sort_by_measure_desc(rates_df, FATALITIES)


def _seasonal_rates(star: Star) -> DataFrame:
    month = F.col("month")
    crashes_df = star.crashes("crash_id", "month", "state", DEATHS).filter(
        is_valid_month(month)
    )
    group_keys = (season_of(month).alias("season"), "state", *VICTIM_GROUP)
    return fatality_rates(_join_victim_groups(star, crashes_df), *group_keys)


def by_season_state_demographics(star: Star) -> DataFrame:
    """Return rates by season, state, age group and gender."""
    return sort_by_measure_desc(_seasonal_rates(star), RATE)


def default_season_labels(spark: SparkSession) -> DataFrame:
    """Return the four standard season names, for use when no custom labels are provided."""
    return spark.range(1).select(F.explode(F.lit(list(SEASONS))).alias("season"))


def relabel_seasons(totals_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Emit each row once per distinct label matching its season, ignoring case, with the label's count in ``listed``."""
    season_key = F.lower("season")

    # Four six-letter season names have at most 256 case variants, which bounds the broadcast size.
    label_counts_df = (
        labels_df.filter(season_key.isin([name.lower() for name in SEASONS]))
        .groupBy(F.col("season").alias("label"))
        .agg(F.count("*").alias("listed"))
    )
    joined_df = totals_df.join(
        F.broadcast(label_counts_df), season_key == F.lower("label")
    )
    return joined_df.withColumn("season", F.col("label")).drop("label")


def by_clean_season(star: Star, labels_df: DataFrame) -> DataFrame:
    """Return the seasonal report with curated labels. Seasons without a matching label are dropped."""
    return sort_by_measure_desc(
        relabel_seasons(_seasonal_rates(star), labels_df).drop("listed"), RATE
    )
