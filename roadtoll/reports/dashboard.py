"""Denormalize the star schema to one wide row per crash, for dashboard tools that don't support joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import DEATHS, LGA, REMOTENESS, UNKNOWN
from roadtoll.functions.calendar import season_of, tourism_season
from roadtoll.operators.joins import (
    attach_child_summary,
    broadcast_if_small,
    skew_safe_join,
)
from roadtoll.session import run_concurrently
from roadtoll.warehouse.star import Star

BASE_COLUMNS = (
    "crash_id",
    "year",
    "month",
    "state",
    "time_of_day",
    "crash_type",
    "speed_limit",
    DEATHS,
)


def flatten(star: Star) -> DataFrame:
    """Enrich each crash with its season, remoteness area and LGA populations, and victim aggregates."""
    victims_df, area_populations_df, lga_populations_df = run_concurrently(
        star.spark,
        star.people,
        lambda: broadcast_if_small(
            star.table("dim_population").selectExpr(
                "remoteness_area", "population AS area_population"
            )
        ),
        lambda: broadcast_if_small(
            star.lga_populations().selectExpr(
                "lga_name", "population AS lga_population"
            )
        ),
    )
    crashes_df = (
        star.crashes(*BASE_COLUMNS, REMOTENESS, LGA)
        .fillna(UNKNOWN, LGA)
        .withColumnsRenamed({REMOTENESS: "remoteness_area", LGA: "lga_name"})
    )
    crashes_df = attach_child_summary(
        crashes_df,
        victims_df,
        "crash_id",
        "victim_count",
        F.min("age").alias("youngest_age"),
        F.sort_array(F.collect_set("road_user")).alias("road_users"),
    )
    crashes_df = skew_safe_join(crashes_df, area_populations_df, ["remoteness_area"])
    return skew_safe_join(crashes_df, lga_populations_df, ["lga_name"]).select(
        *BASE_COLUMNS,
        season_of(F.col("month")).alias("season"),
        tourism_season(F.col("month")).alias("tourism_season"),
        "remoteness_area",
        "area_population",
        "lga_name",
        "lga_population",
        "victim_count",
        "youngest_age",
        F.expr("coalesce(road_users, array()) AS road_users"),
    )
