"""Fatality trends by state. Every window is partitioned by state and runs over yearly or monthly aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.domain import DEATHS, FIRST_YEAR, LAST_YEAR
from roadtoll.functions.calendar import is_valid_month, month_start
from roadtoll.functions.crash import normalize_state
from roadtoll.functions.ratios import per_100k
from roadtoll.reports.measures import CRASHES, FATALITIES, TOTALS, aggregate_totals
from roadtoll.warehouse.star import Star


def _state_totals(star: Star, *period_columns: str) -> DataFrame:
    crashes = star.crashes("state", *period_columns, DEATHS).filter("state IS NOT NULL")
    return aggregate_totals(
        crashes, normalize_state(F.col("state")).alias("state"), *period_columns
    )


def deaths_per_capita(star: Star, state_populations: DataFrame) -> DataFrame:
    """Return deaths per 100,000 residents by state and year, along with the previous year's rate.

    If a state has several population estimates for a year, the one with the lowest id is used.
    """
    populations = state_populations.groupBy(
        normalize_state(F.col("state")).alias("state"), "year"
    ).agg(F.min_by("population", "population_id").alias("population"))
    previous_year_window = (
        Window.partitionBy("state").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        _state_totals(star, "year")
        .join(populations, ["state", "year"], "left")
        .withColumn("deaths_per_100k", per_100k(F.col(FATALITIES), F.col("population")))
        .withColumn(
            "previous_per_100k", F.max("deaths_per_100k").over(previous_year_window)
        )
    )


def monthly_series(star: Star) -> DataFrame:
    """Return crashes and deaths by state for every month of the reporting period, filling gaps with 0."""
    observed = _state_totals(star, "year", "month").filter(
        is_valid_month(F.col("month"))
    )
    map_entry = F.struct(F.struct("year", "month"), F.struct(*TOTALS))
    month_totals = F.try_element_at("observed", F.struct("year", "month"))
    return (
        observed.groupBy("state")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("observed"))
        .withColumn("year", F.explode(F.sequence(F.lit(FIRST_YEAR), F.lit(LAST_YEAR))))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(
            "state",
            "year",
            "month",
            *[F.zeroifnull(month_totals[name]).alias(name) for name in TOTALS]
        )
    )


def rolling_deaths(star: Star) -> DataFrame:
    """Return the monthly series with rolling 12-month deaths and deaths in the same month a year earlier."""
    state_window = Window.partitionBy("state").orderBy("year", "month")
    rolling_window = state_window.rowsBetween(-11, 0)
    is_full_year = F.count("*").over(rolling_window) == 12
    return monthly_series(star).select(
        "state",
        month_start(F.col("year"), F.col("month")).alias("month_start"),
        CRASHES,
        FATALITIES,
        F.when(is_full_year, F.sum(FATALITIES).over(rolling_window)).alias(
            "rolling_12_fatalities"
        ),
        F.lag(FATALITIES, 12).over(state_window).alias("year_ago_fatalities"),
    )
