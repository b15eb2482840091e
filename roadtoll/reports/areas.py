"""Risk rankings, crash spike detection and victim profiles by local government area (LGA)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.domain import DEATHS, FIRST_YEAR, LGA, UNKNOWN, YEARS_COVERED
from roadtoll.functions.calendar import is_valid_month, year_month
from roadtoll.functions.ratios import per_100k, to_wide_integer
from roadtoll.operators.lineage import measure
from roadtoll.operators.medians import (
    build_histogram,
    roll_up_histogram,
    weighted_median,
)
from roadtoll.operators.ordering import first_row_per_key, rank_rows
from roadtoll.reports.measures import FATALITIES, aggregate_totals
from roadtoll.warehouse.star import Star

# Spike detection: minimum crash count, minimum z-score, and length of the trailing baseline window.
SPIKE_MIN_CRASHES = 3
SPIKE_MIN_Z_SCORE = 3
BASELINE_MONTHS = 36


def rank_areas_by_risk(star: Star) -> DataFrame:
    """Rank the LGAs with a known population by deaths per capita. Ties share a rank."""
    deaths = F.col(FATALITIES)
    population = F.col("population")
    lga_totals_df = aggregate_totals(
        star.crashes(LGA, DEATHS), F.col(LGA).alias("lga_name")
    ).fillna(0, FATALITIES)
    lga_rates_df = (
        star.lga_populations()
        .filter(population > 0)
        .select("lga_name", population)
        .join(lga_totals_df, "lga_name")
        .withColumn(
            "yearly_deaths_per_100k", per_100k(deaths, population) / YEARS_COVERED
        )
    )
    return rank_rows(lga_rates_df, deaths / population, "risk_rank")


def _reaches_z_score(z_score: Column) -> Column:
    """Test the z-score against the threshold. Near it, compare squares as integers to avoid floating-point error."""
    scaled_expected = to_wide_integer(F.col("baseline_count")) * F.col("all_crashes")
    scaled_excess = (
        to_wide_integer(F.col("crash_count")) * F.col("all_baseline") - scaled_expected
    )
    exact_check = (
        scaled_excess * scaled_excess
        >= SPIKE_MIN_Z_SCORE**2 * scaled_expected * F.col("all_baseline")
    )
    return F.when(F.abs(z_score - SPIKE_MIN_Z_SCORE) < 1e-6, exact_check).otherwise(
        z_score > SPIKE_MIN_Z_SCORE
    )


def detect_crash_spikes(star: Star) -> DataFrame:
    """Find months in which an LGA had far more crashes than expected from its trailing share of national crashes."""
    year = F.col("year")
    month = F.col("month")
    crash_count = F.col("crash_count")
    crashes_df = star.crashes(LGA, "year", "month").filter(
        is_valid_month(month) & (F.col(LGA) != UNKNOWN)
    )
    group_keys = [
        F.col(LGA).alias("lga_name"),
        year,
        month,
        ((year - FIRST_YEAR) * 12 + month - 1).alias("month_no"),
    ]
    monthly_counts_df = measure(
        crashes_df.groupBy(group_keys).agg(F.count("*").alias("crash_count"))
    ).frame

    # At most one row per month of the reporting period, which bounds each window partition and the broadcast.
    baseline_window = Window.orderBy("month_no").rangeBetween(-BASELINE_MONTHS, -1)
    national_df = monthly_counts_df.groupBy("month_no").agg(
        F.sum(crash_count).alias("all_crashes")
    )
    national_df = national_df.withColumn(
        "all_baseline", F.sum("all_crashes").over(baseline_window)
    )
    expected_count = (
        F.col("baseline_count").cast("double")
        * F.col("all_crashes")
        / F.col("all_baseline")
    )
    z_score = (crash_count - expected_count) / F.sqrt(expected_count)
    return (
        monthly_counts_df.withColumn(
            "baseline_count",
            F.sum(crash_count).over(baseline_window.partitionBy("lga_name")),
        )
        .join(F.broadcast(national_df), "month_no")
        .filter(
            (F.col("month_no") >= BASELINE_MONTHS)
            & (crash_count >= SPIKE_MIN_CRASHES)
            & _reaches_z_score(z_score)
        )
        .select(
            "lga_name",
            year_month(year, month).alias("year_month"),
            crash_count,
            "baseline_count",
            expected_count.alias("expected_count"),
            z_score.alias("z_score"),
        )
    )


def victim_profiles(victims_df: DataFrame) -> DataFrame:
    """Return the victim count, exact median age and most frequent road user type for each LGA."""
    # Wrap the LGA in a struct to make the join key null-safe, so victims with a null LGA still match.
    keyed_df = victims_df.withColumn("area", F.struct(LGA))
    measured_histogram = measure(
        build_histogram(keyed_df, ["area", "road_user"], "age")
    )
    histogram_df = measured_histogram.frame

    victim_counts_df = histogram_df.groupBy("area").agg(
        F.sum("weight").alias("victim_count"),
        F.expr("sum(nvl2(value, weight, 0)) AS known_ages"),
    )
    road_user_groups = histogram_df.filter("road_user IS NOT NULL").groupBy(
        "area", "road_user"
    )
    negated_counts_df = road_user_groups.agg((-F.sum("weight")).alias("rarity"))
    return (
        victim_counts_df.join(
            weighted_median(
                roll_up_histogram(histogram_df, ["area"]),
                ["area"],
                measured_histogram.rows,
            ),
            "area",
            "left",
        )
        .join(
            first_row_per_key(negated_counts_df, ["area"], ["rarity", "road_user"]),
            "area",
            "left",
        )
        .selectExpr(
            "area.*",
            "victim_count",
            "known_ages",
            "median AS median_age",
            "road_user AS top_road_user",
            "coalesce(-rarity, 0) AS top_road_user_count",
        )
    )
