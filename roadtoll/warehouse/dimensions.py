"""Build the nine dimension tables from staged rows.

Five of them describe individual crashes and are keyed by ``crash_id``. The register holds conflicting
versions of some crashes with no way to tell which is correct, so those IDs keep one row per version.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import (
    LGA,
    MISSING_CODE,
    REMOTENESS,
    REMOTENESS_CATEGORIES,
    SA4,
    STATES,
    UNKNOWN,
)
from roadtoll.functions import calendar
from roadtoll.functions.crash import provenance, state_from_name
from roadtoll.functions.text import find_contained_words
from roadtoll.operators.imputation import with_fill_value
from roadtoll.operators.joins import JoinFunction, skew_safe_join
from roadtoll.operators.lineage import materialize, measure
from roadtoll.operators.matching import join_first_containing_match
from roadtoll.operators.ordering import ascending, add_row_numbers
from roadtoll.schemas import STAR_TABLES
from roadtoll.warehouse.staging import stage_victims

PERSON_COLUMNS = ["crash_id", "road_user", "gender", "age", "age_group"]

# Placeholder age groups that carry no age information.
UNKNOWN_AGE_GROUPS = (UNKNOWN, str(MISSING_CODE))


def _select_distinct(crashes: DataFrame, table: str) -> DataFrame:
    return crashes.selectExpr(*STAR_TABLES[table]).distinct()


def fill_place_names(rows: DataFrame) -> DataFrame:
    """Fill null statistical area (SA4) and local government area (LGA) names with ``Unknown``."""
    return rows.fillna(UNKNOWN, [SA4, LGA])


def build_unfilled_location(crashes: DataFrame) -> DataFrame:
    """Build the location dimension, leaving missing names null."""
    return _select_distinct(crashes, "dim_location")


def build_location(crashes: DataFrame) -> DataFrame:
    """Build the location dimension: the state, remoteness area, SA4 and LGA of each crash."""
    return build_unfilled_location(fill_place_names(crashes))


def vehicle(crashes: DataFrame) -> DataFrame:
    """Build the vehicle dimension: bus, rigid truck and articulated truck involvement, as in the source."""
    return _select_distinct(crashes, "dim_vehicle")


def build_road_condition(crashes: DataFrame) -> DataFrame:
    """Build the road condition dimension: the speed limit and road type of each crash."""
    return _select_distinct(crashes, "dim_road_condition")


def time(crashes: DataFrame) -> DataFrame:
    """Build the time dimension: the month, weekday, time of day and holiday periods of each crash."""
    return _select_distinct(crashes, "dim_time")


def crash_type(crashes: DataFrame) -> DataFrame:
    """Build the crash type dimension: single or multiple vehicles, and the fatality count."""
    return _select_distinct(crashes, "dim_crash_type")


def season(crashes: DataFrame) -> DataFrame:
    """Build the season dimension: the calendar attributes of each month that has crashes."""
    year, month = F.col("year"), F.col("month")
    months = (
        crashes.select(year, month).filter(calendar.is_valid_month(month)).distinct()
    )
    return months.withColumns(
        {
            "season": calendar.season_of(month),
            "quarter": calendar.quarter_of(month),
            "is_holiday_season": calendar.is_holiday_season(month),
            "is_school_holiday": calendar.is_school_holiday(month),
            "tourism_season": calendar.tourism_season(month),
            "date": calendar.month_start(year, month),
            "season_id": calendar.season_id(year, month),
            "time_id": calendar.time_id(year, month),
        }
    )


def unfilled_people(fatalities: DataFrame, crashes: DataFrame) -> DataFrame:
    """Return the victims of the crashes, deduplicated on ``PERSON_COLUMNS``, with missing ages left null."""
    return stage_victims(fatalities.select(PERSON_COLUMNS).distinct(), crashes)


def people(
    fatalities: DataFrame, crashes: DataFrame, join: JoinFunction = skew_safe_join
) -> DataFrame:
    """Return the distinct victims of the crashes, of any road user type, with missing ages imputed.

    Duplicates count towards the medians, but are pre-aggregated before the join to crashes. Imputation
    can only create new duplicates among rows whose age is the fill value, so only those are deduplicated again.
    """
    victim_counts = materialize(
        stage_victims(fatalities.groupBy(PERSON_COLUMNS).count(), crashes, join)
    )
    with_fill_df = with_fill_value(
        victim_counts, "age", "age_group", UNKNOWN_AGE_GROUPS, weight="count"
    )
    is_null_or_fill = F.expr("age IS NULL OR age <=> fill")
    imputed_df = (
        with_fill_df.filter(is_null_or_fill)
        .withColumn("age", F.col("fill"))
        .select(PERSON_COLUMNS)
        .distinct()
    )
    return (
        with_fill_df.filter(~is_null_or_fill).select(PERSON_COLUMNS).union(imputed_df)
    )


def driver(victims: DataFrame) -> DataFrame:
    """Build the driver dimension by adding a consecutive surrogate key to the output of ``people``."""
    return add_row_numbers(victims, ascending(*PERSON_COLUMNS), "driver_id")


def population(crashes: DataFrame, report: DataFrame) -> DataFrame:
    """Build the population dimension: each remoteness area in the crashes, with its state and population if known.

    Reporting offices spell area names inconsistently. The population comes from the first report line
    whose full area name is a substring of the crash's area name, falling back to the last line whose
    category and state both are. In both cases the name contains the line's category and state, so
    those form the join key.
    """
    area = F.col("remoteness_area")
    report_line = F.struct("file_name", "line_no", area, "population")

    # One row per state and category (at most 40), so it is safe to broadcast.
    population_lookup = (
        report.filter(F.col("state").isin(*STATES))
        .filter(F.col("remoteness_category").isin(*REMOTENESS_CATEGORIES))
        .groupBy("state", "remoteness_category")
        .agg(F.min(report_line).alias("first"), F.max(report_line).alias("last"))
    )
    candidates = (
        crashes.select(F.col(REMOTENESS).alias("remoteness_area"))
        .dropna()
        .distinct()
        .withColumn("state", F.explode_outer(find_contained_words(area, STATES)))
        .withColumn(
            "remoteness_category",
            F.explode_outer(find_contained_words(area, REMOTENESS_CATEGORIES)),
        )
        .join(F.broadcast(population_lookup), ["state", "remoteness_category"], "left")
    )
    full_name_match = F.when(
        area.contains(F.col("first.remoteness_area")), F.col("first")
    )
    matched_population = F.coalesce(F.min(full_name_match), F.max("last"))["population"]
    return candidates.groupBy(area).agg(
        state_from_name(area).alias("state"),
        matched_population.alias("population"),
        provenance(matched_population).alias("data_source"),
    )


def distinct_lga_names(crashes: DataFrame) -> DataFrame:
    """Return the distinct known LGA names in the crashes, as ``lga_name``."""
    return (
        crashes.select(F.col(LGA).alias("lga_name"))
        .filter(F.col("lga_name") != UNKNOWN)
        .distinct()
    )


def lga_populations(
    crashes: DataFrame, report: DataFrame, *, regex: bool = False
) -> DataFrame:
    """Return each LGA in the crashes, with its population if known.

    Crash records often shorten a name, so it is matched to the first report name that contains it.
    With ``regex``, the name is treated as a regular expression, as in the legacy load.
    """
    lookup_df = report.selectExpr(
        "file_name", "line_no", "lga_name", "lga_population AS population"
    )
    matched_df = join_first_containing_match(
        measure(distinct_lga_names(crashes)).frame,
        "lga_name",
        lookup_df,
        "lga_name",
        ["file_name", "line_no"],
        regex=regex,
    )
    return matched_df.withColumn("data_source", provenance(F.col("population")))


def lga(areas: DataFrame) -> DataFrame:
    """Build the LGA dimension by adding a consecutive surrogate key to the output of ``lga_populations``."""
    return add_row_numbers(areas, ascending("lga_name"), "lga_id")
