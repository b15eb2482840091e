"""Build the three fact table variants: with monthly totals, with dimension keys, and as declared in SQL.

Totals are added to each row by aggregating and joining back. A window function would give the
same result, but would shuffle a whole month or year into one partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import DEATHS, LGA, STATES
from roadtoll.functions import calendar
from roadtoll.functions.crash import (
    state_from_crash_id,
    year_from_crash_id,
    in_reporting_period,
)
from roadtoll.operators.joins import (
    JoinFunction,
    attach_child_summary,
    lookup_join,
    skew_safe_join,
)
from roadtoll.operators.ordering import ascending, add_row_numbers
from roadtoll.schemas import DECLARED_FACT, FACT_KEYED, STAR_TABLES

KEYED_SOURCE_COLUMNS = ("crash_id", "year", "month", LGA, DEATHS, "record_hash")


def build_monthly_facts(crashes: DataFrame) -> DataFrame:
    """Return each crash with its monthly totals and season. The totals weight each row by ``copies``."""
    year, month = F.col("year"), F.col("month")

    # One row per month of the reporting period, so it is safe to broadcast.
    monthly_totals = (
        crashes.filter(calendar.is_valid_month(month))
        .groupBy(year, month)
        .agg(
            calendar.month_start(year, month).alias("date"),
            F.expr("sum(nvl2(crash_id, copies, 0)) AS monthly_crash_count"),
            F.sum(F.col(DEATHS) * F.col("copies")).alias("monthly_fatality_count"),
            calendar.season_of(month).alias("season"),
            calendar.season_id(year, month).alias("season_id"),
        )
    )
    distinct_crashes = crashes.select(
        "crash_id", "state", DEATHS, year, month
    ).distinct()
    joined_df = distinct_crashes.join(
        F.broadcast(monthly_totals), ["year", "month"], "left"
    )
    return joined_df.selectExpr(*STAR_TABLES["fact_monthly"])


def _month_keys(seasons: DataFrame) -> DataFrame:
    """Return the time and season keys for each month of the reporting period (at most a few hundred rows)."""
    year, month = F.col("year"), F.col("month")
    return (
        seasons.filter(in_reporting_period(year) & calendar.is_valid_month(month))
        .groupBy(calendar.time_id(year, month).alias("time_id"))
        .agg(F.min("season_id").alias("season_id"))
    )


def _population_keys(state_populations: DataFrame) -> DataFrame:
    """Return the population key for each state and four-digit year a crash ID can encode (at most 72,000 rows)."""
    state = F.upper("state")
    return (
        state_populations.filter(state.isin([name.upper() for name in STATES]))
        .filter(F.col("year").between(1000, 9999))
        .groupBy(state.alias("id_state"), F.col("year").alias("id_year"))
        .agg(F.min("population_id").alias("population_id"))
    )


def _yearly_totals(facts: DataFrame) -> DataFrame:
    """Return the crash and fatality totals for each four-digit ``id_year`` (at most 9,000 rows)."""
    return facts.groupBy("id_year").agg(
        F.count("*").alias("yearly_crash_count"),
        F.sum("fatalities").alias("yearly_fatality_count"),
        calendar.year_start(F.col("id_year")).alias("crash_date"),
    )


def build_keyed_facts(
    crashes: DataFrame,
    people: DataFrame,
    lgas: DataFrame,
    seasons: DataFrame,
    state_populations: DataFrame,
    id_join: JoinFunction = skew_safe_join,
) -> DataFrame:
    """Build one row per crash, with a consecutive surrogate key, dimension keys, victim count and yearly totals.

    ``crashes`` must have the ``KEYED_SOURCE_COLUMNS``. The population key and the yearly totals use
    the year and state encoded in the crash ID; everything else uses the crash's own columns.
    """
    crash_id = F.col("crash_id")
    facts = crashes.select(
        crash_id,
        calendar.time_id(F.col("year"), F.col("month")).alias("time_id"),
        F.col(LGA).alias("lga_name"),
        F.col(DEATHS).alias("fatalities"),
        "record_hash",
    )
    facts = lookup_join(facts, lgas.select("lga_name", "lga_id"), ["lga_name"]).drop(
        "lga_name"
    )
    facts = attach_child_summary(
        facts, people, "crash_id", "driver_count", join=id_join
    )

    # The hash is the last sort key and only spreads tied rows, such as those with a null ID, across partitions.
    sort_keys = ascending("crash_id", "time_id", "lga_id", "fatalities", "record_hash")
    facts = add_row_numbers(facts, sort_keys, "fact_id").withColumns(
        {
            "id_year": year_from_crash_id(crash_id),
            "id_state": state_from_crash_id(crash_id),
            **dict.fromkeys(
                ["location_id", "road_condition_id", "vehicle_id"], crash_id
            ),
        }
    )
    return (
        facts.join(F.broadcast(_month_keys(seasons)), "time_id", "left")
        .join(
            F.broadcast(_population_keys(state_populations)),
            ["id_state", "id_year"],
            "left",
        )
        .join(F.broadcast(_yearly_totals(facts)), "id_year", "left")
        .selectExpr(*FACT_KEYED)
    )


def to_declared_schema(keyed_facts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Project the keyed facts onto the SQL table's schema. Each crash references its lowest ``driver_id``."""
    first_victims = drivers.groupBy("crash_id").agg(
        F.min("driver_id").alias("driver_id")
    )
    joined_df = skew_safe_join(keyed_facts, first_victims, ["crash_id"])
    return joined_df.withColumn("crash_type_id", F.col("crash_id")).selectExpr(
        *DECLARED_FACT
    )
