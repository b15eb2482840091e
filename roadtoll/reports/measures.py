"""Measures shared by the reports: crashes, deaths, and deaths per 100 crashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import DEATHS
from roadtoll.functions.ratios import rate_per_100
from roadtoll.operators.ordering import ascending

CRASHES = "total_crashes"
FATALITIES = "total_fatalities"
RATE = "fatality_rate_per_100"

# Additive measures, from which the rate can be derived at any grain.
TOTALS = (CRASHES, FATALITIES)


def aggregate_totals(
    crashes_df: DataFrame, *group_keys: str | Column, deaths: str = DEATHS
) -> DataFrame:
    """Count crashes and sum deaths per group. The death total is null if every value in the group is null."""
    return crashes_df.groupBy(*group_keys).agg(
        F.count("*").alias(CRASHES), F.sum(deaths).alias(FATALITIES)
    )


def summed(totals_df: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Re-aggregate totals to a coarser grain, dropping groups with no crashes."""
    return (
        totals_df.groupBy(*group_keys)
        .agg(*[F.sum(name).alias(name) for name in TOTALS])
        .filter(F.col(CRASHES) > 0)
    )


def with_fatality_rate(totals_df: DataFrame) -> DataFrame:
    """Add a deaths per 100 crashes column to aggregated totals."""
    return totals_df.withColumn(RATE, rate_per_100(F.col(FATALITIES), F.col(CRASHES)))


def fatality_rates(crashes_df: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Return crashes, deaths and deaths per 100 crashes for each group."""
    return with_fatality_rate(aggregate_totals(crashes_df, *group_keys))


def sort_by_measure_desc(report_df: DataFrame, measure: str) -> DataFrame:
    """Sort a report by a measure in descending order, breaking ties by the grouping columns."""
    group_columns = [name for name in report_df.columns if name not in (*TOTALS, RATE)]
    return report_df.orderBy(F.desc_nulls_last(measure), *ascending(*group_columns))
