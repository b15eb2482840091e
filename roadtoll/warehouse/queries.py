"""Queries that compute staging and warehouse tables from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from roadtoll.schemas import VICTIMS
from roadtoll.sources.raw import raw_tables_from_folder
from roadtoll.warehouse.staging import count_staging_outcomes
from roadtoll.warehouse.star import derive_star


def staged_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crashes in the reporting period, with numeric sentinels nulled and the time and date normalised."""
    return derive_star(spark, data_dir).staged_crashes


def staged_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the victims in the reporting period that match a staged crash. Ages are not yet imputed."""
    return derive_star(spark, data_dir).victims.select(*VICTIMS)


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of raw rows that staging keeps, and the number it rejects for each reason."""
    read_raw_table = raw_tables_from_folder(spark, data_dir)
    return count_staging_outcomes(
        read_raw_table("crashes"), read_raw_table("fatalities")
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state, remoteness, statistical area and local government area of each crash."""
    return derive_star(spark, data_dir).table("dim_location")


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bus and truck involvement of each crash."""
    return derive_star(spark, data_dir).table("dim_vehicle")


def dim_road_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed limit and road type of each crash."""
    return derive_star(spark, data_dir).table("dim_road_condition")


def dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the victims, with consecutive surrogate keys and missing ages imputed."""
    return derive_star(spark, data_dir).table("dim_driver")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month, weekday, time of day and holiday periods of each crash."""
    return derive_star(spark, data_dir).table("dim_time")


def dim_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remoteness areas in the crashes, matched to the population report by substring."""
    return derive_star(spark, data_dir).table("dim_population")


def dim_lga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local government areas in the crashes, matched to the population report."""
    return derive_star(spark, data_dir).table("dim_lga")


def dim_crash_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crash type (single or multiple vehicles) and fatality count of each crash."""
    return derive_star(spark, data_dir).table("dim_crash_type")


def dim_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season, quarter, holidays and tourism period of each month that has crashes."""
    return derive_star(spark, data_dir).table("dim_season")


def fact_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash with the crash and fatality totals for its month."""
    return derive_star(spark, data_dir).table("fact_monthly")
