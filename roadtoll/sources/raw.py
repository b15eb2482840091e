"""Loaders for the raw input tables."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from roadtoll import folders, schemas
from roadtoll.errors import MissingInputError
from roadtoll.operators.cleaning import conform_to_schema

RawTables = Callable[[str], DataFrame]
"""A loader that returns the named raw table conformed to its declared schema, or raises if it cannot."""


def _conform_raw_schema(df: DataFrame, name: str) -> DataFrame:
    return conform_to_schema(
        df, schemas.RAW_TABLES[name], name, schemas.OPTIONAL_COLUMNS.get(name, ())
    )


def raw_path(folder: str, name: str) -> str:
    """Return a raw table's path within a data folder. The path may be a single file or a folder of files."""
    return folders.child(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table from a data folder and conform it to its declared schema."""
    path = raw_path(folder, name)
    if not folders.exists(spark, path):
        raise MissingInputError(f"The input table {name} is not at {path}")
    return _conform_raw_schema(spark.read.parquet(path), name)


def raw_tables_from_folder(spark: SparkSession, folder: str) -> RawTables:
    """Return a loader for the raw tables in a data folder. Each table is opened once, on first use."""
    return cache(lambda name: read_raw(spark, folder, name))


def raw_tables_from_frames(**dfs: DataFrame) -> RawTables:
    """Return a raw table loader backed by existing DataFrames, such as catalog tables."""

    def get_table(name: str) -> DataFrame:
        if name not in dfs:
            raise MissingInputError(f"The input table {name} was not given")
        return _conform_raw_schema(dfs[name], name)

    return get_table
