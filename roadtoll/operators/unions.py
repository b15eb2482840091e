"""Unions of multiple DataFrames, or of filtered subsets of a single DataFrame."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labelled(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def union_tagged(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``label_col``.

    Equivalent to a UNION ALL of filters, but scans the input only once.
    """
    tags = F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    matches_any = reduce(lambda acc, condition: acc | condition, conditions.values())
    return (
        df.filter(matches_any)
        .withColumn(label_col, F.explode(tags))
        .filter(F.isnotnull(label_col))
    )
