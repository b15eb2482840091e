"""Normalize a table's column names, data types and missing values."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from roadtoll.errors import MissingColumnError
from roadtoll.functions.text import quoted
from roadtoll.schemas import Schema


def to_snake_case(name: str) -> str:
    """Trim and lowercase a column name, and replace each run of whitespace with an underscore."""
    return re.sub(r"\s+", "_", name.strip().lower())


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to snake case."""
    names = [to_snake_case(name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(
    df: DataFrame, schema: Schema, table_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast exactly the schema's columns, in schema order, matching on snake-cased names.

    If two columns normalize to the same name, the first is used. Missing optional columns and values
    that cannot be cast become null. A missing required column raises ``MissingColumnError``.
    """
    if df.dtypes == list(schema.items()):
        return df
    source_cols = {to_snake_case(name): quoted(name) for name in reversed(df.columns)}
    missing_cols = [
        name for name in schema if name not in source_cols and name not in optional
    ]
    if missing_cols:
        raise MissingColumnError(
            f"{table_name} has no column {', '.join(missing_cols)}"
        )
    return df.selectExpr(
        *[
            f"try_cast({source_cols.get(name, 'NULL')} AS {data_type}) AS {quoted(name)}"
            for name, data_type in schema.items()
        ]
    )


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns that have any of the given data types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = columns_of_type(df, DoubleType, FloatType)
    return df.withColumns(
        {
            name: F.when(~F.isnan(quoted(name)), F.col(quoted(name)))
            for name in float_cols
        }
    )


def sentinel_to_null(
    df: DataFrame, sentinel: int, *, strings: bool = False, skip: Collection[str] = ()
) -> DataFrame:
    """Replace NaN with null in all columns, and ``sentinel`` with null in numeric columns not in ``skip``.

    If ``strings`` is set, string values that exactly match the sentinel also become null.
    """
    sentinel_literals = dict.fromkeys(columns_of_type(df, NumericType), f"{sentinel:d}")
    if strings:
        sentinel_literals |= dict.fromkeys(
            columns_of_type(df, StringType), f"'{sentinel:d}'"
        )
    return nan_to_null(df).withColumns(
        {
            name: F.expr(f"if({quoted(name)} = {literal}, NULL, {quoted(name)})")
            for name, literal in sentinel_literals.items()
            if name not in skip
        }
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns for partitioning. It can collide, so never use it for row equality."""
    hash_args = ", ".join(f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
    return F.expr(f"xxhash64({hash_args})")
