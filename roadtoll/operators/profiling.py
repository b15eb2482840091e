"""Null and duplicate profiling for arbitrary tables.

Each profile scans its table once, regardless of the number of columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from roadtoll.functions.ratios import percentage
from roadtoll.functions.text import literal, quoted
from roadtoll.operators.cleaning import nan_to_null
from roadtoll.operators.lineage import measure


def _sentinel_condition(field: StructField, sentinel: int | None) -> str:
    if sentinel is not None and isinstance(field.dataType, NumericType):
        return f"{quoted(field.name)} = {sentinel:d}"
    if sentinel is not None and isinstance(field.dataType, StringType):
        return f"{quoted(field.name)} = '{sentinel:d}'"
    return "false"


def null_counts(df: DataFrame, sentinel: int | None = None) -> DataFrame:
    """Return each column's null count (including NaN), null percentage, null rank and sentinel value count."""
    metric_exprs = [
        f"""struct({literal(field.name)} AS column_name,
                   count_if({quoted(field.name)} IS NULL) AS null_count,
                   count_if({_sentinel_condition(field, sentinel)}) AS sentinel_count)"""
        for field in df.schema
    ]
    counts_df = nan_to_null(df).selectExpr(
        "count(*) AS total_rows", f"array({', '.join(metric_exprs)}) AS figures"
    )
    return counts_df.selectExpr("*", "inline(figures)").select(
        "column_name",
        "total_rows",
        "null_count",
        percentage(F.col("null_count"), F.col("total_rows")).alias("null_pct"),
        "sentinel_count",
        F.expr(
            "1 + size(filter(figures, other -> other.null_count > null_count)) AS null_rank"
        ),
    )


def count_null_cells(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the total null count across the columns."""
    nulls_per_row = " + ".join(f"int({quoted(name)} IS NULL)" for name in columns)
    return F.expr(f"coalesce(sum({nulls_per_row}), 0)")


def _null_metrics(columns: Sequence[str]) -> list[Column]:
    """Derive the null cell count, its percentage and the columns with nulls from ``row_count`` and ``nulls``."""
    null_cells = F.expr("aggregate(nulls, 0L, (total, count) -> total + count)")
    column_names_sql = f"array({', '.join(map(literal, columns))})"
    return [
        null_cells.alias("null_cells"),
        percentage(null_cells, F.col("row_count") * len(columns)).alias(
            "null_cell_pct"
        ),
        F.expr(
            f"sort_array(filter({column_names_sql}, (_, place) -> nulls[place] > 0)) AS columns_with_nulls"
        ),
    ]


def summarize_nulls(null_counts_df: DataFrame) -> DataFrame:
    """Aggregate ``null_counts`` output per table: row count, null cell count and percentage, and columns with nulls."""
    null_cells = F.sum("null_count")
    row_count = F.max("total_rows")
    columns_with_nulls = F.collect_list(
        F.when(F.col("null_count") > 0, F.col("column_name"))
    )
    return null_counts_df.groupBy("table_name").agg(
        row_count.alias("row_count"),
        null_cells.alias("null_cells"),
        percentage(null_cells, F.sum("total_rows")).alias("null_cell_pct"),
        F.sort_array(columns_with_nulls).alias("columns_with_nulls"),
    )


def duplicate_metrics() -> list[Column]:
    """Derive duplicate key and duplicate row metrics from ``row_count``, ``distinct_keys`` and ``distinct_rows``."""
    duplicate_keys = F.expr("row_count - distinct_keys")
    return [
        duplicate_keys.alias("duplicate_keys"),
        percentage(duplicate_keys, F.col("row_count")).alias("duplicate_key_pct"),
        F.expr("row_count - distinct_rows AS duplicate_rows"),
    ]


def profile_table(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return a single-row profile of duplicate keys, duplicate rows and null cells.

    Nulls compare as equal. Without a key, both duplicate key metrics are null. Rows are first
    grouped by all columns, which spreads a hot key across all tasks.
    """
    aliases = [f"column_{i}" for i in range(len(df.columns))]
    deduplicated_df = (
        df.toDF(*aliases).groupBy(aliases).agg(F.count("*").alias("copies"))
    )
    keyed_df = deduplicated_df.withColumn(
        "key", F.expr(aliases[df.columns.index(key)] if key else "int(NULL)")
    )
    null_counts_sql = ", ".join(
        f"coalesce(sum(nvl2({name}, 0, copies)), 0)" for name in aliases
    )
    distinct_keys_sql = (
        "count(DISTINCT key) + int(count_if(key IS NULL) > 0)"
        if key
        else "bigint(NULL)"
    )
    counts_df = keyed_df.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "count(*) AS distinct_rows",
        f"{distinct_keys_sql} AS distinct_keys",
        f"array({null_counts_sql}) AS nulls",
    )
    return counts_df.select(
        "row_count", *duplicate_metrics(), *_null_metrics(df.columns)
    )


def missing_patterns(df: DataFrame, flag_names: Mapping[str, str]) -> DataFrame:
    """Return the row count and percentage for each combination of null columns.

    ``flag_names`` maps each input column to the name of its null indicator column.
    """
    null_flags = [
        F.isnull(name).alias(flag_name) for name, flag_name in flag_names.items()
    ]
    patterns_df = measure(
        df.groupBy(*null_flags).agg(F.count("*").alias("row_count"))
    ).frame
    total_rows = patterns_df.agg(F.sum("row_count")).scalar()
    return (
        patterns_df.withColumn("all_rows", total_rows)
        .withColumn("row_pct", percentage(F.col("row_count"), F.col("all_rows")))
        .drop("all_rows")
    )


def count_all_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the count and percentage of rows where all the given columns are null."""
    all_null_sql = " AND ".join(f"{quoted(name)} IS NULL" for name in columns)
    counts_df = df.selectExpr(
        "count(*) AS total_count", f"count_if({all_null_sql}) AS missing_count"
    )
    return counts_df.withColumn(
        "missing_pct", percentage(F.col("missing_count"), F.col("total_count"))
    )


def count_missing_by_group(
    df: DataFrame, target_col: str, related_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count nulls in ``target_col``, overall and jointly with ``related_col``, per value of each group column."""
    flagged_df = df.select(
        F.isnull(target_col).alias("is_missing"),
        F.isnull(related_col).alias("lacks_companion"),
        *group_cols,
    )
    return (
        flagged_df.unpivot(
            ["is_missing", "lacks_companion"],
            list(group_cols),
            "group_column",
            "group_value",
        )
        .filter("group_value IS NOT NULL")
        .groupBy("group_column", "group_value")
        .agg(
            F.expr("count(*) AS total_count"),
            F.expr("count_if(is_missing) AS missing_count"),
            F.expr("count_if(is_missing AND lacks_companion) AS both_missing_count"),
        )
        .withColumn(
            "missing_pct", percentage(F.col("missing_count"), F.col("total_count"))
        )
    )
