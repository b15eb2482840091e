"""A table's full data quality profile as a human-readable, long-format report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.census import Census
from roadtoll.operators.unions import union_all

_TABLE_METRICS = (
    "row_count",
    "duplicate_keys",
    "duplicate_key_pct",
    "duplicate_rows",
    "null_cells",
)
_COLUMN_METRICS = (
    "null_count",
    "null_pct",
    "distinct_count",
    "min_value",
    "max_value",
    "mean_value",
    "median_value",
)


def _unpivot_metrics(
    profile_df: DataFrame, column_name_sql: str, metrics: tuple[str, ...]
) -> DataFrame:
    stack_args = ", ".join(f"'{metric}', double({metric})" for metric in metrics)
    return profile_df.selectExpr(
        f"{column_name_sql} AS column_name",
        f"stack({len(metrics)}, {stack_args}) AS (metric, number)",
        "string(NULL) AS text",
    ).filter("number IS NOT NULL")


def build_table_report(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return one row per metric value: ``column_name``, ``metric``, and a ``number``, a ``text`` or both.

    Table-level metrics come first and have a null column name. Metrics that don't apply, such as
    the mean of a string column, are omitted.
    """
    census = Census({"table": df})
    column_profiles_df = census.columns
    data_types_df = column_profiles_df.selectExpr(
        "column_name", "'data_type' AS metric", "NULL AS number", "data_type AS text"
    )
    top_values_df = column_profiles_df.selectExpr(
        "column_name",
        "'top_value' AS metric",
        "inline(arrays_zip(top_counts, top_values)) AS (number, text)",
    )
    metric_dfs = [
        _unpivot_metrics(census.table_profiles(key), "string(NULL)", _TABLE_METRICS),
        _unpivot_metrics(column_profiles_df, "column_name", _COLUMN_METRICS),
        data_types_df,
        top_values_df,
    ]
    return union_all(metric_dfs).orderBy(
        "column_name", "metric", F.desc("number"), "text"
    )
