"""Group median imputation for missing numeric values."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.joins import broadcast_if_bounded, shuffle_join, skew_safe_join
from roadtoll.operators.lineage import MeasuredFrame, checkpoint, measure
from roadtoll.operators.medians import (
    build_histogram,
    roll_up_histogram,
    weighted_median,
)


def _compute_fill_values(histogram: MeasuredFrame) -> DataFrame:
    """Compute the fill value for each ``pool`` that has nulls. The pool with a null name uses the global median."""
    counts_df = histogram.frame
    target_pools = F.expr(
        "explode(array_distinct(array(pool, named_struct('name', string(NULL)))))"
    )
    medians_df = weighted_median(
        roll_up_histogram(counts_df.withColumn("pool", target_pools), ["pool"]),
        ["pool"],
        histogram.rows,
    )
    group_fills_df = shuffle_join(
        counts_df.filter("value IS NULL"), medians_df, ["pool"], "left"
    ).selectExpr("pool", "median AS value", "weight")
    fallback_df = weighted_median(
        roll_up_histogram(counts_df.union(group_fills_df), []), [], histogram.rows
    )
    return group_fills_df.select(
        "pool", F.coalesce("value", fallback_df.scalar()).alias("fill")
    )


def with_fill_value(
    df: DataFrame,
    value_col: str,
    group_col: str,
    unknown_groups: Collection[str],
    weight: str | None = None,
) -> DataFrame:
    """Add a ``fill`` column with the imputed value for the row's group, if the group has nulls in ``value_col``.

    Nulls are first imputed with the group median, or with the global median if the group is null
    or in ``unknown_groups``. Groups with only nulls then fall back to the global median recomputed
    after that first stage. If all values are null, ``fill`` is null.

    Rows are weighted by the ``weight`` column, if given. The input is read twice: once to build a
    histogram and once to join the fill values.
    """
    group_name = F.when(
        ~F.col(group_col).isin(*unknown_groups), F.col(group_col).cast("string")
    )
    keyed_df = df.withColumn("pool", F.struct(group_name.alias("name")))
    histogram = measure(build_histogram(keyed_df, ["pool"], value_col, weight))
    fills_df = broadcast_if_bounded(
        checkpoint(_compute_fill_values(histogram)), histogram
    )
    return skew_safe_join(keyed_df, fills_df, ["pool"]).drop("pool")


def impute_group_median(
    df: DataFrame, value_col: str, group_col: str, unknown_groups: Collection[str]
) -> DataFrame:
    """Impute nulls in ``value_col`` as described in ``with_fill_value``. Non-null values are unchanged."""
    with_fill_df = with_fill_value(df, value_col, group_col, unknown_groups)
    return with_fill_df.withColumn(value_col, F.coalesce(value_col, "fill")).select(
        df.columns
    )
