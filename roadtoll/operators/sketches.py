"""Approximate aggregates from bounded-size sketches, for tables where exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.text import literal, quoted

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8% and takes at most 16 KiB.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def _aggregate_per_column(frame: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    struct_exprs = [
        f"struct({literal(name)} AS column_name, count({quoted(name)}) AS value_count, {agg_expr})"
        for name, agg_expr in zip(frame.columns, agg_exprs)
    ]
    return frame.selectExpr(f"array({', '.join(struct_exprs)}) AS figures").selectExpr(
        "inline(figures)"
    )


def estimate_distinct(frame: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count.

    Values are hashed first because the HLL sketch supports neither doubles nor empty strings.
    """
    hash_exprs = [
        f"nvl2({name}, xxhash64({name}), NULL)" for name in map(quoted, frame.columns)
    ]
    return _aggregate_per_column(
        frame,
        [
            f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS})) AS distinct_estimate"
            for hash_expr in hash_exprs
        ],
    )


def estimate_percentiles(frame: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return approximate percentiles for each column. Estimates are actual column values, not interpolated."""
    fractions_sql = ", ".join(str(percentile / 100) for percentile in percentiles)
    estimates_df = _aggregate_per_column(
        frame,
        [
            f"percentile_approx(double({name}), array({fractions_sql}), {QUANTILE_ACCURACY}) AS estimates"
            for name in map(quoted, frame.columns)
        ],
    )
    indexed_percentiles = F.posexplode(F.lit(list(percentiles))).alias(
        "place", "percentile_no"
    )
    return estimates_df.select("*", indexed_percentiles).selectExpr(
        "column_name", "percentile_no", "value_count", "estimates[place] AS estimate"
    )


def build_distinct_sketches(
    frame: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``row_count`` and an HLL ``sketch`` of its distinct ``value_col`` values."""
    return frame.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(value_col, SKETCH_BITS).alias("sketch"),
    )


def roll_up_distinct(sketches_df: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """Estimate distinct counts at every hierarchy level, using only the output of ``build_distinct_sketches``.

    Distinct counts are not additive, but their sketches can be merged.
    """
    merged_df = sketches_df.rollup(*hierarchy).agg(
        (len(hierarchy) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )
    return merged_df.select("depth", *hierarchy, "row_count", "distinct_estimate")
