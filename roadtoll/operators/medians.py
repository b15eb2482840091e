"""Exact medians that scale to groups of any size.

Rows are first aggregated into a histogram of ``value`` and ``weight``, which reduces a skewed group
to its distinct values. High-cardinality groups, such as an id column, are then iteratively narrowed
around the median, quickselect-style, until the remaining values fit in a single task.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.operators.joins import broadcast_if_bounded, skew_safe_join
from roadtoll.operators.lineage import MeasuredFrame, checkpoint, measure

# Spark's built-in percentile holds a group's distinct values in memory: about 20 MB at this limit.
VALUES_PER_TASK = 500_000

# Number of quantile buckets per group. Each narrowing iteration keeps at most two of them.
_NUM_BUCKETS = 32

# Sample size used to pick bucket boundaries, for a group that is exactly at the per-task limit.
# Buckets only need to be roughly equal in size, because their weights are computed exactly.
_SAMPLED_VALUES = 5000


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the ``weight`` per group and ``value``, including null: the row count or the sum of ``weight_col``."""
    weight_agg = F.sum(weight_col) if weight_col else F.count("*")
    return df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        weight_agg.alias("weight")
    )


def _bucket_search_sql(low: int = 0, high: int = _NUM_BUCKETS - 1) -> str:
    """Build a SQL expression that binary searches ``pivots`` for the bucket containing ``value``."""
    if low == high:
        return str(low)
    mid = (low + high) // 2
    return f"if(value <= pivots[{mid}], {_bucket_search_sql(low, mid)}, {_bucket_search_sql(mid + 1, high)})"


def _compute_large_group_pivots(
    histogram_df: DataFrame, max_values: int
) -> MeasuredFrame:
    quantiles = [i / _NUM_BUCKETS for i in range(1, _NUM_BUCKETS)]
    sample_fraction = min(_SAMPLED_VALUES / max_values, 1.0)
    group_stats_df = (
        histogram_df.sample(sample_fraction, seed=0)
        .groupBy("group")
        .agg(
            F.percentile_approx("value", quantiles, 10 * _NUM_BUCKETS).alias("pivots"),
            F.count("*").alias("values"),
        )
    )
    return measure(
        group_stats_df.filter(F.col("values") > max_values * sample_fraction)
    )


def _collapse_non_median_buckets(
    histogram_df: DataFrame, pivots: MeasuredFrame
) -> DataFrame:
    """Collapse each bucket that holds no middle value into a single row with the bucket's total weight."""
    window = Window.partitionBy("group")
    half_weight = F.sum("weight").over(window) / 2
    cum_weight = F.sum("weight").over(window.orderBy("value"))
    buckets_df = checkpoint(
        skew_safe_join(
            histogram_df, broadcast_if_bounded(pivots.frame, pivots), ["group"], "inner"
        )
        .groupBy("group", F.expr(_bucket_search_sql()).alias("slice"))
        .agg(
            F.min("value").alias("value"),
            F.max("value").alias("last"),
            F.sum("weight").alias("weight"),
        )
        .withColumn(
            "is_middle", half_weight.between(cum_weight - F.col("weight"), cum_weight)
        )
    )
    median_range_df = (
        buckets_df.filter("is_middle")
        .groupBy("group")
        .agg(F.min("value").alias("low"), F.max("last").alias("high"))
    )
    retained_df = skew_safe_join(
        histogram_df, broadcast_if_bounded(median_range_df, pivots), ["group"]
    ).filter("low IS NULL OR value BETWEEN low AND high")
    collapsed_df = buckets_df.filter("NOT is_middle")
    return checkpoint(
        retained_df.select(histogram_df.columns).union(
            collapsed_df.select(histogram_df.columns)
        )
    )


def _compact_histogram(
    non_null_df: DataFrame, keys: Sequence[str], values_per_task: int
) -> DataFrame:
    """Reduce each group to at most roughly ``values_per_task`` values while preserving its median."""
    group_key = F.struct(*keys) if keys else F.struct(F.lit(True).alias("everything"))
    histogram_df = non_null_df.select(group_key.alias("group"), "value", "weight")
    if not keys:
        # Without a checkpoint, Spark would constant-fold the join key and plan a cross join.
        histogram_df = checkpoint(histogram_df)
    while (
        pivots := _compute_large_group_pivots(
            histogram_df, max(values_per_task, 2 * _NUM_BUCKETS)
        )
    ).rows:
        histogram_df = _collapse_non_median_buckets(histogram_df, pivots)
    return histogram_df.select(
        *[F.col("group")[key].alias(key) for key in keys], "value", "weight"
    )


@dataclass(frozen=True)
class MedianRange:
    """A range containing the middle values of a histogram, with the total weight below and above it."""

    low: float
    high: float
    below: int
    above: int


def find_median_ranges(
    histogram_df: DataFrame, weight_cols: Sequence[str]
) -> dict[str, MedianRange]:
    """Return a ``MedianRange`` per weight column, for histograms that share one ``value`` column.

    All weight columns are summed over the same buckets in a single pass. Histograms that fit in
    one task or have zero total weight are omitted.
    """
    if (row_count := histogram_df.count()) <= VALUES_PER_TASK:
        return {}
    non_null_df = histogram_df.filter("value IS NOT NULL")
    quantiles = [i / _NUM_BUCKETS for i in range(1, _NUM_BUCKETS)]
    pivots = non_null_df.sample(
        min(_SAMPLED_VALUES / row_count, 1.0), seed=0
    ).approxQuantile("value", quantiles, 0.1 / _NUM_BUCKETS)
    by_bucket = non_null_df.withColumn("pivots", F.lit(pivots)).groupBy(
        F.expr(_bucket_search_sql()).alias("slice")
    )
    weight_sums = [F.sum(name).alias(name) for name in weight_cols]
    buckets = sorted(
        by_bucket.agg(
            F.min("value").alias("low"), F.max("value").alias("high"), *weight_sums
        ).collect()
    )

    def compute_median_range(weight_col: str) -> MedianRange:
        cum_weights = list(
            accumulate((bucket[weight_col] for bucket in buckets), initial=0)
        )
        total = cum_weights[-1]
        first, last = (
            bisect_left(cum_weights, rank) - 1
            for rank in ((total + 1) // 2, total // 2 + 1)
        )
        return MedianRange(
            buckets[first].low,
            buckets[last].high,
            cum_weights[first],
            total - cum_weights[last + 1],
        )

    return {
        name: compute_median_range(name)
        for name in weight_cols
        if any(bucket[name] for bucket in buckets)
    }


def weighted_median(
    histogram_df: DataFrame,
    keys: Sequence[str],
    max_group_size: int,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute the ``median`` of each histogram group, averaging the two middle values. Nulls are ignored.

    ``histogram_df`` has one row per group and value, and ``max_group_size`` is an upper bound on the
    rows per group. If that bound exceeds ``values_per_task``, the input is scanned several times and
    should be materialized or checkpointed.
    """
    non_null_df = histogram_df.filter(F.col("value").isNotNull())
    if max_group_size > values_per_task:
        non_null_df = _compact_histogram(non_null_df, keys, values_per_task)
    return non_null_df.groupBy(*keys).agg(
        F.expr("percentile(value, 0.5, weight) AS median")
    )


def roll_up_histogram(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate a histogram to a coarser grain, with one row per group and value."""
    return build_histogram(histogram_df, keys, "value", "weight")
