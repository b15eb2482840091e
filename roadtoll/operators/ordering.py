"""Row numbering, ranking and top-k that avoid sorting a whole table or group in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.operators.joins import skew_safe_join
from roadtoll.operators.lineage import materialize, measure

# Number of low bits in which monotonically_increasing_id() stores the row's offset within its partition.
_ROW_OFFSET_BITS = 33


def ascending(*columns: str) -> list[Column]:
    """Return the library's default sort order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def add_row_numbers(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Prepend a column of consecutive row numbers 1..N in the given sort order.

    The rows are range-partitioned, sorted and materialized once so that partition boundaries are stable.
    Each row number is the row's position in its partition plus the row count of all earlier partitions.
    Only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_partitions = range(max(partition_sizes, default=0))
    partition_starts = list(
        accumulate((partition_sizes.get(i, 0) for i in preceding_partitions), initial=1)
    )
    partition_start = F.from_json(F.lit(json.dumps(partition_starts)), "array<bigint>")[
        partition_id
    ]
    row_offset = F.col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return sorted_df.select(
        (partition_start + row_offset).alias(output_col), *df.columns
    )


def rank_rows(df: DataFrame, score: Column, output_col: str) -> DataFrame:
    """Add a rank by descending score. As with SQL ``RANK``, ties share a rank and leave gaps."""
    scored_df = measure(df.withColumn("_score", score)).frame
    numbered_df = add_row_numbers(
        scored_df, [F.desc("_score"), *ascending(*df.columns)], output_col
    )
    ranks_df = numbered_df.groupBy("_score").agg(F.min(output_col).alias(output_col))
    return skew_safe_join(scored_df, ranks_df, ["_score"]).drop("_score")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, output_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``output_col``.

    Spark limits each task to ``k`` rows per group before the shuffle, so a large group is never sent
    whole to one task. This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def collect_lowest_values(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, output_col: str
) -> DataFrame:
    """Return one row per group, with its ``k`` lowest values as an ascending array."""
    lowest_df = top_k_per_group(df, keys, ascending(value_col), k, "_place")
    return lowest_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value_col)).alias(output_col)
    )


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    descending: bool = False
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the sort order. Null sorts as the lowest value.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    agg_func = F.max_by if descending else F.min_by
    non_key_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*non_key_cols), F.struct(*order)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*")
