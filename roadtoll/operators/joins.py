"""Joins between a large, possibly skewed table and a table with few rows per key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions.ratios import to_wide_integer
from roadtoll.operators.hot_keys import check_key_types, salted_join
from roadtoll.operators.lineage import MeasuredFrame, measure

_KEY_HASH_COLUMN = "_key_hash"
_AQE_SKEW_JOIN_FLAGS = ("enabled", "skewJoin.enabled")

JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables of unbounded size. ``right`` is broadcast only if it has a broadcast hint.

    Without the merge hint, Spark estimates sizes from compressed files and would broadcast millions of ids.
    """
    return left.hint("merge").join(right, list(on), how)


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    return all(
        spark.conf.get(f"spark.sql.adaptive.{flag}").lower() == "true"
        for flag in _AQE_SKEW_JOIN_FLAGS
    )


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``shuffle_join`` that splits the hot keys of ``rows``, using adaptive execution (AQE) or salting.

    AQE splits a skewed partition only if both sides read directly from a shuffle. A lookup that
    was just aggregated by the join key does not, so the hot key (often null) silently ends up in
    one task. Adding the key's hash to the join keys forces a separate shuffle of the lookup.
    If AQE skew handling is disabled, this falls back to ``salted_join``, which reads ``rows`` once more.
    """
    if not _is_skew_join_enabled(rows.sparkSession):
        return salted_join(rows, lookup, on, how)
    check_key_types(rows, lookup, on)
    key_hash = F.hash(*on)
    left = rows.withColumn(_KEY_HASH_COLUMN, key_hash)
    right = lookup.withColumn(_KEY_HASH_COLUMN, key_hash)
    return shuffle_join(left, right, [*on, _KEY_HASH_COLUMN], how).drop(
        _KEY_HASH_COLUMN
    )


def broadcast_if_bounded(df: DataFrame, upper_bound: MeasuredFrame) -> DataFrame:
    """Add a broadcast hint if ``upper_bound`` is small, or a merge hint otherwise.

    ``df`` must be derived from ``upper_bound`` and be no larger than it.
    """
    return df.hint("broadcast" if upper_bound.is_small else "merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and add a broadcast hint if it is within the broadcast limit."""
    measured = measure(df)
    return broadcast_if_bounded(measured.frame, measured)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that is expected, but not guaranteed, to be small.

    A small lookup is broadcast, so ``rows`` is not shuffled. Otherwise this falls back to ``skew_safe_join``.
    """
    check_key_types(rows, lookup, on)
    measured = measure(lookup)
    join = shuffle_join if measured.is_small else skew_safe_join
    return join(rows, broadcast_if_bounded(measured.frame, measured), on, how)


def attach_child_summary(
    parent_df: DataFrame,
    child_df: DataFrame,
    key: str,
    count_col: str,
    *agg_exprs: Column,
    join: JoinFunction = skew_safe_join,
) -> DataFrame:
    """Add the child row count (0 if none) and any other child aggregates to each parent row."""
    summary_df = child_df.groupBy(key).agg(F.count("*").alias(count_col), *agg_exprs)
    return join(parent_df, summary_df, [key], "left").fillna({count_col: 0})


def star_join(
    facts_df: DataFrame, dimensions: Mapping[str, DataFrame], measures: Sequence[str]
) -> DataFrame:
    """Inner-join pre-aggregated facts to their dimensions and sum the measures by dimension attributes.

    ``facts_df`` holds additive measures per combination of keys, and ``dimensions`` maps each key
    to a table of that key and its attributes. Duplicate keys in a dimension multiply the measures,
    as in a plain join, but the row-level fan-out is never materialized.
    """
    for key, dimension_df in dimensions.items():
        match_counts_df = dimension_df.groupBy(dimension_df.columns).agg(
            F.count("*").alias("_matches")
        )
        joined_df = skew_safe_join(facts_df, match_counts_df, [key], "inner")
        group_cols = [
            name
            for name in joined_df.columns
            if name not in (key, "_matches", *measures)
        ]
        sums = [
            F.sum(to_wide_integer(F.col(name)) * F.col("_matches")).alias(name)
            for name in measures
        ]
        facts_df = joined_df.groupBy(group_cols).agg(*sums)
    return facts_df
