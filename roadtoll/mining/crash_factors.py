"""Mine frequent crash factors and risk rules for multi-fatality crashes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import DEATHS, LGA, SEVERE_CRASH_MIN_DEATHS
from roadtoll.functions.ratios import ratio_at_least, fraction_sort_key, to_wide_integer
from roadtoll.operators.itemsets import (
    count_itemsets,
    drop_rare_items,
    build_basket_items,
    mark_closed_and_maximal,
    min_support_count,
)
from roadtoll.operators.lineage import checkpoint, measure
from roadtoll.operators.weights import total_weight
from roadtoll.session import create_small_df
from roadtoll.warehouse.star import Star

# High-cardinality attributes come first so that the search can prune early.
FACTORS = (
    LGA,
    "state",
    "dayweek",
    "speed_limit",
    "national_road_type",
    "day_of_week",
    "time_of_day",
    "crash_type",
    "articulated_truck_involvement",
    "bus_involvement",
)

RISK_FACTORS = (
    "speed_limit",
    "national_road_type",
    "day_of_week",
    "time_of_day",
    "crash_type",
    "articulated_truck_involvement",
)
MAX_RULE_ITEMS = 3


def mine_factor_itemsets(
    star: Star, factors: Sequence[str] = FACTORS, min_support: float = 0.01
) -> DataFrame:
    """Mine frequent factor itemsets of any size, and flag those that are closed or maximal."""
    counts_df = checkpoint(
        star.crashes(*factors).groupBy(*factors).agg(F.count("*").alias("crash_count"))
    )
    total_crashes = total_weight(counts_df, "crash_count")
    min_count = min_support_count(total_crashes, min_support)
    pruned_df = drop_rare_items(counts_df, factors, ["crash_count"], min_count)
    itemsets = measure(
        count_itemsets(
            pruned_df, factors, ["crash_count"], F.col("crash_count") >= min_count
        )
    )
    support_df = itemsets.frame.withColumn(
        "support", F.try_divide("crash_count", F.lit(total_crashes))
    )
    return mark_closed_and_maximal(support_df, "crash_count")


def _count_severity_by_factors(
    star: Star, factors: Sequence[str]
) -> tuple[DataFrame, int, int]:
    """Return crash and severe crash counts per factor combination, and the grand total of each."""
    crashes_df = star.crashes(*factors, DEATHS).filter(F.isnotnull(DEATHS))
    is_severe = F.col(DEATHS) >= SEVERE_CRASH_MIN_DEATHS
    agg_exprs = F.count("*").alias("crash_count"), F.count_if(is_severe).alias(
        "severe_count"
    )
    counts_df = measure(crashes_df.groupBy(*factors).agg(*agg_exprs)).frame
    total_crashes, total_severe = counts_df.agg(
        F.sum("crash_count"), F.sum("severe_count")
    ).first()
    return counts_df, total_crashes or 0, total_severe or 0


def _count_candidate_itemsets(
    counts_df: DataFrame, factors: Sequence[str], is_frequent: Column
) -> DataFrame:
    """Count frequent itemsets of up to ``MAX_RULE_ITEMS`` items. There are few enough to count in one step."""
    count_cols = ["crash_count", "severe_count"]
    itemsets_df = count_itemsets(
        counts_df,
        factors,
        count_cols,
        is_frequent,
        max_size=MAX_RULE_ITEMS,
        step=len(factors),
    )
    return itemsets_df.withColumnRenamed("itemset", "antecedents")


def mine_severity_rules(
    star: Star,
    factors: Sequence[str] = RISK_FACTORS,
    min_support: float = 0.001,
    min_lift: float = 1.0,
) -> DataFrame:
    """Mine rules of up to three factors that predict a severe crash with a lift of at least ``min_lift``."""
    counts_df, total_crashes, total_severe = _count_severity_by_factors(star, factors)
    observed = to_wide_integer(F.col("severe_count")) * total_crashes
    expected = to_wide_integer(F.col("crash_count")) * total_severe
    return (
        _count_candidate_itemsets(
            counts_df,
            factors,
            F.col("severe_count") >= min_support_count(total_crashes, min_support),
        )
        .filter(ratio_at_least(observed, expected, min_lift))
        .withColumns(
            {
                "support": F.try_divide("severe_count", F.lit(total_crashes)),
                "confidence": F.try_divide("severe_count", "crash_count"),
                "lift": F.try_divide(observed.cast("double"), expected.cast("double")),
            }
        )
    )


def mine_covering_rules(
    star: Star,
    factors: Sequence[str] = RISK_FACTORS,
    min_support: float = 0.01,
    max_rules: int = 10,
) -> DataFrame:
    """Build an ordered list of risk rules by sequential covering.

    Each round considers only the crashes not yet covered, and selects the highest-confidence rule
    that covers at least ``min_support`` of all crashes. Ties are broken by more crashes, then fewer
    items. The crashes are scanned once; each round uses the counts per factor combination and
    collects a single row.
    """
    uncovered_df, total_crashes, _ = _count_severity_by_factors(star, factors)
    min_count = min_support_count(total_crashes, min_support)
    uncovered_df = measure(
        drop_rare_items(
            uncovered_df, factors, ["crash_count", "severe_count"], min_count
        )
    ).frame
    is_candidate = F.expr(f"crash_count >= {min_count} AND severe_count > 0")
    sort_order = [
        fraction_sort_key(F.col("severe_count"), F.col("crash_count")).desc(),
        F.desc("crash_count"),
        F.size("antecedents"),
        F.col("antecedents"),
    ]
    rules = []
    while len(rules) < max_rules:
        best_rule = (
            _count_candidate_itemsets(uncovered_df, factors, is_candidate)
            .orderBy(sort_order)
            .first()
        )
        if best_rule is None:
            break
        rules.append(
            (len(rules) + 1, *best_rule, best_rule.severe_count / best_rule.crash_count)
        )
        unmatched_items = F.array_except(
            F.lit(best_rule.antecedents), build_basket_items(factors)
        )
        uncovered_df = uncovered_df.filter(F.size(unmatched_items) > 0)
    schema = {
        "round_no": "int",
        "antecedents": "array<string>",
        "crash_count": "bigint",
        "severe_count": "bigint",
        "confidence": "double",
    }
    return create_small_df(star.spark, rules, schema)
