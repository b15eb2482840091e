"""Mine frequent itemsets and association rules over victim attributes.

Throughout this module, ``weighted_df`` is the output of ``baskets.build_weighted_baskets``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import LAST_TRAINING_YEAR
from roadtoll.functions.ratios import ratio_at_least
from roadtoll.mining.baskets import ATTRIBUTES, MISSING_VALUE, build_weighted_baskets
from roadtoll.operators.itemsets import (
    count_itemsets,
    build_basket_items,
    mine_item_lists,
)
from roadtoll.operators.joins import broadcast_if_small, shuffle_join, skew_safe_join
from roadtoll.operators.lineage import materialize, measure
from roadtoll.operators.rules import (
    RULE_COLUMNS,
    derive_rules,
    meets_min_lift,
    rule_measures,
    split_itemsets,
    top_rules,
)
from roadtoll.operators.unions import union_labelled
from roadtoll.session import map_concurrently
from roadtoll.sources.raw import raw_tables_from_frames
from roadtoll.warehouse.star import DerivedStar

# Default mining thresholds and number of top rules to return.
MIN_SUPPORT = 0.2
MIN_LIFT = 1.0
TOP_RULES = 10


def _aggregate_baskets(weighted_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Sum the count columns across crashes, returning one row per distinct basket."""
    return measure(
        weighted_df.groupBy(*ATTRIBUTES).agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
    ).frame


def _count_frequent_itemsets(
    weighted_df: DataFrame, count_cols: Sequence[str], min_support: float
) -> DataFrame:
    aggregated_df = _aggregate_baskets(weighted_df, count_cols)
    totals = {
        f"all_{name}": aggregated_df.agg(F.sum(name)).scalar() for name in count_cols
    }
    is_frequent = ratio_at_least(
        F.col("baskets"), F.col("all_baskets"), min_support
    ) & (F.col("baskets") > 0)
    return count_itemsets(
        aggregated_df.withColumns(totals),
        ATTRIBUTES,
        count_cols,
        is_frequent,
        by=list(totals),
    )


def mine_itemsets(
    weighted_df: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return every itemset whose support is at least ``min_support``."""
    return _count_frequent_itemsets(weighted_df, ["baskets"], min_support).selectExpr(
        "itemset",
        "size(itemset) AS item_count",
        "baskets AS basket_count",
        "baskets / all_baskets AS support",
    )


def mine_rules(
    weighted_df: DataFrame, min_support: float = MIN_SUPPORT, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Return every rule that meets the support and lift thresholds, including multi-consequent rules."""
    return derive_rules(
        _count_frequent_itemsets(weighted_df, ["baskets"], min_support), min_lift
    ).select(*RULE_COLUMNS)


def mine_top_rules(
    weighted_df: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
    k: int = TOP_RULES,
) -> DataFrame:
    """Return the top ``k`` rules, ranked by lift."""
    return top_rules(
        derive_rules(
            _count_frequent_itemsets(weighted_df, ["baskets"], min_support), min_lift
        ),
        k,
    )


def mine_rules_by_attribute(
    weighted_df: DataFrame,
    attribute: str,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Group by ``attribute`` and mine rules over the other attributes, processing all groups at once."""
    aggregated_df = _aggregate_baskets(weighted_df, ["baskets"])
    group_totals_df = aggregated_df.groupBy(attribute).agg(
        F.sum("baskets").alias("all_baskets")
    )
    itemsets_df = count_itemsets(
        skew_safe_join(aggregated_df, group_totals_df, [attribute], "inner"),
        [name for name in ATTRIBUTES if name != attribute],
        ["baskets"],
        ratio_at_least(F.col("baskets"), F.col("all_baskets"), min_support),
        by=[attribute, "all_baskets"],
    )
    group_item = build_basket_items([attribute])[0].alias(f"{attribute}_item")
    return derive_rules(itemsets_df, min_lift, [attribute]).select(
        group_item, *RULE_COLUMNS
    )


def validate_rules_on_holdout(
    weighted_df: DataFrame,
    crash_years_df: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine rules on the training years, then report their holdout metrics and whether they still hold.

    Each basket is assigned to the earliest year for its crash ID in ``crash_years_df``. Training
    (early) and holdout (late) baskets are counted in a single pass.
    """
    periods_df = crash_years_df.groupBy("crash_id").agg(
        (F.min("year") <= last_training_year).alias("is_early")
    )
    split_df = shuffle_join(weighted_df, periods_df, ["crash_id"]).withColumns(
        {
            "baskets": F.expr("if(is_early, baskets, 0)"),
            "late": F.expr("if(is_early, 0, baskets)"),
        }
    )
    count_cols = ["baskets", "late"]
    holdout_metrics = rule_measures("late", prefix="late_")
    has_holdout_support = (F.col("late") > 0) & ratio_at_least(
        F.col("late"), F.col("all_late"), min_support
    )
    return (
        split_itemsets(
            _count_frequent_itemsets(split_df, count_cols, min_support), count_cols
        )
        .filter(meets_min_lift(min_lift))
        .withColumns(rule_measures() | holdout_metrics)
        .withColumn(
            "still_holds", has_holdout_support & meets_min_lift(min_lift, "late")
        )
        .select(*RULE_COLUMNS, *holdout_metrics, "still_holds")
    )


def _sample_crash_ids(star: DerivedStar, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` or more crash IDs that have baskets, with sampling weight ``stride``.

    An ID's row counts give an upper bound on its basket count, and its inclusion probability is
    proportional to that bound. Weighting therefore never scales an ID beyond ``1 / sample_size``
    of all baskets, and hot keys are always included.
    """
    dfs_by_side = {"crash": star.cleaned_crashes, "victim": star.cleaned_fatalities}
    ids_df = union_labelled(
        {side: df.select("crash_id") for side, df in dfs_by_side.items()}, "side"
    ).dropna()
    max_baskets = F.expr(
        "count_if(side = 'victim') * pow(count_if(side = 'crash'), 2) AS most_baskets"
    )
    matched_ids = measure(
        ids_df.groupBy("crash_id").agg(max_baskets).filter("most_baskets > 0")
    )
    stride = F.greatest(
        F.floor(matched_ids.rows / sample_size / F.col("most_baskets")), F.lit(1)
    )
    return matched_ids.frame.select("crash_id", stride.alias("stride")).filter(
        "pmod(xxhash64(crash_id), stride) = 0"
    )


def mine_sampled_itemsets(
    star: DerivedStar,
    min_support: float = MIN_SUPPORT,
    max_error: float = 0.02,
    failure_probability: float = 1e-9,
) -> DataFrame:
    """Mine frequent itemsets from a deterministic sample of crashes and estimate their support.

    Only crash IDs are shuffled for the full table; baskets are built for the sample alone.
    The sample size follows from Bernstein's inequality, so the probability that an estimate is off
    by more than ``max_error`` is at most about ``failure_probability``. It doesn't grow with the data.
    """
    sample_size = math.ceil(
        math.log(2 / failure_probability) * (0.5 + max_error) / max_error**2
    )
    sampled_ids_df = broadcast_if_small(_sample_crash_ids(star, sample_size))

    def sample_table(table_name: str) -> DataFrame:
        return materialize(
            skew_safe_join(
                star.raw(table_name), sampled_ids_df, ["crash_id"], "left_semi"
            )
        )

    crashes_df, fatalities_df = map_concurrently(
        star.spark, sample_table, ["crashes", "fatalities"]
    )
    weighted_df = build_weighted_baskets(
        DerivedStar(
            star.spark,
            raw_tables_from_frames(crashes=crashes_df, fatalities=fatalities_df),
        )
    )
    scaled_df = skew_safe_join(weighted_df, sampled_ids_df, ["crash_id"]).withColumn(
        "baskets", F.expr("baskets * stride")
    )
    return mine_itemsets(scaled_df, min_support).selectExpr(
        "itemset", "support AS support_estimate"
    )


def mine_co_fatality_rules(
    victims_df: DataFrame,
    min_support: float = 0.01,
    min_lift: float = MIN_LIFT,
    max_victims: int = 3,
) -> DataFrame:
    """Mine co-occurrence rules for up to ``max_victims`` victims of the same crash.

    Each crash with multiple victim records is a basket. Each item is one victim, encoded as road user
    and age group, such as ``Passenger/17_to_25``; the suffix ``#2`` marks the second victim of that type,
    and so on. Records are not deduplicated, because two victims with identical attributes are
    indistinguishable from a duplicate record.
    """
    victim_type = F.concat_ws(
        "/",
        *[
            F.coalesce(name, F.lit(MISSING_VALUE))
            for name in ("road_user", "age_group")
        ],
    )
    type_counts_df = (
        victims_df.filter("crash_id IS NOT NULL")
        .groupBy("crash_id", victim_type.alias("kind"))
        .count()
    )
    numbered_items_sql = f"transform(sequence(1, least(count, {max_victims:d})), n -> if(n = 1, kind, kind || '#' || n))"
    baskets_df = type_counts_df.groupBy("crash_id").agg(
        F.expr(f"flatten(collect_list({numbered_items_sql})) AS items"),
        F.expr("sum(count) AS victims"),
    )
    itemsets_df = mine_item_lists(
        baskets_df.filter("victims > 1"), "items", min_support, max_victims
    )

    # Item #n implies item #(n-1), so a rule is informative only if each item's predecessor is on the same
    # side or in the antecedents. An item numbered above ``max_victims`` would therefore exceed the size limit.
    def has_predecessors(items_col: str, search_array_sql: str) -> str:
        ordinal_sql = "try_cast(regexp_extract(item, '#([0-9]+)$') AS int)"
        predecessor_sql = f"regexp_replace(item, '#[0-9]+$', if({ordinal_sql} > 2, '#' || ({ordinal_sql} - 1), ''))"
        return f"forall({items_col}, item -> array_contains({search_array_sql}, {predecessor_sql}))"

    rules_df = derive_rules(itemsets_df, min_lift).filter(
        has_predecessors("antecedents", "antecedents")
    )
    return rules_df.filter(
        has_predecessors("consequents", "antecedents || consequents")
    ).select(*RULE_COLUMNS)
