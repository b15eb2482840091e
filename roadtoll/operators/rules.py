"""Association rule generation from frequent itemsets.

Spark's built-in rule generator only produces single-item consequents, whereas these functions produce
every antecedent/consequent split. Input itemsets have ``baskets`` (the number of baskets containing
the itemset) and ``all_baskets`` (the total number of baskets).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.ratios import ratio_at_least, fraction_sort_key, to_wide_integer
from roadtoll.operators.joins import shuffle_join
from roadtoll.operators.lineage import measure

RULE_SIDES = ("antecedents", "consequents")
RULE_COLUMNS = (*RULE_SIDES, "support", "confidence", "lift")


def split_itemsets(
    itemsets_df: DataFrame, count_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Generate every split of each itemset into non-empty ``antecedents`` and ``consequents``.

    For each of ``count_cols``, the counts of both sides are joined in as ``antecedents_<count>`` and
    ``consequents_<count>``. The input must contain every subset of each itemset.
    """
    itemsets_df = measure(itemsets_df).frame
    rules_df = (
        itemsets_df.filter("size(itemset) > 1")
        .withColumn(
            "mask", F.expr("explode(sequence(1L, shiftleft(1L, size(itemset)) - 2))")
        )
        .withColumn(
            "antecedents",
            F.expr("filter(itemset, (_, place) -> getbit(mask, place) = 1)"),
        )
        .withColumn("consequents", F.array_except("itemset", "antecedents"))
        .drop("itemset", "mask")
    )
    for side in RULE_SIDES:
        count_exprs = [f"{count_col} AS {side}_{count_col}" for count_col in count_cols]
        rules_df = shuffle_join(
            rules_df,
            itemsets_df.selectExpr(*group_cols, f"itemset AS {side}", *count_exprs),
            [*group_cols, side],
        )
    return rules_df


def _lift_fraction(count_col: str) -> tuple[Column, Column]:
    return (
        to_wide_integer(F.col(count_col)) * F.col(f"all_{count_col}"),
        to_wide_integer(F.col(f"antecedents_{count_col}"))
        * F.col(f"consequents_{count_col}"),
    )


def meets_min_lift(min_lift: float, count_col: str = "baskets") -> Column:
    """Return a predicate for rules whose lift is at least ``min_lift``, compared as an exact fraction."""
    return ratio_at_least(*_lift_fraction(count_col), min_lift)


def rule_measures(count_col: str = "baskets", prefix: str = "") -> dict[str, Column]:
    """Return support, confidence and lift expressions. Each is null when its denominator is 0."""
    numerator, denominator = _lift_fraction(count_col)
    return {
        f"{prefix}support": F.try_divide(count_col, f"all_{count_col}"),
        f"{prefix}confidence": F.try_divide(count_col, f"antecedents_{count_col}"),
        f"{prefix}lift": F.try_divide(
            numerator.cast("double"), denominator.cast("double")
        ),
    }


def derive_rules(
    itemsets_df: DataFrame, min_lift: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rules that meet ``min_lift``, with their metrics. No minimum confidence is applied."""
    candidates_df = split_itemsets(itemsets_df, ["baskets"], group_cols)
    return candidates_df.filter(meets_min_lift(min_lift)).withColumns(rule_measures())


def top_rules(rules_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rules from ``derive_rules``, ranked by lift. Ties are broken by their items."""
    lift_desc_key = F.transform(
        fraction_sort_key(*_lift_fraction("baskets")), lambda digits: -digits
    )
    sort_cols = ["falling_lift", *RULE_COLUMNS]
    top_df = (
        rules_df.withColumn("falling_lift", lift_desc_key).orderBy(sort_cols).limit(k)
    )
    return (
        top_df.agg(F.sort_array(F.collect_list(F.struct(sort_cols))).alias("best"))
        .selectExpr("posexplode(best) AS (place, rule)")
        .selectExpr(
            "place + 1 AS rule_rank", *[f"rule.{name}" for name in RULE_COLUMNS]
        )
    )
