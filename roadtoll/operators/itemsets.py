"""Frequent itemset mining.

When a basket is a row of attributes, its itemsets are the cells of a cube, and the frequent ones
form an iceberg cube (Beyer and Ramakrishnan, SIGMOD 1999). Identical baskets are first aggregated
into one weighted row, so later steps scale with the number of distinct baskets rather than the
total. Baskets that are arrays of arbitrary items are mined by prefix growth.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.text import literal, quoted
from roadtoll.operators.joins import broadcast_if_bounded, lookup_join, skew_safe_join
from roadtoll.operators.lineage import checkpoint, materialize, measure
from roadtoll.operators.ordering import ascending, add_row_numbers
from roadtoll.operators.unions import union_all
from roadtoll.operators.weights import total_weight

# The row count grows by a factor of at most 2 ** ATTRIBUTES_PER_STEP before infrequent combinations are pruned.
ATTRIBUTES_PER_STEP = 4


def build_basket_items(attributes: Sequence[str]) -> Column:
    """Return an array with an ``attribute=value`` item for each non-null attribute."""
    items_sql = ", ".join(
        f"concat({literal(name + '=')}, {quoted(name)})" for name in attributes
    )
    return F.expr(f"array_compact(array({items_sql}))")


def _sum_weights(
    rows: DataFrame, keys: Sequence[str | Column], weight_cols: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[F.sum(weight_col).alias(weight_col) for weight_col in weight_cols]
    )


def _expand_by_attribute(
    rows: DataFrame, attribute: str, prior_attributes: Sequence[str], max_size: int
) -> DataFrame:
    """Emit each row with the attribute nulled, and also with its value if the itemset is still below ``max_size``."""
    value_sql = quoted(attribute)
    size_sql = " + ".join(
        ["0", *[f"int({quoted(name)} IS NOT NULL)" for name in prior_attributes]]
    )
    choices_sql = f"if({value_sql} IS NOT NULL AND {size_sql} < {max_size}, array({value_sql}, NULL), array(NULL))"
    return rows.withColumn(attribute, F.expr(f"explode({choices_sql})"))


def count_itemsets(
    baskets_df: DataFrame,
    attributes: Sequence[str],
    weight_cols: Sequence[str],
    is_frequent: Column,
    *,
    by: Sequence[str] = (),
    max_size: int | None = None,
    step: int = ATTRIBUTES_PER_STEP,
) -> DataFrame:
    """Return each frequent ``itemset`` per group as a sorted array, with the summed weights of its baskets.

    ``is_frequent`` is a predicate on the summed weights and the ``by`` columns. It must be
    anti-monotone: if it holds for an itemset, it holds for every subset. Attributes are expanded
    ``step`` at a time and infrequent combinations are pruned between steps, so list the
    highest-cardinality attributes first.
    """
    candidates_df = baskets_df
    for start in range(0, len(attributes), step):
        prefix = attributes[: start + step]
        for index, name in enumerate(prefix[start:], start):
            candidates_df = _expand_by_attribute(
                candidates_df, name, attributes[:index], max_size or len(attributes)
            )
        candidates_df = _sum_weights(candidates_df, [*by, *attributes], weight_cols)
        if len(prefix) < len(attributes):
            candidates_df = checkpoint(candidates_df).withColumn(
                "_decided", F.struct(*by, *prefix)
            )
            frequent_df = _sum_weights(
                candidates_df, ["_decided", *by], weight_cols
            ).filter(is_frequent)
            candidates_df = lookup_join(
                candidates_df, frequent_df.select("_decided"), ["_decided"], "left_semi"
            )
    itemset = F.sort_array(build_basket_items(attributes)).alias("itemset")
    return (
        candidates_df.filter(is_frequent)
        .select(*by, itemset, *weight_cols)
        .filter("size(itemset) > 0")
    )


def drop_rare_items(
    baskets_df: DataFrame,
    attributes: Sequence[str],
    weight_cols: Sequence[str],
    min_weight: int,
) -> DataFrame:
    """Null out values too rare to be in a frequent itemset, then aggregate baskets that become identical.

    Support is measured by the first weight column. An attribute has at most ``total weight / min_weight``
    frequent values (100 at 1% support), so they are safe to collect to the driver.
    """
    weight_col = weight_cols[0]
    values_sql = ", ".join(f"string({quoted(name)})" for name in attributes)
    items_df = baskets_df.selectExpr(
        f"posexplode(array({values_sql})) AS (place, value)", quoted(weight_col)
    )
    frequent_df = _sum_weights(
        items_df.dropna(), ["place", "value"], [weight_col]
    ).filter(F.col(weight_col) >= min_weight)
    frequent_values: dict[str, list[str]] = {name: [] for name in attributes}
    for row in frequent_df.collect():
        frequent_values[attributes[row.place]].append(row.value)
    pruned_cols = [
        F.when(
            F.col(name).cast("string").isin(sorted(frequent_values[name])), F.col(name)
        ).alias(name)
        for name in attributes
    ]
    return _sum_weights(baskets_df, pruned_cols, weight_cols)


def min_support_count(total_baskets: int, min_support: float) -> int:
    """Return the minimum basket count that meets ``min_support``, avoiding floating-point rounding error."""
    return max(1, math.ceil(Fraction(str(min_support)) * total_baskets))


def mark_closed_and_maximal(itemsets_df: DataFrame, weight_col: str) -> DataFrame:
    """Add ``is_closed`` (no superset has the same support) and ``is_maximal`` (no superset is in the input).

    Checking supersets with one extra item is sufficient, since larger supersets cannot have higher support.
    """
    subsets = F.explode(
        F.expr("transform(itemset, item -> array_remove(itemset, item))")
    )
    superset_support_df = (
        itemsets_df.select(subsets.alias("itemset"), weight_col)
        .groupBy("itemset")
        .agg(F.max(weight_col).alias("_superset"))
    )
    flag_cols = {
        "is_closed": ~F.col("_superset").eqNullSafe(F.col(weight_col)),
        "is_maximal": F.isnull("_superset"),
    }
    return (
        itemsets_df.join(superset_support_df, "itemset", "left")
        .withColumns(flag_cols)
        .drop("_superset")
    )


def mine_item_lists(
    baskets_df: DataFrame,
    items_col: str,
    min_support: float,
    max_size: int | None = None,
) -> DataFrame:
    """Mine frequent itemsets of up to ``max_size`` items from baskets stored as arrays.

    The result has ``all_baskets``, ``itemset`` and ``baskets``. Each iteration extends the frequent
    itemsets by one item, using only items that sort after them in their baskets.
    """
    sorted_items = F.sort_array(F.array_distinct(F.array_compact(items_col))).alias(
        "rest"
    )
    prefixes_df = checkpoint(
        baskets_df.groupBy(sorted_items).agg(F.count("*").alias("baskets")).dropna()
    )
    total_baskets = total_weight(prefixes_df, "baskets")
    levels = []
    prefixes_df = prefixes_df.withColumn("itemset", F.slice("rest", 1, 0))
    while len(levels) != max_size and (not levels or levels[-1].rows):
        candidates_df = prefixes_df.select("*", F.posexplode("rest")).selectExpr(
            "array_append(itemset, col) AS itemset",
            "slice(rest, pos + 2, size(rest)) AS rest",
            "baskets",
        )
        candidates_df = materialize(
            _sum_weights(candidates_df, ["itemset", "rest"], ["baskets"])
        )
        support_df = _sum_weights(candidates_df, ["itemset"], ["baskets"])
        levels.append(
            measure(
                support_df.filter(
                    F.col("baskets") >= min_support_count(total_baskets, min_support)
                )
            )
        )
        frequent_df = broadcast_if_bounded(levels[-1].frame, levels[-1])
        prefixes_df = skew_safe_join(
            candidates_df, frequent_df, ["itemset"], "left_semi"
        )
    itemsets_df = union_all(level.frame for level in levels)
    return itemsets_df.selectExpr(
        f"{total_baskets}L AS all_baskets", "itemset", "baskets"
    )


def build_vocabulary(baskets_df: DataFrame, items_col: str) -> DataFrame:
    """Return each distinct ``item`` with its zero-based ``position`` in sorted order."""
    items_df = baskets_df.select(F.explode(items_col).alias("item")).distinct()
    numbered_df = add_row_numbers(items_df, ascending("item"), "position")
    return numbered_df.selectExpr("int(position - 1) AS position", "item")


def one_hot_encode(
    baskets_df: DataFrame, items_col: str, vocabulary_df: DataFrame
) -> DataFrame:
    """Add ``flags``, a boolean array indicating which vocabulary items the basket contains.

    Flags are computed once per distinct basket and then joined back.
    """
    basket_items_df = (
        baskets_df.select(items_col)
        .distinct()
        .withColumn("item", F.explode_outer(items_col))
    )
    positions_df = (
        skew_safe_join(basket_items_df, vocabulary_df, ["item"])
        .groupBy(items_col)
        .agg(F.collect_list("position").alias("_held"))
    )
    flags_sql = f"transform(array_repeat(0, {vocabulary_df.count()}), (_, place) -> array_contains(_held, place))"
    return lookup_join(
        baskets_df,
        positions_df.select(items_col, F.expr(flags_sql).alias("flags")),
        [items_col],
    )
