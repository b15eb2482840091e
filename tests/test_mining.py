"""Tests for frequent itemsets (checked against brute force), association rules and weighted rows."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roadtoll.operators.itemsets import (
    count_itemsets,
    build_basket_items,
    mine_item_lists,
    one_hot_encode,
    build_vocabulary,
)
from roadtoll.operators.rules import RULE_COLUMNS, derive_rules, top_rules
from roadtoll.operators.weights import expand_weights
from tests.helpers import assert_same_rows, frame, rows

ATTRIBUTES = list("abcde")
TRANSACTIONS = [["a", "b", "c"], ["a", "b", "c"], ["a", "d"], ["b", "e"], ["f"]]


def generate_random_rows():
    rng = random.Random(8)
    return [
        tuple(rng.choices(["x", "x", "x", "y", "", None], k=len(ATTRIBUTES)))
        for _ in range(100)
    ]


def brute_force_frequent_itemsets(min_count, max_size):
    counts = Counter()
    for row in generate_random_rows():
        items = [
            f"{name}={value}"
            for name, value in zip(ATTRIBUTES, row)
            if value is not None
        ]
        counts.update(
            subset
            for size in range(1, max_size + 1)
            for subset in combinations(items, size)
        )
    return [(itemset, count) for itemset, count in counts.items() if count >= min_count]


@pytest.fixture(scope="module")
def baskets(spark):
    return frame(
        spark,
        ", ".join(f"{name} string" for name in ATTRIBUTES),
        generate_random_rows(),
    )


@pytest.mark.parametrize(("step", "max_size"), [(2, 5), (5, 2)])
def test_pruning_preserves_all_frequent_itemsets(baskets, step, max_size):
    weighted_df = baskets.groupBy(ATTRIBUTES).count()
    itemsets_df = count_itemsets(
        weighted_df,
        ATTRIBUTES,
        ["count"],
        F.col("count") >= 3,
        max_size=max_size,
        step=step,
    )
    assert_same_rows(rows(itemsets_df), brute_force_frequent_itemsets(3, max_size))


def test_mine_item_lists_min_support_is_inclusive(baskets):
    itemsets_df = mine_item_lists(
        baskets.select(build_basket_items(ATTRIBUTES).alias("items")), "items", 0.07
    )
    expected = brute_force_frequent_itemsets(7, len(ATTRIBUTES))
    assert min(count for _, count in expected) == 7
    assert_same_rows(rows(itemsets_df.select("itemset", "baskets")), expected)


def test_rules_include_multi_item_consequents(spark):
    itemsets_df = mine_item_lists(
        frame(spark, "items array<string>", TRANSACTIONS), "items", 0.2
    )
    rules_df = derive_rules(itemsets_df, min_lift=1.0)
    rule_rows = rows(rules_df.select(*RULE_COLUMNS))
    assert (itemsets_df.count(), len(rule_rows)) == (12, 16)
    assert (("c",), ("a", "b"), 0.4, 1.0, 2.5) in rule_rows

    top_by_lift = sorted(rule_rows, key=lambda rule: (-rule[4], rule))[:5]
    assert rows(top_rules(rules_df, 5)) == [
        (rank, *rule) for rank, rule in enumerate(top_by_lift, start=1)
    ]


def test_one_hot_encoding_follows_vocabulary_order(spark):
    transactions_df = frame(spark, "items array<string>", [*TRANSACTIONS, []])
    vocabulary_df = build_vocabulary(transactions_df, "items")
    assert sorted(rows(vocabulary_df)) == list(enumerate("abcdef"))
    expected = [
        (tuple(items), tuple(item in items for item in "abcdef"))
        for items in [*TRANSACTIONS, []]
    ]
    assert_same_rows(
        rows(one_hot_encode(transactions_df, "items", vocabulary_df)), expected
    )


def test_expand_weights_replicates_each_row_by_its_weight(spark):
    weights = {"none": 0, "one": 1, "a chunk": 4, "several chunks": 11}
    expanded_df = expand_weights(
        frame(spark, "name string, n bigint", weights.items()), "n", copies_per_chunk=4
    )
    assert Counter(name for (name,) in rows(expanded_df)) == Counter(weights)
