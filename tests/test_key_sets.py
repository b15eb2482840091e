"""Tests for bitmap-encoded key sets, using Python sets as the reference."""

import random

import pytest

from roadtoll.operators.integrity import check_references
from roadtoll.operators.key_sets import KeyComparison, except_keys, is_bitmap_suitable
from tests.helpers import assert_same_rows, collect_column, frame, rows, shuffled_rows

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Positive and negative keys at bitmap bucket boundaries and at byte boundaries within a bucket.
BOUNDARY_KEYS = [
    LOWEST,
    LOWEST + 1,
    HIGHEST,
    *[n * 32768 + offset for n in range(-2, 3) for offset in (-1, 0, 1, 7, 8, 255)],
]


def create_key_tables(spark):
    rng = random.Random(4)
    keys = {
        "all": [*BOUNDARY_KEYS, *range(20_150_000, 20_153_000), None],
        "some": [
            *rng.sample(BOUNDARY_KEYS, 15),
            *rng.choices(range(20_149_000, 20_153_000), k=3000),
            None,
            None,
        ],
        "hot": [7] * 2000,
        "none": [],
    }
    tables = {
        name: frame(spark, "id bigint", values).repartition(3)
        for name, values in keys.items()
    }
    return tables, {name: set(values) - {None} for name, values in keys.items()}


def expected_report(key_sets, pairs):
    orphans = {
        (parent, child): sorted(key_sets[child] - key_sets[parent])
        for parent, child in pairs
    }
    return [
        (*pair, *[len(key_sets[name]) for name in pair], len(keys), tuple(keys[:5]))
        for pair, keys in orphans.items()
    ]


def test_counts_samples_and_orphans_match_python_sets(spark):
    tables, key_sets = create_key_tables(spark)
    pairs = [(parent, child) for parent in tables for child in tables]
    assert_same_rows(
        rows(check_references(tables, "id", pairs)), expected_report(key_sets, pairs)
    )
    orphans = [
        (pair_index, key)
        for pair_index, (parent, child) in enumerate(pairs)
        for key in key_sets[child] - key_sets[parent]
    ]
    assert_same_rows(rows(KeyComparison(tables, "id", pairs).orphans()), orphans)


def test_sparse_keys_fall_back_to_row_comparison_with_same_results(spark):
    tables = {
        "serial": spark.range(6000),
        "few": spark.range(10),
        "scattered": spark.range(6000).selectExpr("id * id * 1000 AS id"),
    }
    assert [is_bitmap_suitable(df, "id") for df in tables.values()] == [
        True,
        True,
        False,
    ]
    key_sets = {name: set(collect_column(df, "id")) for name, df in tables.items()}
    pairs = [("few", "serial"), ("serial", "scattered"), ("scattered", "few")]
    assert_same_rows(
        rows(check_references(tables, "id", pairs)), expected_report(key_sets, pairs)
    )


@pytest.mark.parametrize(("data_type", "spelled"), [("int", int), ("string", str)])
def test_except_keys_preserves_type_and_excludes_nulls(spark, data_type, spelled):
    child_df, parent_df = (
        frame(spark, f"id {data_type}", [*map(spelled, keys), None])
        for keys in ([-1, 2, 2, 3], [3, 4])
    )
    missing_df = except_keys(child_df, parent_df, "id")
    assert missing_df.dtypes == child_df.dtypes
    assert sorted(collect_column(missing_df, "id")) == [spelled(-1), spelled(2)]


def test_sequential_ids_are_shuffled_as_compact_bitmaps(spark, monkeypatch):
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    ids_df = spark.range(1_000_000, numPartitions=4)
    comparison = KeyComparison(
        {"parent": ids_df.filter("id != 654321"), "child": ids_df},
        "id",
        [("parent", "child")],
    )
    assert rows(comparison.orphans()) == [(0, 654_321)]
    assert 0 < sum(map(shuffled_rows, checkpointed_dfs)) < 200
