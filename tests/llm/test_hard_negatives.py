"""Test cover tree search and hard negative mining against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtoll.errors import UnreadableValueError
from roadtoll.llm.cover_tree import LEVEL_RATIO, SCORE_LIMIT, CoverTree
from roadtoll.llm.hard_negatives import mine_hard_negatives
from roadtoll.llm.storage import store
from roadtoll.llm.vector_index import VectorIndex
from tests.helpers import assert_same_rows, get_physical_plan, rows

EMBEDDINGS_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("label", pa.int32()),
    ]
)


def create_embeddings_df(spark, records):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, record)) for record in records],
        EMBEDDINGS_SCHEMA,
    )
    conflicting_columns = [
        f"'extra' AS {name}"
        for name in ("id", "number", "vector", "rank", "score", "is_anchor")
    ]
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr("*", *conflicting_columns)
    )


def admit_all(queries, found):
    return np.ones((len(queries), len(found)), bool)


def scan_nearest_neighbors(
    vectors, queries, windows, k, predicate=lambda query, row: True
):
    neighbors = []
    for query, (scores, (min_score, max_score)) in enumerate(
        zip((queries @ vectors.T).tolist(), windows.tolist())
    ):
        candidates = [
            row
            for row, score in enumerate(scores)
            if min_score <= score <= max_score and predicate(query, row)
        ]
        neighbors += [
            (query, row, scores[row])
            for row in sorted(candidates, key=lambda row: -scores[row])[:k]
        ]
    return neighbors


def generate_clustered_vectors(count, width=16):
    rng = np.random.default_rng(1)
    centers = rng.normal(0, 1000, (40, width))
    return (
        centers[rng.integers(40, size=count)] + rng.normal(0, 30, (count, width))
    ).astype(np.int64)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.integers(0, 2**32),
    st.integers(1, 5),
    st.sampled_from([1, 3, 1000, 2**29]),
    st.integers(1, 6),
)
def test_search_matches_linear_scan_with_ties_zeros_and_large_scores(
    seed, width, max_value, leaf_rows
):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_value, max_value + 1, (count, width)) for count in (120, 12)
    )
    vectors //= rng.choice([1, 1, 7], (len(vectors), 1))
    scores = queries @ vectors.T
    windows = np.sort(scores[:, rng.integers(len(vectors), size=2)], axis=1)
    windows[:3] = -SCORE_LIMIT, SCORE_LIMIT
    tree = CoverTree.build(vectors, leaf_rows)
    actual = tree.search(
        vectors,
        queries,
        windows,
        4,
        lambda query_indices, row_indices: (query_indices[:, None] + row_indices) % 3
        > 0,
    )
    assert list(zip(*actual)) == scan_nearest_neighbors(
        vectors, queries, windows, 4, lambda query, row: (query + row) % 3
    )


@pytest.mark.parametrize("norm", [2**11, 2890, 2**12, 2**13, 2**26 - 9, 2**27])
def test_search_distinguishes_adjacent_scores_near_dtype_precision_limits(norm):
    vectors = np.array([[norm, n] for n in range(-9, 10)])
    queries = np.array([[norm + 1, 1], [-norm, 1]] * 2)
    windows = (queries @ vectors.T)[:, [4, 11]] + [[0], [0], [1], [1]]
    actual = CoverTree.build(vectors, leaf_rows=4).search(
        vectors, queries, windows, 10, admit_all
    )
    assert list(zip(*actual)) == scan_nearest_neighbors(vectors, queries, windows, 10)


def test_tree_satisfies_partition_covering_and_separation_invariants():
    vectors = generate_clustered_vectors(1500, width=3)
    tree = CoverTree.build(vectors, leaf_rows=8)
    norms = np.linalg.norm(vectors, axis=1)
    points = (
        np.column_stack([vectors, np.sqrt(norms.max() ** 2 - norms**2)]) / norms.max()
    )
    assert sorted(tree.order) == list(range(len(vectors)))
    for node, (start, stop, radius) in enumerate(
        zip(tree.first_row, tree.stop_row, tree.radius)
    ):
        assert (
            points[tree.order[start:stop]] @ points[tree.order[start]]
            >= math.cos(radius) - 1e-7
        ).all()
        children = slice(*tree.first_child[node : node + 2])
        if children.start < children.stop:
            max_child_radius = LEVEL_RATIO ** (
                math.ceil(math.log(radius, LEVEL_RATIO)) - 1
            )
            centers = points[tree.order[tree.first_row[children]]]
            assert [*tree.first_row[children], stop] == [
                start,
                *tree.stop_row[children],
            ]
            assert (tree.radius[children] <= max_child_radius).all()
            assert (
                (centers @ centers.T)[np.triu_indices(len(centers), 1)]
                < math.cos(max_child_radius)
            ).all()


def test_search_prunes_nodes_outside_score_window(monkeypatch):
    vectors = generate_clustered_vectors(8000)
    scored_pair_counts = []
    queries = vectors[:50]
    windows = np.sort(queries @ vectors.T, axis=1)[:, [3900, 4000]]
    monkeypatch.setattr(
        "roadtoll.llm.cover_tree._Search._verify",
        lambda _, query_indices, leaf: scored_pair_counts.append(
            len(query_indices) * len(leaf)
        ),
    )
    CoverTree.build(vectors, leaf_rows=32).search(
        vectors, queries, windows, 3, admit_all
    )
    assert 0 < sum(scored_pair_counts) < 0.25 * len(queries) * len(vectors)


def brute_force_hard_negatives(records, stride):
    valid_records = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in records
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    expected = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_records if row[0] % stride == 0
    ):
        candidates = [row for row in valid_records if row[0] != anchor_id]
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), n, label)
            for n, vector, label in candidates
        )
        negatives = [(-score, n) for score, n, label in ranked if label != anchor_label]
        for positive_score, positive_id in [
            (-score, n) for score, n, label in ranked if label == anchor_label
        ][:5]:
            hard_negatives = [
                (score, n)
                for score, n in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            expected += [
                (anchor_id, positive_id, rank, n, positive_score, score)
                for rank, (score, n) in enumerate(hard_negatives[:3], 1)
            ]
    return expected


@pytest.mark.parametrize(
    "sizes", [{}, {"block_components": 1600, "leaf_rows": 4, "wave_growth": 2}]
)
def test_mining_matches_brute_force(spark, sizes):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(0, 0.3, (450, 4)) * rng.choice([0.02, 1, 3], (450, 1))
    ).tolist()
    records = [
        (n, vectors[n if n % 3 else 0], int(rng.integers(4))) for n in range(-50, 400)
    ]
    records += [
        (1000, None, 1),
        (1010, [0.5] * 4, None),
        (None, [9.0] * 4, 1),
        (1020, [], 1),
        (1030, [0.0] * 4, 2),
    ]
    records += [
        (1040 + n, [9.0, invalid_value, 9.0, 9.0], 1)
        for n, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    records += [
        (1050, [0.7], 3),
        (1060, [0.4] * 9, 0),
        (1070, [0.3] * 4, 99),
        records[60],
        (20, [0.2] * 4, 3),
    ]
    triples_df = mine_hard_negatives(
        create_embeddings_df(spark, records), F.col("vec_id") % 10 == 0, **sizes
    )
    assert_same_rows(rows(triples_df), brute_force_hard_negatives(records, 10))
    assert "Cartesian" not in get_physical_plan(triples_df)


def test_later_search_waves_emit_fewer_candidates_without_losing_results(
    spark, monkeypatch
):
    vectors = np.random.default_rng(5).normal(0, 1, (3200, 4)).tolist()
    records = [(n, vector, n % 3) for n, vector in enumerate(vectors)]
    original_search_wave = VectorIndex._search_wave
    rows_per_tree = []

    def spy_search_wave(index, queries, block_numbers, wave, *args):
        candidates_df = store(
            original_search_wave(index, queries, block_numbers, wave, *args)
        )
        rows_per_tree.append(candidates_df.count() / len(wave))
        return candidates_df

    monkeypatch.setattr(VectorIndex, "_search_wave", spy_search_wave)
    triples_df = mine_hard_negatives(
        create_embeddings_df(spark, records),
        F.col("vec_id") % 50 == 0,
        block_components=800,
    )
    assert_same_rows(rows(triples_df), brute_force_hard_negatives(records, 50))
    first_positives, later_positives, first_negatives, later_negatives = rows_per_tree
    assert (
        later_positives < first_positives / 5 and later_negatives < first_negatives / 5
    )


def test_score_window_is_inclusive_and_positive_scoring_below_zero_has_no_negatives(
    spark,
):
    scores = {
        1: (101, 0),
        2: (96, 1),
        3: (95, 1),
        4: (51, 1),
        5: (50, 1),
        6: (-100, 0),
        7: (-70, 1),
    }
    records = [
        (0, [1 / 256], 0),
        *[(n, [score / 256], label) for n, (score, label) in scores.items()],
    ]
    triples_df = mine_hard_negatives(
        create_embeddings_df(spark, records), F.col("vec_id") == 0
    )
    assert_same_rows(rows(triples_df), [(0, 1, 1, 3, 101, 95), (0, 1, 2, 4, 101, 51)])


def test_empty_input_returns_no_rows(spark):
    assert rows(mine_hard_negatives(create_embeddings_df(spark, []), F.lit(True))) == []


@pytest.mark.parametrize("vector", [[1e300], [8e6] * 3])
def test_rejects_vectors_that_would_overflow_scores(spark, vector):
    with pytest.raises(UnreadableValueError):
        mine_hard_negatives(create_embeddings_df(spark, [(0, vector, 0)]), F.lit(True))
