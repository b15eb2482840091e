"""Tests for exact medians and median imputation."""

import math
import random
from statistics import median

import pytest

from roadtoll.operators.imputation import impute_group_median
from roadtoll.operators.lineage import BROADCAST_LIMIT_SETTING
from roadtoll.operators.medians import build_histogram, weighted_median
from tests.helpers import assert_same_rows, frame, rows, settings


def generate_grouped_values():
    rng = random.Random(5)
    return {
        "even": [rng.uniform(0, 100) for _ in range(3000)],
        "one hot value": [*[40.0] * 400, *[rng.uniform(0, 100) for _ in range(801)]],
        "two far halves": [*map(float, range(320)), *[1e12 + n for n in range(320)]],
        "extremes": [-math.inf, math.inf, *[10.0**power for power in range(-200, 201)]],
        "few": [1.0, 2.0],
        None: [rng.gauss(0, 1) for _ in range(200)],
    }


def compute_exact_medians():
    return [
        (group, median(values)) for group, values in generate_grouped_values().items()
    ]


@pytest.fixture(scope="module")
def values(spark):
    non_null_rows = [
        (group, value)
        for group, values in generate_grouped_values().items()
        for value in values
    ]
    return frame(
        spark, "kind string, x double", [*non_null_rows, ("few", None), ("none", None)]
    )


def test_group_medians(values):
    histogram_df = build_histogram(values, ["kind"], "x")
    assert_same_rows(
        rows(weighted_median(histogram_df, ["kind"], histogram_df.count())),
        compute_exact_medians(),
    )


def test_group_medians_are_exact_when_groups_exceed_task_limit(values):
    medians_df = weighted_median(
        build_histogram(values, ["kind"], "x"), ["kind"], 3000, values_per_task=64
    )
    assert_same_rows(rows(medians_df), compute_exact_medians())


def test_global_median_is_exact_when_table_exceeds_task_limit(values):
    median_df = weighted_median(
        build_histogram(values, [], "x"), [], 6000, values_per_task=1000
    )
    assert rows(median_df) == [(median(sum(generate_grouped_values().values(), [])),)]


KNOWN_AGES = [("A", 10.0), ("A", 20.0), ("B", 60.0)]
MISSING_AGE_GROUPS = ["A", "A", "A", "C", "Unknown", "-9"]


@pytest.mark.parametrize(
    ("unknown_groups", "fills", "broadcast_limit"),
    [
        (
            ["Unknown", "-9"],
            {"A": 15.0, "Unknown": 20.0, "-9": 20.0, "C": 17.5},
            "100000",
        ),
        (["Unknown"], {"A": 15.0, "Unknown": 20.0, "-9": 15.0, "C": 15.0}, "0"),
    ],
)
def test_fallback_median_includes_values_imputed_in_first_stage(
    spark, unknown_groups, fills, broadcast_limit
):
    people_df = frame(
        spark,
        "band string, age double",
        KNOWN_AGES + [(band, None) for band in MISSING_AGE_GROUPS],
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        imputed_df = impute_group_median(people_df, "age", "band", unknown_groups)
    assert_same_rows(
        rows(imputed_df),
        KNOWN_AGES + [(band, fills[band]) for band in MISSING_AGE_GROUPS],
    )


def test_imputation_keeps_nulls_when_all_values_are_null(spark):
    people_df = frame(spark, "band string, age double", [("A", None), (None, None)])
    assert_same_rows(
        rows(impute_group_median(people_df, "age", "band", ["Unknown"])),
        rows(people_df),
    )


def test_median_is_exact_with_sampled_bucket_boundaries(spark, monkeypatch):
    monkeypatch.setattr("roadtoll.operators.medians._SAMPLED_VALUES", 100)
    histogram_df = spark.range(20_000).selectExpr(
        "id % 2 AS half", "double(id * id) AS value", "1 + id % 3 AS weight"
    )
    expected = [
        (half, median(n * n for n in range(half, 20_000, 2) for _ in range(1 + n % 3)))
        for half in (0, 1)
    ]
    assert (
        sorted(
            rows(weighted_median(histogram_df, ["half"], 10_000, values_per_task=1000))
        )
        == expected
    )
