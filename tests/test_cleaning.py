"""Tests for column name normalization, schema conformance, sentinel values and duplicate detection."""

import itertools

import pytest

from roadtoll.errors import MissingColumnError
from roadtoll.operators.cleaning import (
    normalize_column_names,
    conform_to_schema,
    sentinel_to_null,
)
from roadtoll.operators.profiling import profile_table
from roadtoll.quality.queries import conflicting_crash_ids, duplicate_profile
from roadtoll.reports.queries import rate_by_state
from tests.helpers import frame, rows, write_data_dir


def test_normalizes_column_names_to_snake_case(spark):
    df = frame(spark, "a int, b int", []).toDF(" Crash ID", "Bus \nInvolvement")
    assert normalize_column_names(df).columns == ["crash_id", "bus_involvement"]


def test_conform_matches_columns_by_normalized_name(spark):
    df = frame(spark, "a string, b string, c string, d int", [("x", "7", "8", 1)])
    raw_df = df.toDF("Speed  Limit", "CRASH ID", "Crash ID ", "extra.1")
    schema = {"crash_id": "bigint", "speed_limit": "int", "bus": "string"}
    conformed_df = conform_to_schema(raw_df, schema, "crashes", optional=["bus"])
    assert conformed_df.dtypes == list(schema.items())
    assert rows(conformed_df) == [(7, None, None)]


def test_conform_raises_on_missing_column(spark):
    with pytest.raises(MissingColumnError, match="seasons has no column month"):
        conform_to_schema(
            frame(spark, "year int", []), {"year": "int", "month": "int"}, "seasons"
        )


def test_sentinel_to_null_is_opt_in_for_string_columns(spark):
    df = frame(
        spark, "n int, x double, s string", [(-9, -9.0, "-9"), (9, float("nan"), "-9 ")]
    )
    assert rows(sentinel_to_null(df, -9)) == [(None, None, "-9"), (9, None, "-9 ")]
    assert rows(sentinel_to_null(df, -9, strings=True, skip=["n"])) == [
        (-9, None, None),
        (9, None, "-9 "),
    ]


def test_distinct_rows_with_colliding_hashes_are_not_duplicates(spark, tmp_path):
    # Two strings crafted to collide under xxhash64 for more than one seed.
    padding = "x" * 24
    texts = [
        f"!!!A}}LT!{padding}!!!!g!a8{padding}",
        f'5#j!!!!"{padding}!!!!!1!!{padding}',
    ]
    crash = {
        "crash_id": 20151001,
        "year": "2015",
        "state": "NSW",
        "number_fatalities": 1,
    }
    data_dir = write_data_dir(
        tmp_path, crashes=[crash | {"national_road_type": text} for text in texts]
    )
    assert rows(rate_by_state(spark, data_dir)) == [("NSW", 2, 2, 100.0)]
    assert rows(conflicting_crash_ids(spark, data_dir)) == [
        (20151001, 2, 2, ("national_road_type",))
    ]
    assert ("crashes", "all columns", 2, 0, 0.0) in rows(
        duplicate_profile(spark, data_dir)
    )


def test_rows_with_same_values_in_different_columns_are_not_duplicates(spark):
    texts = [None, "", "a", "aa"]
    numbers = [None, 0, 1]
    distinct_rows = list(itertools.product([None, 1], texts, texts, numbers, numbers))
    df = frame(spark, "id bigint, s string, t string, m int, n int", distinct_rows * 2)
    assert profile_table(df, "id").first().duplicate_rows == len(distinct_rows)
