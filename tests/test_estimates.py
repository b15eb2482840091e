"""Tests that approximate results are within their documented error bounds."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadtoll.mining import victim_rules
from roadtoll.mining.baskets import build_weighted_baskets
from roadtoll.mining.queries import frequent_itemsets, sampled_frequent_itemsets
from roadtoll.quality import queries
from roadtoll.schemas import RAW_TABLES
from roadtoll.sources.raw import raw_tables_from_frames
from roadtoll.warehouse.queries import staged_fatalities
from roadtoll.warehouse.star import DerivedStar
from tests.helpers import rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_non_null_values(data_dir, table, column):
    values = pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[column]
    return values.drop_null().to_pandas()


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_distinct_counts_per_column_are_within_tolerance(spark, data_dir):
    profile = rows(queries.approx_distinct_profile(spark, data_dir))
    assert len(profile) == 28
    for table, column, count, estimate in profile:
        values = read_non_null_values(data_dir, table, column)
        assert count == len(values)
        assert estimate == approx_estimate(values.nunique(dropna=False))


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    profile = rows(queries.approx_numeric_quantiles(spark, data_dir))
    assert len(profile) == 30
    for table, column, percentile, count, estimate in profile:
        values = read_non_null_values(data_dir, table, column).dropna().astype(float)
        values = values[values != -9]
        assert count == len(values)
        if not count:
            assert estimate is None
            continue
        assert (values == estimate).any()
        assert (values < estimate).mean() <= percentile / 100 + 0.001
        assert (values <= estimate).mean() >= percentile / 100 - 0.001


def test_approx_distinct_crashes_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    rollup = staged_fatalities(spark, data_dir).rollup("year", "age_group", "gender")
    counts_df = rollup.agg(
        3 - F.bit_count(F.grouping_id()), F.count("*"), F.count_distinct("crash_id")
    )
    expected = {
        (depth, *group): (victims, approx_estimate(crashes))
        for *group, depth, victims, crashes in rows(counts_df)
    }
    estimated = rows(queries.approx_distinct_crash_rollup(spark, data_dir))
    assert {row[:4]: row[4:] for row in estimated} == expected


def test_sampled_supports_are_within_tolerance_despite_hot_key(spark):
    # Synthetic data, far larger than the sample. Crash 0 has only 550 rows but accounts for a third of the baskets.
    def create_skewed_df(table_name, num_hot_rows, **overrides):
        ids_df = spark.range(1 - num_hot_rows, 150_000).selectExpr(
            "id", "greatest(id, 0) AS crash_id"
        )
        exprs = {"crash_id": "crash_id", "year": "2015", **overrides}
        return ids_df.selectExpr(
            *[
                f"{exprs.get(column, 'NULL')} AS {column}"
                for column in RAW_TABLES[table_name]
            ]
        )

    crashes_df = create_skewed_df(
        "crashes", 250, state="if(id % 13 < 5, 'NSW', 'WA')", sa4_name_2021="id"
    )
    victims_df = create_skewed_df(
        "fatalities", 300, gender="if(id % 11 < 3, 'Female', 'Male')", road_user="id"
    )
    star = DerivedStar(
        spark, raw_tables_from_frames(crashes=crashes_df, fatalities=victims_df)
    )

    exact = victim_rules.mine_itemsets(
        build_weighted_baskets(star), min_support=0.18
    ).select("itemset", "support")
    exact, sampled = dict(rows(exact)), dict(
        rows(victim_rules.mine_sampled_itemsets(star))
    )
    high_support_itemsets = {
        itemset for itemset, support in exact.items() if support >= 0.22
    }
    assert high_support_itemsets <= sampled.keys() <= exact.keys()
    assert (
        0
        < max(abs(estimate - exact[itemset]) for itemset, estimate in sampled.items())
        <= 0.02
    )


def test_sampled_itemsets_are_exact_for_small_inputs(spark, data_dir):
    exact_df = frequent_itemsets(spark, data_dir).select("itemset", "support")
    assert sorted(rows(sampled_frequent_itemsets(spark, data_dir))) == sorted(
        rows(exact_df)
    )
