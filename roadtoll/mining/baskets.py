"""Build a basket of vehicle type, age group, gender and state for each victim."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions.crash import vehicle_type
from roadtoll.operators.itemsets import build_basket_items
from roadtoll.operators.joins import shuffle_join
from roadtoll.operators.unions import union_all
from roadtoll.operators.weights import expand_weights
from roadtoll.sources.tables import read_csv, write_csv
from roadtoll.warehouse.star import Star

# The four basket attributes in item order, mapped to their source columns, and the placeholder for nulls.
FEATURE_BY_ATTRIBUTE = {
    "vehicle": "vehicle_type",
    "driver_age": "age_group",
    "gender": "gender",
    "state": "state",
}
MISSING_VALUE = "nan"

ATTRIBUTES = tuple(FEATURE_BY_ATTRIBUTE)


def build_weighted_features(star: Star) -> DataFrame:
    """Return each crash's distinct combinations of the four features, with their count in ``baskets``.

    There is one basket per combination of victim, vehicle and location rows sharing a crash ID.
    The three dimensions are pre-aggregated by ID and value, so a hot key contributes only one row
    per distinct value to the join. In a loaded warehouse nothing else is shuffled.
    """

    def count_by_crash(
        dim_df: DataFrame, count_col: str, *features: str | Column
    ) -> DataFrame:
        return dim_df.groupBy("crash_id", *features).agg(F.count("*").alias(count_col))

    def join_dimensions(
        victims_df: DataFrame, vehicles_df: DataFrame, locations_df: DataFrame
    ) -> DataFrame:
        victim_counts = count_by_crash(victims_df, "people", "age_group", "gender")
        vehicle_counts = count_by_crash(
            vehicles_df, "vehicles", vehicle_type().alias("vehicle_type")
        )
        location_counts = count_by_crash(locations_df, "places", "state")
        joined_df = shuffle_join(
            shuffle_join(victim_counts, vehicle_counts, ["crash_id"]),
            location_counts,
            ["crash_id"],
        )
        return joined_df.selectExpr(
            "crash_id",
            *FEATURE_BY_ATTRIBUTE.values(),
            "people * vehicles * places AS baskets"
        )

    return union_all(
        join_dimensions(*dims)
        for dims in star.aligned("dim_driver", "dim_vehicle", "dim_location")
    )


def build_weighted_baskets(star: Star) -> DataFrame:
    """Return ``build_weighted_features`` with the features renamed to ``ATTRIBUTES`` and their nulls filled."""
    attribute_cols = [
        F.coalesce(feature, F.lit(MISSING_VALUE)).alias(name)
        for name, feature in FEATURE_BY_ATTRIBUTE.items()
    ]
    return build_weighted_features(star).select("crash_id", *attribute_cols, "baskets")


def as_item_lists(weighted_df: DataFrame) -> DataFrame:
    """Return weighted baskets with their items, such as ``state=NSW``, in the ``transaction`` array."""
    return weighted_df.select(
        "crash_id", build_basket_items(ATTRIBUTES).alias("transaction"), "baskets"
    )


def expand_transactions(weighted_df: DataFrame) -> DataFrame:
    """Expand weighted baskets to one row per basket, with columns ``crash_id`` and ``transaction``."""
    expanded_df = expand_weights(weighted_df, "baskets")
    return expanded_df.select(
        "crash_id", build_basket_items(ATTRIBUTES).alias("transaction")
    )


def export_transactions(weighted_df: DataFrame, path: str) -> None:
    """Write the baskets to CSV as JSON arrays, overwriting any previous export."""
    write_csv(
        expand_transactions(weighted_df).withColumn(
            "transaction", F.to_json("transaction")
        ),
        path,
    )


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the baskets written by ``export_transactions``."""
    raw_df = read_csv(spark, path, "crash_id bigint, transaction string")
    return raw_df.withColumn("transaction", F.from_json("transaction", "array<string>"))
