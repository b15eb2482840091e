"""Impute a victim's age when the age group is also unknown.

The model is a tree of medians that splits on one feature per level. The prediction is the median
age of the deepest matching node with enough training examples. Medians minimise the absolute error
and always lie within the range of the training ages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.joins import broadcast_if_small, skew_safe_join
from roadtoll.operators.lineage import measure
from roadtoll.operators.medians import (
    build_histogram,
    roll_up_histogram,
    weighted_median,
)
from roadtoll.operators.ordering import first_row_per_key

CRASH_FEATURES = ("time_of_day", "crash_type")

# In split order, with the most predictive feature first.
FEATURES = ("road_user", *CRASH_FEATURES, "gender")

MIN_EXAMPLES = 50


def with_crash_features(
    cleaned_fatalities: DataFrame, cleaned_crashes: DataFrame
) -> DataFrame:
    """Inner join victims to the features of the cleaned crashes, deduplicated by ``crash_id``."""
    crash_features_df = cleaned_crashes.select("crash_id", *CRASH_FEATURES)
    deduplicated_df = first_row_per_key(
        crash_features_df, ["crash_id"], CRASH_FEATURES, descending=True
    )
    return skew_safe_join(cleaned_fatalities, deduplicated_df, ["crash_id"], "inner")


def _feature_prefix(depth: int) -> Column:
    return F.slice(F.array(*FEATURES), 1, depth)


def train(victims_df: DataFrame, min_examples: int = MIN_EXAMPLES) -> DataFrame:
    """Fit the model and return it as a table of ``node`` (an array of feature values) and ``median`` age."""
    leaf_histogram_df = build_histogram(
        victims_df.filter("age IS NOT NULL"), FEATURES, "age"
    )
    nodes = F.explode(
        F.array(*[_feature_prefix(depth) for depth in range(len(FEATURES) + 1)])
    )
    node_histogram = measure(
        roll_up_histogram(leaf_histogram_df.withColumn("node", nodes), ["node"])
    )
    is_eligible = (F.col("examples") >= min_examples) | (F.size("node") == 0)
    eligible_nodes_df = (
        node_histogram.frame.groupBy("node")
        .agg(F.sum("weight").alias("examples"))
        .filter(is_eligible)
    )
    return weighted_median(node_histogram.frame, ["node"], node_histogram.rows).join(
        eligible_nodes_df, "node", "left_semi"
    )


def predict(model: DataFrame, victims_df: DataFrame) -> DataFrame:
    """Add ``predicted_age``, which is null only if the training set was empty."""
    medians_df = broadcast_if_small(model)
    victims_df = victims_df.withColumn("predicted_age", F.lit(None).cast("double"))
    for depth in range(len(FEATURES) + 1):
        joined_df = skew_safe_join(
            victims_df.withColumn("node", _feature_prefix(depth)), medians_df, ["node"]
        )
        deepest_median = F.coalesce("median", "predicted_age")
        victims_df = joined_df.withColumn("predicted_age", deepest_median).drop(
            "node", "median"
        )
    return victims_df
