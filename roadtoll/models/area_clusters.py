"""Cluster local government areas by their crash profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import LGA, UNKNOWN
from roadtoll.operators.lineage import measure
from roadtoll.session import map_concurrently
from roadtoll.warehouse.star import Star

# Maps each share column in an area's profile to the SQL predicate for the crashes it counts.
SHARE_CONDITIONS = {
    "night_share": "time_of_day = 'Night'",
    "single_share": "crash_type = 'Single'",
    "fast_share": "speed_limit >= 100",
    "truck_share": "articulated_truck_involvement = 'Yes'",
}
MIN_CRASHES = 10
NUM_CLUSTERS = 5

# K-means can converge to a poor local optimum. It is restarted, with more seeds on each attempt,
# until the clusters explain this fraction of the variance across areas or the seeds run out.
MIN_EXPLAINED_VARIANCE = 0.5
SEEDS_PER_ATTEMPT = (range(0, 1), range(1, 9), range(9, 33))


def build_area_profiles(star: Star, min_crashes: int = MIN_CRASHES) -> DataFrame:
    """Compute the crash count and four share features for each known area with at least ``min_crashes``."""
    crashes_df = star.crashes(
        LGA, "time_of_day", "crash_type", "speed_limit", "articulated_truck_involvement"
    )
    share_cols = [
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in SHARE_CONDITIONS.items()
    ]
    return (
        crashes_df.filter(F.col(LGA) != UNKNOWN)
        .groupBy(F.col(LGA).alias("lga_name"))
        .agg(F.count("*").alias("total_crashes"), *share_cols)
        .filter(F.col("total_crashes") >= min_crashes)
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add a ``cluster_id`` column by running k-means to convergence on the unscaled shares."""
    sorted_df = measure(profiles_df.orderBy("lga_name")).frame
    features_df = sorted_df.withColumn(
        "features", array_to_vector(F.array(*SHARE_CONDITIONS))
    )
    sum_of_squares_expr = sum(F.var_pop(name) for name in SHARE_CONDITIONS) * F.count(
        "*"
    )
    total_sum_of_squares, num_distinct_profiles = features_df.agg(
        sum_of_squares_expr, F.count_distinct(*SHARE_CONDITIONS)
    ).first()
    num_clusters = min(num_clusters, num_distinct_profiles)
    if num_clusters < 2:
        return features_df.drop("features").withColumn("cluster_id", F.lit(0))

    def fit(seed: int) -> tuple[float, int, KMeansModel]:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=500, tol=1e-9, predictionCol="cluster_id"
        ).fit(features_df)
        return model.summary.trainingCost, seed, model

    fit_results = []
    for seeds in SEEDS_PER_ATTEMPT:
        fit_results += map_concurrently(features_df.sparkSession, fit, seeds)
        cost, _, best_model = min(fit_results)
        if cost <= (1 - MIN_EXPLAINED_VARIANCE) * total_sum_of_squares:
            break
    return best_model.transform(features_df).drop("features")
