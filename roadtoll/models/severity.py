"""Logistic regression model for the probability that a fatal crash has multiple fatalities."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import DEATHS, SEVERE_CRASH_MIN_DEATHS, VEHICLE_FLAGS
from roadtoll.operators.lineage import measure
from roadtoll.warehouse.star import Star

FEATURES = ("speed_limit", "crash_type", "time_of_day", *VEHICLE_FLAGS.values())

HASH_BUCKETS = 4096
RIDGE_PENALTY = 1e-3


def label_crashes(star: Star, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the ID, year, features and ``is_severe`` label of crashes with a non-null death count."""
    crashes_df = star.crashes("crash_id", "year", *features, DEATHS).filter(
        F.isnotnull(DEATHS)
    )
    return crashes_df.withColumn(
        "is_severe", F.col(DEATHS) >= SEVERE_CRASH_MIN_DEATHS
    ).drop(DEATHS)


def train(
    crashes_df: DataFrame, path: str, features: Sequence[str] = FEATURES
) -> PipelineModel | None:
    """Fit the model on labelled crashes, save it to a new path, and return it (``None`` for empty input).

    All features are categorical, so identical crashes are aggregated into one weighted example and the
    cost of a solver iteration doesn't grow with the data. Feature hashing handles null and unseen values.
    """
    label = F.col("is_severe").cast("double").alias("label")
    examples = measure(crashes_df.groupBy(*features, label).count())
    if not examples.rows:
        return None
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=HASH_BUCKETS,
    )
    classifier = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=RIDGE_PENALTY,
        maxIter=30,
        tol=1e-5,
    )
    Pipeline(stages=[hasher, classifier]).fit(examples.frame).save(path)

    # A freshly fitted model references its SparkSession, so only the reloaded copy can be serialized to tasks.
    return PipelineModel.load(path)


def score(model: PipelineModel | None, crashes_df: DataFrame) -> DataFrame:
    """Add each crash's ``probability`` of being severe, or null if ``model`` is ``None``."""
    if model is None:
        return crashes_df.withColumn("probability", F.lit(None).cast("double"))
    severe_probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(crashes_df).select(*crashes_df.columns, severe_probability)
