"""Materialize intermediate results as tables in shared storage, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadtoll.operators.lineage import materialize

# Clean up shuffle files as soon as a write finishes. Keep Arrow batches small, because each
# is held off-heap twice: once by the JVM and once by Python.
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce the disk and memory usage of writes, unless already set on the session."""
    added_keys = [
        key for key in _LOW_FOOTPRINT_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in added_keys:
        spark.conf.set(key, _LOW_FOOTPRINT_SETTINGS[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def store(frame: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame to a table and read it back."""
    with frugally(frame.sparkSession):
        return materialize(frame)


def materialize_with_total(frame: DataFrame, total: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and compute one aggregate in the same pass. A null total is returned as 0."""
    observation = Observation()
    materialized_df = store(frame.observe(observation, total.alias("total")))
    return materialized_df, observation.get["total"] or 0


def materialize_with_row_ids(frame: DataFrame, id_column: str) -> DataFrame:
    """Add a unique ID to each row and materialize the result, so later retries cannot change the IDs."""
    return store(frame.withColumn(id_column, F.monotonically_increasing_id()))
