"""Checkpointing and materialization of intermediate results that survive executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from roadtoll import folders
from roadtoll.functions.text import quoted

BROADCAST_LIMIT_SETTING = "spark.roadtoll.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Adaptive execution would coalesce data this small into one partition after every shuffle anyway.
TINY_FRAME_BYTES = 1024 * 1024


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame, its row count, and whether it is small enough to broadcast."""

    frame: DataFrame
    rows: int
    is_small: bool


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. Cheaper than ``materialize`` for aggregated results."""
    folders.get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, enabling column pruning and predicate pushdown."""
    spark = frame.sparkSession
    path = folders.new_work_folder(spark, "table")
    frame.write.mode("append").parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a DataFrame that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _estimated_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8 + coalesce(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"8 + coalesce(octet_length(to_json({quoted(field.name)})), 0)"


def measure(frame: DataFrame) -> MeasuredFrame:
    """Checkpoint a DataFrame, collecting its row count and estimated size in the same pass.

    A tiny result is coalesced to one partition, which avoids shuffles in later steps.
    """
    observation = Observation()
    row_bytes_sql = " + ".join(_estimated_bytes_sql(field) for field in frame.schema)
    metric_exprs = [
        F.expr("count(*) AS rows"),
        F.expr(f"coalesce(sum(8L + {row_bytes_sql}), 0) AS bytes"),
    ]
    checkpointed_df = checkpoint(frame.observe(observation, *metric_exprs))
    metrics = observation.get
    limit = broadcast_limit(frame.sparkSession)
    is_tiny = metrics["bytes"] <= min(limit, TINY_FRAME_BYTES)
    return MeasuredFrame(
        checkpointed_df.coalesce(1) if is_tiny else checkpointed_df,
        metrics["rows"],
        metrics["bytes"] <= limit,
    )
