"""Helpers for building a Spark session, creating small DataFrames and running jobs concurrently."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.schemas import Schema, to_ddl

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

# These settings do not affect results. Cluster sizing is left to spark-submit.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("roadtoll")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few JSON-serializable rows. Unlike ``createDataFrame``, it needs no Python worker."""
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently, so that one job's straggler tasks don't leave the cluster idle.

    Every call inherits the caller's job group and context. All calls finish before any exception is
    raised, so no write is still in flight when the caller sees the error.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
