"""Backfill each streaming job from a directory of raw tables, in multiple micro-batches."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from roadtoll.folders import new_work_folder
from roadtoll.session import map_concurrently
from roadtoll.streaming.crash_load import CrashLoad
from roadtoll.streaming.feeds import replay_as_feed
from roadtoll.streaming.job import StreamingJob
from roadtoll.streaming.notices import NoticeUpsert, QualityMonitor
from roadtoll.streaming.victim_join import VictimCrashJoin

Job = TypeVar("Job", bound=StreamingJob)


def _create_job(spark: SparkSession, job_class: type[Job]) -> Job:
    """Create a job with one state store per core, which is enough as a backfill never resumes on a larger cluster."""
    return job_class(
        spark, new_work_folder(spark, "stream"), spark.sparkContext.defaultParallelism
    )


def stream_crash_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crashes into a deduplicated table, and return the monthly totals by state."""
    job = _create_job(spark, CrashLoad)
    job.run(replay_as_feed(spark, data_dir, "crashes"))
    return job.result()


def stream_updates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the notices into a register, and return the current version of each amended crash."""
    job = _create_job(spark, NoticeUpsert)
    job.run(replay_as_feed(spark, data_dir, "crash_updates"))
    return job.result()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the notices through the data quality checks, and return the daily counts."""
    job = _create_job(spark, QualityMonitor)
    job.run(replay_as_feed(spark, data_dir, "crash_updates"))
    return job.result()


def stream_victim_crash_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the crash and victim streams, and return the victim count for each basket of attributes."""
    job = _create_job(spark, VictimCrashJoin)
    job.run(
        *map_concurrently(
            spark,
            lambda name: replay_as_feed(spark, data_dir, name),
            ["crashes", "fatalities"],
        )
    )
    return job.result()
