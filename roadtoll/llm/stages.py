"""Run a pipeline of stages, checkpointing each to a persistent folder so an interrupted run can resume.

A stage's folder name includes a hash of its dependencies: the input files and the previous stage's
folder. A completed stage is therefore reused only if none of these has changed.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.llm.storage import frugally
from roadtoll.sources.raw import raw_path

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
"""Transforms the previous stage's output, optionally reading other tables from the data directory."""


def _fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint files by path, size and modification time, without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    file_count, checksum = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count} {checksum}"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    tables: Sequence[str],
    output_dir: str,
) -> dict[str, str]:
    """Write each stage's output as Parquet under ``output_dir`` and return the paths by stage name.

    ``tables`` must list every table in ``data_dir`` that the stages read; the first is the input to the
    first stage. A stage's scratch folders are released as soon as its output is written. Nothing in
    ``output_dir`` is ever overwritten or deleted. Code changes are not detected, so after changing a
    stage, rename it or use a new ``output_dir``.
    """
    paths = [raw_path(data_dir, table) for table in tables]
    input_path = paths[0]
    checkpoint_key = _fingerprint_files(spark, paths)
    output_paths = {}
    for stage_number, (name, stage) in enumerate(stages, start=1):
        prefix = f"{stage_number}-{name}-{hashlib.sha256(checkpoint_key.encode()).hexdigest()[:16]}"
        if success_markers := folders.find(
            spark, output_dir, f"{prefix}-*/{folders.SUCCESS_MARKER}"
        ):
            checkpoint_key = min(success_markers).split("/")[-2]
            log.info("Stage %s was finished before, in %s", name, checkpoint_key)
        else:
            checkpoint_key = f"{prefix}-{uuid.uuid4().hex[:8]}"
            with folders.scratch(), frugally(spark):
                stage(spark, spark.read.parquet(input_path), data_dir).write.parquet(
                    folders.child(output_dir, checkpoint_key)
                )
        input_path = output_paths[name] = folders.child(output_dir, checkpoint_key)
    return output_paths
