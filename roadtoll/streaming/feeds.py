"""Streaming sources backed by folders of incoming Parquet files."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadtoll import folders
from roadtoll.schemas import Schema, to_ddl
from roadtoll.sources.raw import raw_path, read_raw

REPLAY_BATCHES = 3

# Streaming tasks hold their share of a micro-batch in memory, so larger tables are replayed in more batches.
BATCH_ROWS_PER_CORE = 250_000


@dataclass(frozen=True)
class FileFeed:
    """A landing folder for raw files and the maximum number of files per micro-batch."""

    folder: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the feed as a streaming DataFrame with the given schema."""
        reader = spark.readStream.schema(to_ddl(schema)).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(str(self.folder))


def replay_as_feed(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = REPLAY_BATCHES
) -> FileFeed:
    """Replay a stored raw table as a feed of several micro-batches, to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first split into files in a work folder.
    ``num_batches`` is increased if a batch would exceed ``BATCH_ROWS_PER_CORE`` rows per core.
    """
    df = read_raw(spark, data_dir, name)
    folder = raw_path(data_dir, name)
    num_files = len(df.inputFiles())
    num_rows = df.count()
    num_batches = max(
        num_batches,
        math.ceil(
            num_rows / (BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism)
        ),
    )
    if num_files < num_batches or not folders.is_folder(spark, folder):
        folder = folders.new_work_folder(spark, "feed")
        rows_per_file = math.ceil(num_rows / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder, mode="append"
        )
        num_files = folders.count_glob_matches(spark, folder, "part-*")
    return FileFeed(folder, math.ceil(num_files / num_batches))
