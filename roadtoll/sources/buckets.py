"""Parquet tables that are bucketed and sorted by a join key.

Tables with the same bucket count can be joined and aggregated on their key without a shuffle. However,
a single task reads each bucket, so hot keys would cause skew. Their rows are spread across many files,
which bucket tasks skip using file statistics, and are read separately with a non-bucketed scan.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions.text import literal, quoted
from roadtoll.operators.hot_keys import sample_key_frequencies
from roadtoll.operators.joins import JoinFunction, shuffle_join, skew_safe_join
from roadtoll.operators.unions import union_all
from roadtoll.sources import tables

BUCKETS_SETTING = "spark.roadtoll.buckets"

# If BUCKETS_SETTING is unset, use one bucket per core, as long as the rows per bucket stay within these bounds.
# The maximum is per table: a task needs about 1 KB per full crash record to aggregate and sort its bucket.
MIN_BUCKET_ROWS = 50_000
MAX_BUCKET_ROWS = 400_000
MAX_BUCKETS = 32_768


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table and drop the table on exit.

    Spark only gets bucketing metadata from its catalog, but the entry is needed only briefly.
    """
    name = f"{quoted(spark.catalog.currentDatabase())}.roadtoll_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec: the bigint ``key`` column, the bucket ``count`` and any hot key values."""

    key: str
    count: int
    hot_keys: Sequence[int | None] = ()

    @classmethod
    def plan(cls, sources: Sequence[DataFrame], key: str) -> "Buckets":
        """Choose the bucketing for tables built from ``sources``, based on a sample of their keys."""
        spark = sources[0].sparkSession
        stats = sample_key_frequencies(
            union_all(source.select(key) for source in sources), F.col(key), MAX_BUCKETS
        )
        parallelism = min(
            spark.sparkContext.defaultParallelism, stats.rows // MIN_BUCKET_ROWS
        )
        default_count = min(
            max(parallelism, math.ceil(stats.rows / len(sources) / MAX_BUCKET_ROWS), 2),
            MAX_BUCKETS,
        )
        count = int(spark.conf.get(BUCKETS_SETTING, str(default_count)))
        return cls(key, count, tuple(stats.hot(count * len(sources))))

    @property
    def join(self) -> JoinFunction:
        """The join function for two full tables with this bucketing: co-located, or skew-safe if any key is hot."""
        return skew_safe_join if self.hot_keys else shuffle_join

    def is_hot(self) -> Column:
        """Return a predicate matching rows with a hot key."""
        is_hot_value = F.col(self.key).isin(
            [value for value in self.hot_keys if value is not None]
        )
        return (
            F.isnull(self.key) | is_hot_value if None in self.hot_keys else is_hot_value
        )

    def is_ordinary(self) -> Column:
        """Return a predicate matching rows without a hot key."""
        return (
            ~self.is_hot()
            if None in self.hot_keys
            else F.isnull(self.key) | ~self.is_hot()
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition rows into buckets before aggregating by key, to bound the memory needed per task.

        Rows with a hot key stay spread across tasks, so they are partially aggregated before being merged.
        """
        partition_expr = F.col(self.key)
        if self.hot_keys:
            partition_expr = F.when(self.is_hot(), F.spark_partition_id()).otherwise(
                partition_expr
            )
        return rows.repartition(self.count, partition_expr)

    def write(self, rows: DataFrame, path: str) -> None:
        """Overwrite ``path`` with a bucketed table. Rows that already have this bucketing are not shuffled."""
        partition_expr = F.col(self.key)
        if self.hot_keys:
            salt = F.xxhash64(F.spark_partition_id(), *map(quoted, rows.columns))
            partition_expr = F.when(self.is_hot(), salt).otherwise(partition_expr)
        writer = tables.create_overwrite_writer(
            rows.repartition(self.count, partition_expr), path
        )
        with _temp_table_name(rows.sparkSession) as name:
            writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                name, format="parquet", path=path
            )

    def read(self, spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
        """Read all rows of a bucketed table, with one task per bucket."""
        key = quoted(self.key)
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS LOCATION {literal(path)}"
            )
            # Spark 4.1 assumes a union of bare bucketed scans preserves bucketing, but executes it file by file,
            # which splits groups across partitions. An always-true filter forces the union that does preserve it.
            return spark.table(name).filter(F.pmod(F.hash(key), F.lit(self.count)) >= 0)
