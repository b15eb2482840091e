"""Shared streaming utilities: query execution, deduplication and running totals."""

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.schemas import Schema
from roadtoll.sources.numbered import SnapshotTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These jobs have no watermark, so their state is unbounded and must be stored on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _create_stream_session(
    spark: SparkSession, state_stores: int | None
) -> SparkSession:
    """Create a session with the caller's config, using the state store defaults for any unset keys."""
    session = spark.newSession()
    caller_conf = spark.conf.getAll
    inherited_conf = session.conf.getAll
    for key, value in (_STATE_SETTINGS | caller_conf).items() - inherited_conf.items():
        # Spark rejects static configs at runtime. They had no effect in the caller's session either.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    if state_stores:
        session.conf.set(_SHUFFLE_PARTITIONS, state_stores)
    return session


class StreamingJob:
    """Base class for a streaming job that stores its tables and checkpoint under one root directory.

    Every table write is tagged with its batch ID. A batch replayed after a restart overwrites its
    own earlier output, which gives exactly-once semantics.

    ``state_stores`` is the number of state store partitions and defaults to the session's shuffle
    partitions. It cannot be changed after the first run.
    """

    def __init__(
        self, spark: SparkSession, root: str, state_stores: int | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.state_stores = state_stores

    def path(self, name: str) -> str:
        """Return the directory of one of the job's tables."""
        return folders.child(self.root, name)

    def _follow(
        self,
        build_stream: Callable[[SparkSession], DataFrame],
        write_batch: Callable[[DataFrame, int], object],
        every: str | None,
        output_mode: str = "update",
    ) -> None:
        """Run the query and write each micro-batch. Stop when caught up, unless ``every`` sets a trigger interval."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        session = _create_stream_session(self.spark, self.state_stores)
        writer = (
            build_stream(session).writeStream.outputMode(output_mode).trigger(**trigger)
        )
        query = writer.foreachBatch(write_batch).start(
            checkpointLocation=self.path("checkpoint")
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. It tracks the timestamps of the first and last batch containing the row,
    which are equal only in the first. Spark logs each batch's timestamp, so a replay sees the same one.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(stream_df.columns).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


class RunningTotals:
    """Running totals of additive measures per group, written as a new snapshot after every batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key_schema: Schema,
        measures: Sequence[str],
    ) -> None:
        self._keys = list(key_schema)
        self._measures = measures
        self._table = SnapshotTable(
            spark, root, {**key_schema, **dict.fromkeys(measures, "bigint")}
        )

    def add(self, batch_id: int, increments_df: DataFrame) -> None:
        """Add a batch's measures, by key, to the snapshot that precedes that batch."""
        combined_df = self._table.read(as_of=batch_id - 1).unionByName(increments_df)
        sum_exprs = [F.sum(name).alias(name) for name in self._measures]
        self._table.write(batch_id, combined_df.groupBy(self._keys).agg(*sum_exprs))

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch."""
        return self._table.read()
