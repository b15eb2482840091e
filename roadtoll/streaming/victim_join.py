"""Stream-stream join of victims to their crashes.

Either side may arrive years after the other, so state can never be evicted. Both sides are held
in the join's on-disk state store, keyed by crash ID, so a batch looks up only its own IDs
regardless of history size. Each partition first pre-aggregates duplicate rows into one row with
a count, which leaves few rows even for a hot key.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import schemas
from roadtoll.functions.crash import vehicle_type
from roadtoll.operators.lineage import checkpoint
from roadtoll.operators.weights import expand_weights
from roadtoll.sources.numbered import AppendTable
from roadtoll.streaming.feeds import FileFeed
from roadtoll.streaming.job import RunningTotals, StreamingJob
from roadtoll.warehouse.staging import clean_rows

_ID_SCHEMA = {"crash_id": "bigint"}
_CRASH_SCHEMA = {"state": "string", "vehicle_type": "string"}
_VICTIM_SCHEMA = {"age_group": "string", "gender": "string"}


def _preaggregate_per_partition(stream_df: DataFrame) -> DataFrame:
    """Return each partition's distinct rows, with their counts in ``copies``.

    Uses Arrow because Spark does not support an aggregation before a stream-stream join.
    """
    keys = stream_df.columns

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def sum_copies(table: pa.Table) -> pa.Table:
            totals = table.group_by(keys, use_threads=False).aggregate(
                [("copies", "sum")]
            )
            return totals.rename_columns([*keys, "copies"])

        if partial_sums := [sum_copies(pa.table(batch)) for batch in batches]:
            yield from sum_copies(pa.concat_tables(partial_sums)).to_batches(
                max_chunksize=10_000
            )

    weighted_df = stream_df.withColumn("copies", F.lit(1).cast("bigint"))
    return weighted_df.mapInArrow(aggregate_partition, weighted_df.schema.toNullable())


def _join_victims_to_crashes(
    raw_crashes: DataFrame, raw_fatalities: DataFrame
) -> DataFrame:
    crashes = clean_rows(raw_crashes).select(
        "crash_id", "state", vehicle_type().alias("vehicle_type")
    )
    victims = clean_rows(raw_fatalities).select("crash_id", *_VICTIM_SCHEMA)
    crashes, victims = (
        _preaggregate_per_partition(df.filter("crash_id IS NOT NULL"))
        for df in (crashes, victims)
    )
    return victims.join(crashes.drop("copies").dropDuplicates(), "crash_id")


class VictimCrashJoin(StreamingJob):
    """Appends one row per victim-crash match to ``pairs``, and maintains running basket counts."""

    def __init__(
        self, spark: SparkSession, root: str, state_stores: int | None = None
    ) -> None:
        super().__init__(spark, root, state_stores)
        self.pairs = AppendTable(
            spark, self.path("pairs"), _ID_SCHEMA | _CRASH_SCHEMA | _VICTIM_SCHEMA
        )
        self._baskets = RunningTotals(
            spark,
            self.path("basket_counts"),
            _CRASH_SCHEMA | _VICTIM_SCHEMA,
            ["victim_count"],
        )

    def run(
        self, crash_feed: FileFeed, fatality_feed: FileFeed, every: str | None = None
    ) -> None:
        """Join the records available on either feed."""
        self._follow(
            lambda session: _join_victims_to_crashes(
                crash_feed.stream(session, schemas.CRASHES),
                fatality_feed.stream(session, schemas.VICTIMS),
            ),
            self._store,
            every,
            output_mode="append",
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        matched_df = checkpoint(batch_df.withColumnRenamed("copies", "victim_count"))
        self.pairs.append(batch_id, expand_weights(matched_df, "victim_count"))
        self._baskets.add(batch_id, matched_df.drop("crash_id"))

    def result(self) -> DataFrame:
        """Return the current victim counts by state, vehicle type, age group and gender."""
        return self._baskets.read()
