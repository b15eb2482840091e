"""Streaming ingestion of crash records."""

from pyspark.sql import DataFrame, SparkSession

from roadtoll import schemas
from roadtoll.reports.measures import TOTALS, aggregate_totals, with_fatality_rate
from roadtoll.sources.numbered import AppendTable
from roadtoll.streaming.feeds import FileFeed
from roadtoll.streaming.job import RunningTotals, StreamingJob, deduplicate_stream
from roadtoll.warehouse.staging import clean_rows

_GROUP_SCHEMA = schemas.select_fields(schemas.CLEAN_CRASHES, "year", "month", "state")


class CrashLoad(StreamingJob):
    """Cleans and deduplicates incoming crashes, appends them to ``crashes`` and maintains monthly totals by state."""

    def __init__(
        self, spark: SparkSession, root: str, state_stores: int | None = None
    ) -> None:
        super().__init__(spark, root, state_stores)
        self.crashes = AppendTable(spark, self.path("crashes"), schemas.CLEAN_CRASHES)
        self._totals = RunningTotals(
            spark, self.path("monthly_totals"), _GROUP_SCHEMA, TOTALS
        )

    def run(self, crash_feed: FileFeed, every: str | None = None) -> None:
        """Ingest the available crash records. Duplicates are dropped no matter how late they arrive."""
        self._follow(
            lambda session: deduplicate_stream(
                clean_rows(crash_feed.stream(session, schemas.CRASHES))
            ),
            self._store,
            every,
        )

    def _store(self, new_crashes: DataFrame, batch_id: int) -> None:
        written_df = self.crashes.append(batch_id, new_crashes)
        self._totals.add(batch_id, aggregate_totals(written_df, *_GROUP_SCHEMA))

    def result(self) -> DataFrame:
        """Return the current crash count, death count and fatality rate for each month and state."""
        return with_fatality_rate(self._totals.read())
