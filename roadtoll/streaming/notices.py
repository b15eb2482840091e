"""Streaming jobs that upsert amendment notices and monitor their data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.amendments.notices import is_withdrawal
from roadtoll.amendments.register import CrashRegister
from roadtoll.domain import DEATHS, LGA, SA4
from roadtoll.functions.calendar import utc_date
from roadtoll.functions.clock import is_malformed_time
from roadtoll.functions.crash import in_reporting_period
from roadtoll.schemas import CRASH_UPDATES, NOTICE
from roadtoll.streaming.feeds import FileFeed
from roadtoll.streaming.job import RunningTotals, StreamingJob, deduplicate_stream
from roadtoll.warehouse.staging import decode

LATE_AFTER_HOURS = 24

_STREAM_RUN_ID = "notice stream"

_COUNT_COLUMNS = (
    "notice_count",
    "late_count",
    "withdrawn_count",
    "bad_year_count",
    "bad_time_count",
    "unplaced_count",
)


class NoticeUpsert(StreamingJob):
    """Upserts each micro-batch of notices into ``register``, which may be seeded with existing crashes."""

    def __init__(
        self, spark: SparkSession, root: str, state_stores: int | None = None
    ) -> None:
        super().__init__(spark, root, state_stores)
        self.register = CrashRegister(spark, self.path("register"))

    def run(self, notice_feed: FileFeed, every: str | None = None) -> None:
        """Upsert the available notices. The register is the only state, and batch writes are idempotent.

        Other writers are locked out while the stream runs. A restart reacquires its own lease without waiting.
        """
        with self.register.writing(run_id=_STREAM_RUN_ID):
            self._follow(
                lambda session: notice_feed.stream(session, CRASH_UPDATES),
                lambda batch_df, _: self.register.record(batch_df),
                every,
            )

    def result(self) -> DataFrame:
        """Return the notice in effect for each amended crash, including withdrawals."""
        amended_df = self.register.amended()
        is_withdrawn = is_withdrawal().alias("is_withdrawn")
        return amended_df.select(
            "crash_id", *NOTICE, "state", "year", "month", DEATHS, is_withdrawn
        )


def flag_notices(raw_notices: DataFrame) -> DataFrame:
    """Return each notice's ID and issue date, with a 0/1 flag for each quality metric.

    A withdrawal populates only its crash ID, so its other fields are not validated.
    """
    has_crash_details = ~is_withdrawal()
    checks = [
        F.lit(True),
        F.expr(
            f"unix_micros(received_at) - unix_micros(issued_at) > {LATE_AFTER_HOURS} * 3600000000"
        ),
        is_withdrawal(),
        has_crash_details & ~in_reporting_period(F.col("year")).eqNullSafe(True),
        has_crash_details & is_malformed_time(F.col("time")),
        has_crash_details & F.isnull(SA4) & F.isnull(LGA),
    ]
    flags = [
        F.when(check, 1).otherwise(0).alias(name)
        for name, check in zip(_COUNT_COLUMNS, checks)
    ]
    return decode(raw_notices).select(
        "update_id", utc_date(F.col("issued_at")).alias("issue_day"), *flags
    )


class QualityMonitor(StreamingJob):
    """Counts late, withdrawn and invalid notices per issue date. Duplicate notices count once."""

    def __init__(
        self, spark: SparkSession, root: str, state_stores: int | None = None
    ) -> None:
        super().__init__(spark, root, state_stores)
        self._days = RunningTotals(
            spark, self.path("daily_counts"), {"issue_day": "date"}, _COUNT_COLUMNS
        )

    def run(self, notice_feed: FileFeed, every: str | None = None) -> None:
        """Add the available notices to the daily counts."""
        self._follow(
            lambda session: deduplicate_stream(
                flag_notices(notice_feed.stream(session, CRASH_UPDATES))
            ),
            lambda batch_df, batch_id: self._days.add(
                batch_id, batch_df.drop("update_id")
            ),
            every,
        )

    def result(self) -> DataFrame:
        """Return the current daily counts."""
        return self._days.read()
