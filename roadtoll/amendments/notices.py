"""Amendment notice rules: which notice takes precedence for a crash, and whether the crash stays active."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.crash import in_reporting_period
from roadtoll.operators.joins import shuffle_join
from roadtoll.operators.ordering import first_row_per_key
from roadtoll.schemas import CLEAN_CRASHES, NOTICE
from roadtoll.sources.buckets import Buckets
from roadtoll.warehouse.staging import decode

WITHDRAW = "withdraw"

# For each crash, the notice that sorts last by these columns takes precedence. Nulls sort first.
PRECEDENCE_COLUMNS = ("issued_at", "update_id")

DECODED_NOTICE_SCHEMA = CLEAN_CRASHES | NOTICE


def is_withdrawal() -> Column:
    """Return a boolean column that is true when a notice withdraws its crash."""
    return F.col("change_type").eqNullSafe(WITHDRAW)


def filter_active_notices(notices_df: DataFrame) -> DataFrame:
    """Keep notices that are not withdrawals and whose crash falls within the reporting period."""
    return notices_df.filter(~is_withdrawal() & in_reporting_period(F.col("year")))


def decode_notices(raw_notices_df: DataFrame) -> DataFrame:
    """Parse the numeric fields of raw notices and drop rows with a null ``crash_id``."""
    return (
        decode(raw_notices_df)
        .filter("crash_id IS NOT NULL")
        .selectExpr(*DECODED_NOTICE_SCHEMA)
    )


def repartition_by_crash(
    notices_df: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Repartition notices by ``crash_id`` into bounded-size partitions, since deduplication sorts each one in full.

    Partitions are planned from a sample. If the notices are expensive to compute, pass a stored superset as ``among``.
    """
    return Buckets.plan([notices_df if among is None else among], "crash_id").gather(
        notices_df
    )


def get_latest_notices(notices_df: DataFrame) -> DataFrame:
    """Return the latest notice for each crash."""
    return first_row_per_key(
        notices_df, ["crash_id"], PRECEDENCE_COLUMNS, descending=True
    )


def filter_newer_notices(latest_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Keep the notices in ``latest_df`` that are newer than every applied notice for the same crash."""
    max_applied_df = applied_df.groupBy("crash_id").agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("known")
    )
    is_newer = F.isnull("known") | (F.struct(*PRECEDENCE_COLUMNS) > F.col("known"))
    return (
        shuffle_join(latest_df, max_applied_df, ["crash_id"], "left")
        .filter(is_newer)
        .drop("known")
    )
