"""Queries that apply the amendment notices in a data directory to its crashes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.amendments.changes import export_changes
from roadtoll.amendments.history import CrashHistory
from roadtoll.amendments.register import CrashRegister
from roadtoll.amendments.star import apply_amendments, compare_editions
from roadtoll.amendments.totals import MonthlyTotals
from roadtoll.domain import DEATHS, LGA
from roadtoll.plans.load import FULL_LOAD_TABLES, build_scratch_warehouse
from roadtoll.reports import cube
from roadtoll.reports.summaries import refresh_summaries, materialize_summaries
from roadtoll.sources.raw import raw_tables_from_folder, read_raw

HISTORY_BATCHES = 3

_OUTPUT_COLUMNS = [
    "crash_id",
    "state",
    "year",
    "month",
    DEATHS,
    "speed_limit",
    LGA,
    "update_id",
]


def _create_register(spark: SparkSession, data_dir: str) -> CrashRegister:
    register = CrashRegister(spark, folders.new_work_folder(spark, "register"))
    register.start(read_raw(spark, data_dir, "crashes"))
    return register


def crash_updates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crashes into a register, upsert the notices, and return the active crashes."""
    register = _create_register(spark, data_dir)
    register.merge(read_raw(spark, data_dir, "crash_updates"))
    return register.crashes().select(_OUTPUT_COLUMNS)


def monthly_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly totals, refresh them after applying the notices, and return a before/after comparison."""
    totals = MonthlyTotals(spark, folders.new_work_folder(spark, "totals"))
    return totals.apply(
        _create_register(spark, data_dir), read_raw(spark, data_dir, "crash_updates")
    )


def crash_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the notices to a stored history in batches by arrival time, and return each version's validity period."""
    history = CrashHistory(spark, folders.new_work_folder(spark, "history"))
    history.start(read_raw(spark, data_dir, "crashes"))
    notices_df = read_raw(spark, data_dir, "crash_updates")
    received_micros = F.unix_micros("received_at")
    quantiles = [batch / HISTORY_BATCHES for batch in range(1, HISTORY_BATCHES)]
    boundaries = (
        notices_df.agg(F.percentile_approx(received_micros, quantiles)).first()[0] or []
    )
    batch_index = sum(
        (F.when(received_micros > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
    for batch in range(len(boundaries) + 1):
        history.add(notices_df.filter(batch_index == batch))
    return history.versions().select(*_OUTPUT_COLUMNS, "valid_from", "valid_to")


def warehouse_apply_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, apply the notices to all its tables, and return change metrics for each table."""
    before = build_scratch_warehouse(spark, data_dir, FULL_LOAD_TABLES)
    raw_tables = raw_tables_from_folder(spark, data_dir)
    return compare_editions(
        before, apply_amendments(before, raw_tables, raw_tables("crash_updates"))
    )


def amendment_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amend a warehouse and export the rows added to or removed from each per-crash dimension."""
    before = build_scratch_warehouse(spark, data_dir, FULL_LOAD_TABLES)
    raw_tables = raw_tables_from_folder(spark, data_dir)
    after = apply_amendments(before, raw_tables, raw_tables("crash_updates"))
    changes_by_table = export_changes(
        before, after, folders.new_work_folder(spark, "changes")
    )
    labelled_dfs = [
        changes_df.select(F.lit(name).alias("table_name"), "*")
        for name, changes_df in changes_by_table.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
    return combined_df.select(
        *[name for name in combined_df.columns if name != "row_change"], "row_change"
    )


def amended_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a warehouse's summaries, amend it, and query the refreshed summaries for yearly totals by area."""
    before = build_scratch_warehouse(spark, data_dir, FULL_LOAD_TABLES)
    raw_tables = raw_tables_from_folder(spark, data_dir)
    materialize_summaries(before)
    after = apply_amendments(before, raw_tables, raw_tables("crash_updates"))
    return cube.query_cube(refresh_summaries(after), ["year", *cube.GEOGRAPHY])
