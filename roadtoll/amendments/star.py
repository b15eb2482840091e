"""Apply amendment notices atomically across all tables of a stored warehouse."""

from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.amendments.changes import diff_table_rows
from roadtoll.amendments.notices import (
    decode_notices,
    filter_active_notices,
    filter_newer_notices,
    get_latest_notices,
)
from roadtoll.operators.lineage import materialize, measure
from roadtoll.operators.profiling import count_null_cells
from roadtoll.operators.unions import union_all, union_labelled
from roadtoll.plans.load import store_tables
from roadtoll.schemas import PER_CRASH_TABLES, STAR_TABLES
from roadtoll.session import map_concurrently, run_concurrently
from roadtoll.sources.raw import RawTables
from roadtoll.warehouse import repairs
from roadtoll.warehouse.star import DerivedStar, crash_records
from roadtoll.warehouse.store import Warehouse

# Tracks the latest applied notice for each crash. Not preserved by a full load or an import.
_APPLIED_NOTICES_TABLE = "applied_notices"

_SURROGATE_KEYS = ("driver_id", "lga_id")

_COMPARISON_METRICS = (
    "rows_before",
    "rows_after",
    "rows_added",
    "rows_removed",
    "null_cells_after",
)


def _read_applied_notices(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(_APPLIED_NOTICES_TABLE).withColumn(
        "issued_at", F.timestamp_micros("issued_micros")
    )


def apply_amendments(
    warehouse: Warehouse, raw_tables: RawTables, raw_notices_df: DataFrame
) -> Warehouse:
    """Publish and return a new edition equivalent to a full load of the amended crashes.

    ``raw_tables`` supplies the victims and population reports; the raw crashes are not reread. Per-crash
    tables reuse the previous edition's files and write only the amended crashes. The remaining tables are
    rebuilt from the crash records. Existing repair flags are preserved, and the same repairs are applied to
    incoming rows. Readers see the previous edition until all tables are written, and replaying applied
    notices does not create a new edition. The keyed fact table must be rebuilt afterwards.
    """
    spark = warehouse.spark
    amended_warehouse = copy(warehouse)
    latest_df = get_latest_notices(decode_notices(raw_notices_df))

    def patch_table(table_name: str) -> None:
        edition.exchange(
            table_name,
            warehouse,
            amended_ids,
            repairs.apply_matching_repairs(
                warehouse.stored(table_name), delta_star.table(table_name)
            ),
        )

    def write_applied_notices() -> None:
        applied_df = new_notices.frame.select(
            "crash_id", F.unix_micros("issued_at").alias("issued_micros"), "update_id"
        )
        if warehouse.has(_APPLIED_NOTICES_TABLE):
            edition.exchange(_APPLIED_NOTICES_TABLE, warehouse, amended_ids, applied_df)
        else:
            edition.write(_APPLIED_NOTICES_TABLE, applied_df)

    def write_victims() -> None:
        victims_df = full_star.table("dim_driver")
        if "age_was_null" in warehouse.stored("dim_driver").columns:
            victims_df = repairs.flag_filled_ages(
                victims_df, full_star.cleaned_fatalities
            )
        edition.write("dim_driver", victims_df, warehouse.buckets("dim_driver"))

    with folders.scratch(), warehouse.writing():
        new_notices = measure(
            filter_newer_notices(latest_df, _read_applied_notices(warehouse))
            if warehouse.has(_APPLIED_NOTICES_TABLE)
            else latest_df
        )
        if not new_notices.rows:
            return warehouse
        amended_ids = measure(new_notices.frame.select("crash_id"))
        delta_star = DerivedStar(
            spark,
            raw_tables,
            materialize(crash_records(filter_active_notices(new_notices.frame))),
        )
        with amended_warehouse.new_edition() as edition:
            map_concurrently(spark, patch_table, ["crash_records", *PER_CRASH_TABLES])
            full_star = DerivedStar(
                spark,
                raw_tables,
                edition.table("crash_records"),
                edition.buckets("crash_records"),
            )
            remaining_tables = STAR_TABLES.keys() - {"dim_driver", *PER_CRASH_TABLES}
            run_concurrently(
                spark,
                write_victims,
                write_applied_notices,
                lambda: store_tables(full_star, edition, remaining_tables),
            )
    return amended_warehouse


def compare_editions(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return per-table counts of rows before and after, rows added and removed, and null cells after.

    Rows in files shared by both editions are counted but do not need to be diffed.
    """

    def aggregate_metrics(df: DataFrame, **metric_exprs: Column) -> DataFrame:
        return df.agg(
            *[
                metric_exprs.get(metric, F.lit(0)).alias(metric)
                for metric in _COMPARISON_METRICS
            ]
        )

    def compare_table(table_name: str) -> DataFrame:
        columns = [
            column
            for column in STAR_TABLES[table_name]
            if column not in _SURROGATE_KEYS
        ]
        added_count, removed_count = (
            F.sum(F.greatest(sign * F.col("row_change"), F.lit(0))) for sign in (1, -1)
        )
        metric_dfs = [
            aggregate_metrics(before.table(table_name), rows_before=F.count("*")),
            aggregate_metrics(
                after.table(table_name),
                rows_after=F.count("*"),
                null_cells_after=count_null_cells(columns),
            ),
            aggregate_metrics(
                diff_table_rows(before, after, table_name, _SURROGATE_KEYS),
                rows_added=added_count,
                rows_removed=removed_count,
            ),
        ]
        return union_all(metric_dfs).selectExpr(
            *[
                f"coalesce(sum({metric}), 0) AS {metric}"
                for metric in _COMPARISON_METRICS
            ]
        )

    comparison_dfs = map_concurrently(after.spark, compare_table, STAR_TABLES)
    return union_labelled(dict(zip(STAR_TABLES, comparison_dfs)), "table_name")
