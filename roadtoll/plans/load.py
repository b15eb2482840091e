"""Load the warehouse from raw tables or from a directory of source files."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.errors import MissingInputError
from roadtoll.ingest import deliveries
from roadtoll.operators.profiling import count_null_cells
from roadtoll.operators.unions import union_labelled
from roadtoll.operators.weights import total_weight
from roadtoll.schemas import PER_CRASH_TABLES, STAR_TABLES
from roadtoll.session import map_concurrently, run_concurrently
from roadtoll.sources import text_files
from roadtoll.sources.buckets import Buckets
from roadtoll.sources.raw import (
    RawTables,
    raw_tables_from_folder,
    raw_tables_from_frames,
)
from roadtoll.warehouse.star import DerivedStar, Star, crash_records
from roadtoll.warehouse.store import PARTITION_COLUMNS, Warehouse

log = logging.getLogger(__name__)

# In addition to the star schema, a full load writes each crash as a denormalized row. Reports and keyed
# facts need it because joining the dimensions cannot reconstruct conflicting versions of the same crash id.
FULL_LOAD_TABLES = (*STAR_TABLES, "crash_records")

# These tables are joined to each other on crash id, so they share the same bucketing.
BUCKETED_TABLES = (*PER_CRASH_TABLES, "dim_driver", "crash_records")

# With at least this many tables, staging the cleaned crashes once is cheaper than recomputing them per table.
_STAGING_THRESHOLD = 4

# The raw input each table requires in addition to the crashes.
_EXTRA_INPUTS_BY_TABLE = {
    "dim_driver": "fatalities",
    "dim_lga": "lga_report_lines",
    "dim_population": "remoteness_report_lines",
}

# Subdirectories of the input directory, one per kind of source file.
FILE_KINDS = ("crashes", "fatalities", "counts", "lga_reports", "remoteness_reports")


@dataclass(frozen=True)
class LoadResult:
    """Row counts after the year filter. ``victim_rows`` is None if victims were not loaded."""

    crash_rows: int
    victim_rows: int | None


def store_tables(
    star: Star,
    warehouse: Warehouse,
    tables: Iterable[str],
    buckets: Buckets | None = None,
) -> None:
    """Build and write star schema tables concurrently, overwriting existing versions."""

    def build_and_write(name: str) -> None:
        df = star.table(name)
        if name in PARTITION_COLUMNS and warehouse.file_format == "parquet":
            df = df.hint("rebalance", PARTITION_COLUMNS[name])
        warehouse.write(name, df, buckets if name in BUCKETED_TABLES else None)

    map_concurrently(warehouse.spark, build_and_write, tables)


def _open_inputs(
    spark: SparkSession, raw: RawTables, tables: Collection[str]
) -> list[DataFrame]:
    return map_concurrently(
        spark,
        raw,
        [
            "crashes",
            *[
                _EXTRA_INPUTS_BY_TABLE[name]
                for name in _EXTRA_INPUTS_BY_TABLE
                if name in tables
            ],
        ],
    )


def _plan_buckets(input_dfs: Iterable[DataFrame]) -> Buckets:
    return Buckets.plan(
        [df for df in input_dfs if "crash_id" in df.columns], "crash_id"
    )


def _write_staged_crashes(
    star: DerivedStar, warehouse: Warehouse, as_records: bool, buckets: Buckets | None
) -> DataFrame:
    """Stage the cleaned crashes with a ``copies`` count as Parquet, so repeated reads are cheap.

    With ``as_records``, the staged data is the ``crash_records`` table. Otherwise deduplication is skipped.
    """
    spark = warehouse.spark
    crashes_df = (
        buckets.gather(star.cleaned_crashes) if buckets else star.cleaned_crashes
    )
    stage_in_warehouse = as_records and warehouse.file_format == "parquet"
    staging_warehouse = (
        warehouse
        if stage_in_warehouse
        else Warehouse(spark, folders.new_work_folder(spark, "stage"))
    )
    if as_records:
        weighted_df = (
            crash_records(crashes_df) if buckets else star.table("crash_records")
        )
    else:
        weighted_df = crashes_df.selectExpr("*", "1L AS copies")
    staging_warehouse.write("crash_records", weighted_df, buckets)
    return staging_warehouse.untyped("crash_records")


def _build_tables(
    raw: RawTables,
    warehouse: Warehouse,
    tables: Collection[str],
    buckets: Buckets | None,
) -> DerivedStar:
    """Build and write tables to a warehouse or warehouse version that does not contain any of them yet."""
    star = DerivedStar(warehouse.spark, raw)
    if buckets or "crash_records" in tables or len(tables) >= _STAGING_THRESHOLD:
        staged_df = _write_staged_crashes(
            star, warehouse, "crash_records" in tables, buckets
        )
        star = DerivedStar(star.spark, raw, staged_df, buckets)
    store_tables(
        star, warehouse, [name for name in tables if not warehouse.has(name)], buckets
    )
    return star


def load_warehouse(
    raw: RawTables, warehouse: Warehouse, tables: Collection[str] = FULL_LOAD_TABLES
) -> LoadResult:
    """Build the tables from raw data and publish them atomically, replacing existing versions.

    All inputs are opened and validated first, so a missing table or column fails before any write. The
    crash ids are sampled to size the buckets and detect hot keys. The raw crashes are then cleaned and
    shuffled once into ``crash_records``, from which the other tables are built concurrently. The per-crash
    dimensions need no further shuffle. Until all writes finish, readers see the previous version and
    other writers are rejected. Full-load tables not listed in ``tables`` are left unchanged.
    """
    input_dfs = _open_inputs(warehouse.spark, raw, tables)
    with folders.scratch(), warehouse.new_edition(
        keep=set(FULL_LOAD_TABLES) - set(tables)
    ) as new_version:
        star = _build_tables(raw, new_version, tables, _plan_buckets(input_dfs))
        crash_rows, victim_rows = run_concurrently(
            warehouse.spark,
            lambda: total_weight(star.counted_crashes, "copies"),
            lambda: star.cleaned_fatalities.count() if "dim_driver" in tables else None,
        )
    log.info(
        "After the year filter: %s crash rows, %s victim rows", crash_rows, victim_rows
    )
    return LoadResult(crash_rows, victim_rows)


def build_scratch_warehouse(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> Warehouse:
    """Build a temporary warehouse with only the given tables, for trying out a job on raw data.

    If all per-crash dimensions are requested, they are bucketed as in a regular load, so one shuffle serves
    all of them and any downstream jobs. Smaller sets are typically read only once and are written unbucketed.
    """
    raw = raw_tables_from_folder(spark, data_dir)
    warehouse = Warehouse(spark, folders.new_work_folder(spark, "warehouse"))
    input_dfs = _open_inputs(spark, raw, tables)
    with folders.scratch():
        _build_tables(
            raw,
            warehouse,
            tables,
            _plan_buckets(input_dfs) if set(PER_CRASH_TABLES) <= set(tables) else None,
        )
    return warehouse


def load_from_files(
    input_dir: str, warehouse: Warehouse, tables: Collection[str] = FULL_LOAD_TABLES
) -> LoadResult:
    """Ingest the files in the ``FILE_KINDS`` subdirectories and load the warehouse from them.

    The ingested data is retained under ``ingest`` in the warehouse, along with the list of rejected
    files and the quarantined records. The daily counts are written as delivered to ``day_books``.
    """
    spark = warehouse.spark

    def open_files(kind: str) -> text_files.TextFiles:
        source_dir = folders.child(input_dir, kind)
        if not text_files.has_files(spark, source_dir):
            raise MissingInputError(f"There are no files in {source_dir}")
        return text_files.from_folder(spark, source_dir)

    files_by_kind = dict(
        zip(FILE_KINDS, map_concurrently(spark, open_files, FILE_KINDS))
    )
    with folders.scratch(), warehouse.writing():
        crashes, fatalities, daily_counts_df = run_concurrently(
            spark,
            lambda: deliveries.ingest_crashes(
                files_by_kind["crashes"], warehouse.path("ingest", "crashes")
            ),
            lambda: deliveries.ingest_fatalities(
                files_by_kind["fatalities"], warehouse.path("ingest", "fatalities")
            ),
            lambda: deliveries.daily_counts(files_by_kind["counts"]),
        )
        raw = raw_tables_from_frames(
            crashes=crashes.rows,
            fatalities=fatalities.rows,
            lga_report_lines=files_by_kind["lga_reports"].lines(),
            remoteness_report_lines=files_by_kind["remoteness_reports"].lines(),
        )
        load_result = load_warehouse(raw, warehouse, tables)
        warehouse.write("day_books", daily_counts_df.drop("iso_date"))
    return load_result


def collect_table_stats(
    warehouse: Warehouse, tables: Collection[str] = tuple(STAR_TABLES)
) -> DataFrame:
    """Read each table back from storage and return its row, null cell and distinct crash id counts."""

    def compute_stats(df: DataFrame) -> DataFrame:
        distinct_ids_sql = (
            "count(DISTINCT crash_id)" if "crash_id" in df.columns else "bigint(NULL)"
        )
        return df.agg(
            F.expr("count(*) AS row_count"),
            count_null_cells(df.columns).alias("null_cells"),
            F.expr(f"{distinct_ids_sql} AS distinct_crash_ids"),
        )

    dfs_by_name = warehouse.tables(tables)
    return union_labelled(
        {name: compute_stats(df) for name, df in dfs_by_name.items()}, "table_name"
    )
