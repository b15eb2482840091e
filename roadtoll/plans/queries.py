"""Entry points that run each warehouse job end to end on a directory of raw tables.

Each job uses a scratch warehouse in the shared work directory, loaded with only the tables it
needs. To run against a persistent warehouse, call the job directly or use the CLI.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.domain import DEATHS
from roadtoll.functions.calendar import iso_date
from roadtoll.plans import fact_tables, load, publish, repair
from roadtoll.plans.audit import audit_warehouse
from roadtoll.plans.places import conform_places
from roadtoll.plans.refresh import refresh_warehouse
from roadtoll.plans.validate import publish_validated
from roadtoll.quality.star_checks import AUDITED_TABLES, KEYED_DIMENSIONS
from roadtoll.schemas import STAR_TABLES
from roadtoll.session import map_concurrently, run_concurrently
from roadtoll.sources.raw import raw_tables_from_folder, read_raw
from roadtoll.warehouse import repairs
from roadtoll.warehouse.star import derive_star
from roadtoll.warehouse.store import Warehouse

_RUN_ID = "trial"

# Maps each source file type to the table that archives its raw lines.
_ARCHIVE_TABLES = {
    "crashes": "crash_file_lines",
    "fatalities": "fatality_file_lines",
    "counts": "count_file_lines",
    "lga_reports": "lga_report_lines",
    "remoteness_reports": "remoteness_report_lines",
}


def _create_empty_warehouse(
    spark: SparkSession, file_format: str = "parquet"
) -> Warehouse:
    return Warehouse(spark, folders.new_work_folder(spark, "warehouse"), file_format)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return size statistics for the nine persisted dimensions and the fact table."""
    warehouse = _create_empty_warehouse(spark)
    load.load_warehouse(raw_tables_from_folder(spark, data_dir), warehouse)
    return load.collect_table_stats(warehouse)


def keyed_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the keyed fact table with consecutive IDs, dimension keys and yearly totals."""
    warehouse = load.build_scratch_warehouse(
        spark, data_dir, fact_tables.KEYED_FACT_INPUTS
    )
    return fact_tables.build_keyed_fact(
        warehouse, read_raw(spark, data_dir, "state_populations")
    )


def fact_table_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the catalog table ``fact_table`` and return the integrity check results for its keys."""
    star = derive_star(spark, data_dir)
    location = folders.new_work_folder(spark, "facts")
    return fact_tables.recreate_fact_table(
        star, star.raw("state_populations"), location
    )


def analysis_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight standard reports from a single warehouse and return their summary."""
    warehouse = load.build_scratch_warehouse(spark, data_dir, publish.REPORT_INPUTS)
    season_labels = read_raw(spark, data_dir, "season_labels")
    return publish.publish_reports(
        warehouse, folders.new_work_folder(spark, "reports"), season_labels
    )


def association_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse's baskets and return the top ten association rules by lift."""
    warehouse = load.build_scratch_warehouse(spark, data_dir, publish.MINING_INPUTS)
    return publish.mine_warehouse(
        warehouse, folders.new_work_folder(spark, "mining")
    ).rules


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write data quality reports for a freshly loaded warehouse and return their summary metrics."""
    warehouse = load.build_scratch_warehouse(spark, data_dir, AUDITED_TABLES)
    return audit_warehouse(warehouse, folders.new_work_folder(spark, "audit"))[
        "summary"
    ]


def driver_age_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``dim_driver`` without age imputation, then repair and return it."""
    warehouse = _create_empty_warehouse(spark)
    warehouse.write("dim_driver", derive_star(spark, data_dir).unfilled_people)
    repair.repair_ages(warehouse, _RUN_ID)
    return repairs.with_age_flag(warehouse.stored("dim_driver"))


def location_missing_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``dim_location`` without filling missing area names, then profile, repair and return it."""
    star = derive_star(spark, data_dir)
    warehouse = _create_empty_warehouse(spark)
    unfilled_locations = star.unfilled_locations
    run_concurrently(
        spark,
        lambda: warehouse.write("dim_location", unfilled_locations),
        lambda: load.store_tables(
            star, warehouse, set(KEYED_DIMENSIONS) - {"dim_location"}
        ),
    )
    repair.repair_locations(warehouse, _RUN_ID)
    return warehouse.stored("dim_location")


def time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the times in ``dim_time`` and the dates in ``fact_monthly``, and return the repaired times."""
    warehouse = load.build_scratch_warehouse(
        spark, data_dir, ["dim_time", "fact_monthly"]
    )
    repair.repair_times(warehouse, _RUN_ID)
    return warehouse.stored("dim_time").select(
        "crash_id",
        "year",
        "month",
        "time",
        "time_was_bad",
        iso_date(F.col("date")).alias("iso_date"),
    )


def warehouse_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight stages of the resumable refresh and return its journal."""
    return refresh_warehouse(
        raw_tables_from_folder(spark, data_dir), _create_empty_warehouse(spark), _RUN_ID
    )


def validated_crash_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid crashes, quarantine invalid ones, and return both with any failure reasons."""
    result = publish_validated(
        raw_tables_from_folder(spark, data_dir),
        folders.new_work_folder(spark, "validated"),
    )
    output_columns = [
        "crash_id",
        "state",
        "year_month",
        "time",
        DEATHS,
        "victim_rows",
        "reasons",
        "is_published",
    ]
    return result.crashes.select(output_columns)


def place_names_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge spelling variants of area names in ``dim_location`` and return the locations with canonical names."""
    return conform_places(
        load.build_scratch_warehouse(spark, data_dir, ["dim_location"])
    )
