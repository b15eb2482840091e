"""Data quality audit of a persisted warehouse."""

from pyspark.sql import DataFrame

from roadtoll import folders
from roadtoll.operators.census import Census
from roadtoll.operators.cleaning import normalize_column_names
from roadtoll.quality import star_checks, validity
from roadtoll.session import run_concurrently
from roadtoll.sources.tables import write_tables
from roadtoll.warehouse.store import Warehouse


def audit_warehouse(warehouse: Warehouse, report_dir: str) -> dict[str, DataFrame]:
    """Write the data quality reports as tables under ``report_dir`` and return them by name.

    ``columns`` and ``tables`` profile each audited table. ``time_validity``, ``date_validity``,
    ``integrity`` and ``year_distribution`` hold the individual check results, and ``summary`` holds
    the key metrics. The reports share a single ``Census`` of the tables' value counts. If a table is
    missing, the audit fails before writing anything. The warehouse is not modified.
    """
    tables = warehouse.tables(star_checks.AUDITED_TABLES)
    relationships = [
        (dimension, star_checks.FACT) for dimension in star_checks.CRASH_DIMENSIONS
    ]
    with folders.scratch():
        census = Census(tables, warehouse.buckets("dim_time"))
        year_counts_df, time_counts_df = (
            census.distribution("dim_time", column) for column in ("year", "time")
        )
        checks = {
            "time_validity": validity.summarize_time_faults_from_counts(
                year_counts_df, time_counts_df
            ),
            "date_validity": validity.validate_date_column(
                normalize_column_names(warehouse.untyped("dim_time")), "date"
            ),
            "integrity": star_checks.find_orphan_crash_ids(
                census.holders("crash_id"), tables, relationships
            ),
            "year_distribution": census.distribution(star_checks.FACT, "year")
            .dropna()
            .orderBy("year"),
        }
        profiles, check_results = run_concurrently(
            warehouse.spark,
            lambda: write_tables(
                {
                    "columns": census.columns,
                    "tables": census.table_profiles("crash_id"),
                },
                report_dir,
            ),
            lambda: write_tables(checks, report_dir),
        )
        reports = profiles | check_results
        summary_df = star_checks.build_audit_summary(
            census, reports["tables"], reports["time_validity"]
        )
        return reports | write_tables({"summary": summary_df}, report_dir)
