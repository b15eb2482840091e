"""Ingestion jobs for source files and reports stored in a data folder as tables of text lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadtoll import folders, schemas
from roadtoll.ingest import population_reports
from roadtoll.ingest.layouts import describe_columns
from roadtoll.operators.unions import union_labelled
from roadtoll.session import map_concurrently
from roadtoll.sources.raw import read_raw
from roadtoll.sources.tables import read_csv, write_csv, write_table

# The expected schema and optional columns for each archive's files.
_ARCHIVE_SCHEMAS = {
    "crash_file_lines": (schemas.CRASHES, schemas.OPTIONAL_COLUMNS["crashes"]),
    "fatality_file_lines": (schemas.VICTIMS, ()),
}


def _union_archive_reports(
    spark: SparkSession, build_report: Callable[[str], DataFrame]
) -> DataFrame:
    return union_labelled(
        dict(
            zip(
                _ARCHIVE_SCHEMAS,
                map_concurrently(spark, build_report, _ARCHIVE_SCHEMAS),
            )
        ),
        "table_name",
    )


def lga_population_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract areas and their populations from the local government area reports."""
    return population_reports.lga_populations(
        read_raw(spark, data_dir, "lga_report_lines")
    )


def remoteness_population_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract population by state and remoteness category from reports with per-state sections."""
    lines_df = read_raw(spark, data_dir, "remoteness_report_lines")
    return population_reports.extract_remoteness_populations(lines_df)


def crash_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw crashes as CSV for other tools, then read the export back."""
    crashes_df = read_raw(spark, data_dir, "crashes")
    export_path = folders.child(folders.new_work_folder(spark, "export"), "crashes")
    write_csv(crashes_df, export_path)
    return read_csv(spark, export_path, crashes_df.schema)
