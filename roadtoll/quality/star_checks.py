"""Warehouse-wide data quality checks."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import FIRST_YEAR, LAST_YEAR, MISSING_CODE
from roadtoll.operators.census import Census
from roadtoll.operators.integrity import report_orphan_keys
from roadtoll.operators.profiling import profile_table
from roadtoll.operators.unions import union_all, union_labelled

FACT = "fact_monthly"

# Dimensions that must have a row for every crash in the fact table.
CRASH_DIMENSIONS = ("dim_location", "dim_vehicle", "dim_time", "dim_crash_type")

# The dimensions that have a crash id, and all the tables that an audit profiles.
KEYED_DIMENSIONS = (*CRASH_DIMENSIONS, "dim_road_condition", "dim_driver")
AUDITED_TABLES = (*KEYED_DIMENSIONS, FACT, "dim_population")

NUM_TOP_STATES = 3


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, duplicate crash ids, duplicate rows and null cells in each table."""
    profiles = {
        name: profile_table(df, "crash_id" if "crash_id" in df.columns else None)
        for name, df in tables.items()
    }
    return union_labelled(profiles, "table_name")


def find_orphan_crash_ids(
    key_presence_df: DataFrame,
    table_names: Iterable[str],
    relations: list[tuple[str, str]],
) -> DataFrame:
    """Report the crash ids in each child table that are absent from its parent, ignoring ``MISSING_CODE``.

    ``key_presence_df`` records which tables contain each id, and comes from ``build_key_presence`` or a ``Census``.
    """
    return report_orphan_keys(
        key_presence_df.filter(F.col("crash_id") != MISSING_CODE),
        table_names,
        relations,
    )


def check_year_coverage(
    cleaned_crashes_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Compare staged and fact row counts for every year of the reporting period.

    ``finding`` is ``missing`` for a year with no staged rows. It is ``repeated`` for a year with at
    least 1.5 times as many staged rows as fact rows, which suggests a duplicate delivery.
    """
    years_df = facts_df.sparkSession.range(
        FIRST_YEAR, LAST_YEAR + 1, numPartitions=1
    ).selectExpr("int(id) AS year")
    sources = {
        "calendar": years_df,
        "staged": cleaned_crashes_df.select("year"),
        "fact": facts_df.select("year"),
    }
    count_exprs = [
        F.count_if(F.col("source") == source).alias(f"{source}_rows")
        for source in ("staged", "fact")
    ]
    finding_sql = "CASE WHEN staged_rows = 0 THEN 'missing' WHEN 2 * staged_rows >= 3 * fact_rows THEN 'repeated' END"
    counts_df = union_labelled(sources, "source").groupBy("year").agg(*count_exprs)
    return counts_df.withColumn("finding", F.expr(finding_sql)).orderBy("year")


def build_audit_summary(
    census: Census, profiles_df: DataFrame, time_faults_df: DataFrame
) -> DataFrame:
    """Return an audit's headline metrics as ``metric``, ``subject``, ``amount`` and ``pct``.

    ``profiles_df`` holds the table profiles from ``census``, and ``time_faults_df`` holds the
    fault summary of the time dimension.
    """

    def select_metric(
        df: DataFrame,
        metric: str,
        subject_sql: str,
        amount_sql: str,
        pct_sql: str = "NULL",
    ) -> DataFrame:
        return df.selectExpr(
            f"'{metric}' AS metric",
            f"string({subject_sql}) AS subject",
            f"{amount_sql} AS amount",
            f"double({pct_sql}) AS pct",
        )

    row_counts_df = profiles_df.filter(F.col("table_name").isin(FACT, "dim_driver"))
    null_counts_df = profiles_df.filter(
        F.col("table_name").isin(FACT, *KEYED_DIMENSIONS)
    )
    return union_all(
        [
            select_metric(row_counts_df, "total_rows", "table_name", "row_count"),
            select_metric(
                null_counts_df,
                "null_cells",
                "table_name",
                "null_cells",
                "null_cell_pct",
            ),
            select_metric(
                time_faults_df, "years_out_of_range", "'dim_time'", "years_out_of_range"
            ),
            select_metric(time_faults_df, "bad_times", "'dim_time'", "bad_times"),
            select_metric(
                census.distribution(FACT, "year").dropna(),
                "rows_in_year",
                "year",
                "row_count",
            ),
            select_metric(
                census.top_values(FACT, "state", NUM_TOP_STATES),
                "top_state",
                "state",
                "row_count",
            ),
            select_metric(
                census.top_values(FACT, "year", 1), "busiest_year", "year", "row_count"
            ),
            select_metric(
                census.top_values(FACT, "month", 1),
                "busiest_month",
                "month",
                "row_count",
            ),
        ]
    )
