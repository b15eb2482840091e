"""Data quality reports for a directory of raw tables and the warehouse tables derived from them."""

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roadtoll import folders
from roadtoll.domain import DEATHS, LGA, MISSING_CODE
from roadtoll.functions.ratios import percentage
from roadtoll.ingest import population_reports
from roadtoll.operators import profiling, sketches
from roadtoll.operators.cleaning import columns_of_type, sentinel_to_null
from roadtoll.operators.hot_keys import find_heavy_hitters
from roadtoll.operators.integrity import check_references
from roadtoll.operators.key_sets import except_keys
from roadtoll.operators.lineage import checkpoint, materialize
from roadtoll.operators.unions import union_all, union_labelled
from roadtoll.plans.load import build_scratch_warehouse
from roadtoll.quality import (
    age_gaps,
    location_gaps,
    reconciliation,
    repair_checks,
    star_checks,
    validity,
)
from roadtoll.quality.area_matches import compare_match_rules
from roadtoll.quality.table_report import build_table_report
from roadtoll.quality.victim_ledger import reconcile_victims_with_crashes
from roadtoll.session import map_concurrently, run_concurrently
from roadtoll.sources.raw import read_raw
from roadtoll.sources.tables import write_table
from roadtoll.warehouse import repairs
from roadtoll.warehouse.dimensions import distinct_lga_names
from roadtoll.warehouse.star import derive_star

_PROFILED_TABLES = ("crashes", "fatalities")

# A key with 1/400 of the rows fills half an average partition at Spark's default of 200 shuffle partitions.
HOT_KEY_SHARE_DIVISOR = 400


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in _PROFILED_TABLES}


def _profile_raw_tables(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    profiles = {
        name: profile_fn(table)
        for name, table in _read_raw_tables(spark, data_dir).items()
    }
    return union_labelled(profiles, "table_name")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw columns by null count, counting the missing-value sentinel separately."""
    return _profile_raw_tables(
        spark, data_dir, lambda table: profiling.null_counts(table, MISSING_CODE)
    )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate crash IDs and exact duplicate rows in the raw tables."""
    counts = _profile_raw_tables(
        spark, data_dir, lambda table: profiling.profile_table(table, "crash_id")
    )
    stack_expr = "stack(2, 'crash_id', duplicate_keys, 'all columns', duplicate_rows)"
    return counts.selectExpr(
        "*", f"{stack_expr} AS (checked_columns, duplicate_count)"
    ).select(
        "table_name",
        "checked_columns",
        F.col("row_count").alias("total_rows"),
        "duplicate_count",
        percentage(F.col("duplicate_count"), F.col("row_count")).alias("duplicate_pct"),
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column in a single scan using compact sketches."""
    return _profile_raw_tables(spark, data_dir, sketches.estimate_distinct)


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles for every raw numeric column, including IDs."""

    def estimate_numeric_percentiles(table: DataFrame) -> DataFrame:
        numeric_df = sentinel_to_null(
            table.select(columns_of_type(table, NumericType)), MISSING_CODE
        )
        return sketches.estimate_percentiles(numeric_df, [5, 25, 50, 75, 95])

    return _profile_raw_tables(spark, data_dir, estimate_numeric_percentiles)


def approx_distinct_crash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up victim counts and distinct crash estimates by year, age group and gender from persisted sketches."""
    hierarchy = ["year", "age_group", "gender"]
    crash_sketches = sketches.build_distinct_sketches(
        derive_star(spark, data_dir).victims, hierarchy, "crash_id"
    )
    stored_sketches = write_table(
        crash_sketches, folders.new_work_folder(spark, "sketches")
    )
    return sketches.roll_up_distinct(stored_sketches, hierarchy).withColumnsRenamed(
        {"row_count": "victim_count", "distinct_estimate": "crash_estimate"}
    )


def _load_audited_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the audited tables with bucketing, so each task profiles one bucket regardless of table size."""
    return build_scratch_warehouse(spark, data_dir, star_checks.AUDITED_TABLES).tables(
        star_checks.AUDITED_TABLES
    )


def warehouse_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicate keys, duplicate rows and null values in each audited warehouse table."""
    return star_checks.summarize_tables(_load_audited_tables(spark, data_dir))


def fact_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's size, duplicates, nulls and column profiles, one metric per row."""
    return build_table_report(
        materialize(derive_star(spark, data_dir).table("fact_monthly")), "crash_id"
    )


def year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every year's staged rows beside its fact rows, which shows a year delivered twice or not at all."""
    star = derive_star(spark, data_dir)
    return star_checks.check_year_coverage(
        star.cleaned_crashes, star.table("fact_monthly")
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of missing location fields."""
    return location_gaps.count_location_null_patterns(
        derive_star(spark, data_dir).unfilled_locations
    )


def missing_sa4_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows missing the statistical area (SA4), by state and by remoteness area."""
    return location_gaps.count_missing_sa4_by_group(
        derive_star(spark, data_dir).unfilled_locations
    )


def missing_both_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of crash locations missing both the SA4 and LGA names."""
    return location_gaps.count_missing_both_areas(
        derive_star(spark, data_dir).unfilled_locations
    )


def age_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age group's median victim age and the value used to impute its missing ages."""
    return age_gaps.medians_by_age_group(derive_star(spark, data_dir).unfilled_people)


def missing_age_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five victims with a missing age, for inspection before a repair."""
    return age_gaps.sample_missing_ages(derive_star(spark, data_dir).unfilled_people)


def _select_crash_ids(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        name: table.select("crash_id").filter(F.col("crash_id") != MISSING_CODE)
        for name, table in tables.items()
    }


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for orphaned crash IDs: facts missing from a dimension, and victims with no matching crash."""
    parent_tables = [*star_checks.CRASH_DIMENSIONS, "dim_driver"]
    table_names = [*parent_tables, star_checks.FACT]

    def check_warehouse_tables() -> DataFrame:
        ids = _select_crash_ids(
            build_scratch_warehouse(spark, data_dir, table_names).tables(table_names)
        )
        return check_references(
            ids, "crash_id", [(parent, star_checks.FACT) for parent in parent_tables]
        )

    def check_raw_tables() -> DataFrame:
        ids = _select_crash_ids(_read_raw_tables(spark, data_dir))
        return checkpoint(
            check_references(ids, "crash_id", [("crashes", "fatalities")])
        )

    return union_all(run_concurrently(spark, check_warehouse_tables, check_raw_tables))


def unmatched_crash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List crash IDs found in only one of the two raw tables, for follow-up with the reporting offices.

    ``missing_from`` names the table that lacks the ID.
    """
    ids = _select_crash_ids(_read_raw_tables(spark, data_dir))
    unmatched_ids = map_concurrently(
        spark, lambda pair: except_keys(*pair, "crash_id"), permutations(ids.values())
    )
    return union_labelled(dict(zip(reversed(ids), unmatched_ids)), "missing_from")


def time_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize out-of-range years and malformed times in the raw crashes and the loaded ``dim_time``."""
    star = derive_star(spark, data_dir)
    tables = {"crashes": star.raw("crashes"), "dim_time": star.table("dim_time")}
    return union_labelled(
        {name: validity.summarize_time_faults(df) for name, df in tables.items()},
        "table_name",
    )


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the age, location and time repairs and compare fault counts before and after each."""
    star = derive_star(spark, data_dir)
    victims = materialize(star.unfilled_people)
    locations = star.unfilled_locations
    times = star.table("dim_time")
    dry_runs = {
        "driver_age_repair": (
            victims,
            repairs.fill_ages(victims),
            repair_checks.age_fault_rules(),
        ),
        "location_missing_repair": (
            locations,
            repairs.fill_places(locations),
            repair_checks.place_fault_rules(),
        ),
        "time_repair": (
            times,
            repairs.fix_times(times),
            repair_checks.time_fault_rules(),
        ),
    }
    comparisons = {
        name: repair_checks.compare(*dry_run) for name, dry_run in dry_runs.items()
    }
    return union_labelled(comparisons, "repair_name")


def conflicting_crash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crash IDs with conflicting versions and the columns that differ."""
    return reconciliation.find_conflicting_versions(
        derive_star(spark, data_dir).cleaned_crashes
    )


def crash_id_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose year or state does not match the value encoded in their crash ID."""
    return reconciliation.find_id_mismatches(
        derive_star(spark, data_dir).cleaned_crashes
    )


def victim_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crashes whose stated fatality count differs from their number of victim records."""
    star = derive_star(spark, data_dir)
    return reconciliation.find_victim_count_mismatches(
        star.cleaned_crashes, star.cleaned_fatalities
    )


def victim_crash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each victim with its crash's year and location and any mismatches, plus crashes with no victims."""
    star = derive_star(spark, data_dir)
    return reconcile_victims_with_crashes(star.cleaned_crashes, star.cleaned_fatalities)


def hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the crash IDs, states and LGAs frequent enough in a raw table to cause join skew."""
    tables = {
        name: read_raw(spark, data_dir, name)
        for name in (*_PROFILED_TABLES, "crash_updates")
    }
    hot_keys = {
        name: find_heavy_hitters(
            table, ["crash_id", "state", LGA], HOT_KEY_SHARE_DIVISOR
        )
        for name, table in tables.items()
    }
    return union_labelled(hot_keys, "table_name")


def lga_pattern_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regex and literal matching of LGA names against the population report."""
    star = derive_star(spark, data_dir)
    report = population_reports.lga_populations(star.raw("lga_report_lines"))
    return compare_match_rules(distinct_lga_names(star.cleaned_crashes), report)
