"""Reconciliation checks that find inconsistent records.

Two sources are reconciled with a union and a single aggregation. This does the work of a full
outer join in one shuffle and avoids skew from hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import DEATHS
from roadtoll.functions.crash import (
    state_from_crash_id,
    year_from_crash_id,
    in_reporting_period,
)
from roadtoll.functions.text import literal, quoted
from roadtoll.operators.joins import lookup_join
from roadtoll.warehouse.staging import clean_rows

# File name suffixes of the two daily count files in each delivery.
CRASH_COUNTS_SUFFIX = "_crash_counts.csv"
FATALITY_COUNTS_SUFFIX = "_fatality_counts.csv"


def find_conflicting_versions(cleaned_crashes: DataFrame) -> DataFrame:
    """Return crash IDs with conflicting rows and the columns that differ.

    Duplicate IDs are rare, so they are found from the ID column first and only their rows are compared.
    """
    crashes = cleaned_crashes.filter("crash_id IS NOT NULL")
    duplicate_ids = (
        crashes.groupBy("crash_id").count().filter("count > 1").select("crash_id")
    )
    versions = (
        lookup_join(crashes, duplicate_ids, ["crash_id"], "left_semi")
        .groupBy(crashes.columns)
        .count()
    )
    column_diff_sql = ", ".join(
        f"""if(min({quoted(name)}) != max({quoted(name)}) OR count({quoted(name)}) NOT IN (0, count(*)),
               {literal(name)}, NULL)"""
        for name in sorted(set(crashes.columns) - {"crash_id"})
    )
    version_summary = versions.groupBy("crash_id").agg(
        F.count("*").alias("version_count"),
        F.sum("count").alias("row_count"),
        F.expr(f"array_compact(array({column_diff_sql})) AS differing_columns"),
    )
    return version_summary.filter("version_count > 1")


def find_id_mismatches(cleaned_crashes: DataFrame) -> DataFrame:
    """Return records whose year or state does not match the value encoded in their crash ID."""
    decoded_columns = {
        "id_year": year_from_crash_id(F.col("crash_id")),
        "id_state": state_from_crash_id(F.col("crash_id")),
    }
    return (
        cleaned_crashes.select("crash_id", "year", "state")
        .filter("crash_id IS NOT NULL")
        .withColumns(decoded_columns)
        .selectExpr(
            "*",
            "(id_year = year) IS TRUE AS year_agrees",
            "(id_state = upper(state)) IS TRUE AS state_agrees",
        )
        .filter("NOT (year_agrees AND state_agrees)")
        .distinct()
    )


def find_victim_count_mismatches(
    cleaned_crashes: DataFrame, cleaned_fatalities: DataFrame
) -> DataFrame:
    """Return crash IDs whose stated fatality count and victim records disagree, with the type of mismatch."""
    crash_rows = cleaned_crashes.selectExpr(
        "crash_id", f"{DEATHS} AS deaths", "false AS is_victim"
    )
    victim_rows = cleaned_fatalities.selectExpr(
        "crash_id", "NULL AS deaths", "true AS is_victim"
    )
    finding_sql = """CASE WHEN crash_rows = 0 THEN 'no_crash'
                      WHEN victim_rows = 0 THEN 'no_victims'
                      WHEN stated_fatalities IS NULL THEN 'count_unknown'
                      WHEN victim_rows < stated_fatalities THEN 'fewer_victims'
                      WHEN victim_rows > stated_fatalities THEN 'more_victims' END"""
    return (
        crash_rows.union(victim_rows)
        .filter("crash_id IS NOT NULL")
        .groupBy("crash_id")
        .agg(
            F.expr("max(deaths) AS stated_fatalities"),
            F.expr("count_if(is_victim) AS victim_rows"),
            F.expr("count_if(NOT is_victim) AS crash_rows"),
        )
        .selectExpr(
            "crash_id", "stated_fatalities", "victim_rows", f"{finding_sql} AS finding"
        )
        .filter("finding IS NOT NULL")
    )


def reconcile_delivery_totals(
    crash_rows: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Compare crash and fatality totals from the crash records and daily count files, by delivery and year."""
    delivery = F.substring_index("file_name", "_", 1).alias("delivery")
    listed_counts = (
        clean_rows(crash_rows)
        .distinct()
        .select(
            delivery,
            "year",
            F.lit(1).alias("listed_crashes"),
            F.col(DEATHS).alias("listed_fatalities"),
        )
    )
    suffix_by_metric = {
        "reported_crashes": CRASH_COUNTS_SUFFIX,
        "reported_fatalities": FATALITY_COUNTS_SUFFIX,
    }
    reported_counts = daily_counts.select(
        delivery,
        F.substring("iso_date", 1, 4).cast("int").alias("year"),
        *[
            F.when(F.col("file_name").endswith(suffix), F.col("reported_count")).alias(
                metric
            )
            for metric, suffix in suffix_by_metric.items()
        ],
    )
    metrics = ["listed_crashes", "listed_fatalities", *suffix_by_metric]
    totals_match_sql = (
        "listed_crashes = reported_crashes AND listed_fatalities = reported_fatalities"
    )
    return (
        listed_counts.unionByName(
            reported_counts.filter(in_reporting_period(F.col("year"))),
            allowMissingColumns=True,
        )
        .groupBy("delivery", "year")
        .agg(*[F.zeroifnull(F.sum(metric)).alias(metric) for metric in metrics])
        .withColumn("agrees", F.expr(totals_match_sql))
    )
