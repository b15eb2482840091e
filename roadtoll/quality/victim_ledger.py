"""Row-level reconciliation of victim records with their crashes, to find year and location mismatches.

Reporting offices re-enter a crash's year and location on each victim record. The output keeps every victim
record, so unlike the other reconciliations this one cannot pre-aggregate by crash id before the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import LGA
from roadtoll.operators.consensus import consensus
from roadtoll.operators.hot_keys import salted_full_join
from roadtoll.warehouse.dimensions import PERSON_COLUMNS

# Columns present in both tables, mapped to their output aliases.
SHARED_COLUMN_ALIASES = {"year": "year", "state": "state", LGA: "lga"}


def _alias_shared_columns(prefix: str) -> list[str]:
    return [
        f"{column} AS {prefix}_{alias}"
        for column, alias in SHARED_COLUMN_ALIASES.items()
    ]


def reconcile_victims_with_crashes(
    cleaned_crashes_df: DataFrame, cleaned_fatalities_df: DataFrame
) -> DataFrame:
    """Return one row per victim record, including duplicates, and one per crash id that has no victims.

    ``finding`` is ``no_crash``, ``no_victims``, ``differs`` or ``agrees``, and ``differing`` lists the
    mismatched columns. Strings are compared exactly. Nulls never count as mismatches, nor do values
    that conflict between versions of the same crash. Victims with a null crash id are reported as
    ``no_crash``, and crashes with a null id are dropped.
    """
    victims_df = cleaned_fatalities_df.selectExpr(
        *PERSON_COLUMNS, *_alias_shared_columns("victim"), "true AS is_victim"
    )
    crash_versions_df = cleaned_crashes_df.filter("crash_id IS NOT NULL").selectExpr(
        "crash_id", *_alias_shared_columns("crash")
    )
    mismatch_exprs = [
        F.when(F.col(f"victim_{alias}") != F.col(f"crash_{alias}"), alias)
        for alias in SHARED_COLUMN_ALIASES.values()
    ]
    finding_sql = """CASE WHEN disputed IS NULL THEN 'no_crash'
                      WHEN is_victim IS NULL THEN 'no_victims'
                      WHEN size(differing) > 0 THEN 'differs'
                      ELSE 'agrees' END"""
    return (
        salted_full_join(
            victims_df, consensus(crash_versions_df, "crash_id", "disputed"), "crash_id"
        )
        .withColumn("differing", F.array_compact(F.array(*mismatch_exprs)))
        .withColumn("finding", F.expr(finding_sql))
        .drop("is_victim", "disputed")
    )
