"""Validate crashes on write, publishing valid records and quarantining the rest."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.functions.calendar import year_month
from roadtoll.functions.clock import is_malformed_time
from roadtoll.operators.joins import skew_safe_join
from roadtoll.operators.lineage import materialize
from roadtoll.schemas import VICTIMS
from roadtoll.sources.raw import RawTables
from roadtoll.sources.tables import write_table
from roadtoll.warehouse.staging import clean_rows, stage_crashes

_PUBLISHED_COLUMN = "is_published"


@dataclass(frozen=True)
class ValidationResult:
    """The persisted ``crashes`` and ``victims``, with the count of failed crashes per check in ``failures``.

    ``crashes`` and ``victims`` are partitioned by ``is_published``, so published and quarantined rows
    can be read as separate tables. The ``reasons`` column lists the checks each crash failed.
    """

    crashes: DataFrame
    victims: DataFrame
    failures: DataFrame


def _failure_conditions() -> dict[str, Column]:
    return {
        "no_id": F.isnull("crash_id"),
        "conflicting_id": F.col("versions") > 1,
        "bad_date": F.isnull("year_month"),
        "bad_time": is_malformed_time(F.col("time")),
        "no_victims": F.col("victim_rows") == 0,
    }


def _validate_crashes(crashes: DataFrame, victims: DataFrame) -> DataFrame:
    ids = crashes.selectExpr("crash_id", "false AS is_victim").union(
        victims.selectExpr("crash_id", "true")
    )
    id_counts = ids.groupBy("crash_id").agg(
        F.expr("count_if(NOT is_victim) AS versions"),
        F.expr("count_if(is_victim) AS victim_rows"),
    )
    reasons = F.array_compact(
        F.array(
            *[
                F.when(condition, name)
                for name, condition in _failure_conditions().items()
            ]
        )
    )
    return (
        skew_safe_join(crashes, id_counts, ["crash_id"])
        .fillna(0, "victim_rows")
        .withColumn("year_month", year_month(F.col("year"), F.col("month")))
        .withColumns({"reasons": reasons, _PUBLISHED_COLUMN: F.size(reasons) == 0})
        .drop("versions")
    )


def publish_validated(raw: RawTables, output_dir: str) -> ValidationResult:
    """Validate and write the deduplicated staged crashes and their victims, overwriting previous output.

    No values are repaired. All conflicting versions of a crash ID fail validation, so no ID is
    published twice. Victims inherit the publication status of their crash.
    """
    staged = stage_crashes(clean_rows(raw("crashes")))
    victims = clean_rows(raw("fatalities")).select(*VICTIMS)
    with folders.scratch():
        flagged_crashes = _validate_crashes(materialize(staged.distinct()), victims)
        crashes = write_table(
            flagged_crashes, folders.child(output_dir, "crashes"), [_PUBLISHED_COLUMN]
        )

    flagged_victims = skew_safe_join(
        victims,
        crashes.select("crash_id", _PUBLISHED_COLUMN).distinct(),
        ["crash_id"],
        "inner",
    )
    failure_counts = [
        F.count_if(F.array_contains("reasons", name)).alias(name)
        for name in _failure_conditions()
    ]
    failures = (
        crashes.filter(~F.col(_PUBLISHED_COLUMN))
        .agg(*failure_counts)
        .unpivot([], None, "reason", "crash_count")
    )
    return ValidationResult(
        crashes,
        write_table(
            flagged_victims, folders.child(output_dir, "victims"), [_PUBLISHED_COLUMN]
        ),
        write_table(failures, folders.child(output_dir, "failures")),
    )
