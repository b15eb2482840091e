"""Data quality repairs for warehouse tables.

A repair preserves every row and column, and adds a flag that marks the rows it changed. Repairs are
idempotent: rerunning one changes neither values nor flags. Input columns may be typed or all strings;
any value that a repair doesn't fix is preserved exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import LGA, SA4, UNKNOWN
from roadtoll.functions.calendar import iso_date
from roadtoll.functions.clock import is_malformed_time, repair_time
from roadtoll.functions.text import cast_or_fail
from roadtoll.operators.imputation import impute_group_median
from roadtoll.operators.joins import shuffle_join
from roadtoll.warehouse.dimensions import PERSON_COLUMNS, fill_place_names


def _with_fault_flags(table: DataFrame, **faults: Column) -> DataFrame:
    flags = {
        flag: condition | F.col(flag) if flag in table.columns else condition
        for flag, condition in faults.items()
    }
    return table.withColumns(flags)


def _known_age() -> Column:
    return F.nanvl(cast_or_fail("age", "double"), F.lit(None))


def with_age_flag(people: DataFrame) -> DataFrame:
    """Add ``age_was_null``, which is true where the age is missing or was imputed by an earlier repair."""
    return _with_fault_flags(people, age_was_null=F.isnull(_known_age()))


def fill_ages(people: DataFrame) -> DataFrame:
    """Impute missing ages with age-group medians. Unlike in the load, ``-9`` is treated as a regular group."""
    parsed_df = with_age_flag(people).withColumn("_age", _known_age())
    imputed_df = impute_group_median(parsed_df, "_age", "age_group", [UNKNOWN])
    imputed_age = (
        F.col("_age").cast("string")
        if ("age", "string") in people.dtypes
        else F.col("_age")
    )
    return imputed_df.withColumn("age", F.nvl2(_known_age(), "age", imputed_age)).drop(
        "_age"
    )


def fill_places(locations: DataFrame) -> DataFrame:
    """Fill missing statistical and local government area names with ``Unknown``."""
    return fill_place_names(
        _with_fault_flags(locations, sa4_filled=F.isnull(SA4), lga_filled=F.isnull(LGA))
    )


def fix_times(times: DataFrame) -> DataFrame:
    """Set malformed ``time`` values to midnight."""
    flagged_df = _with_fault_flags(times, time_was_bad=is_malformed_time(F.col("time")))
    return flagged_df.withColumn("time", repair_time(F.col("time")))


def standardise_dates(facts: DataFrame) -> DataFrame:
    """Format the ``date`` column as YYYY-MM-DD, leaving unparseable dates unchanged."""
    return facts.withColumn(
        "date", F.coalesce(iso_date(F.col("date")), F.col("date").cast("string"))
    )


def apply_matching_repairs(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Apply to the incoming ``rows`` each row-level repair whose flag column exists in ``table``."""
    for flag, repair in {"time_was_bad": fix_times, "sa4_filled": fill_places}.items():
        if flag in table.columns:
            rows = repair(rows)
    return rows


def flag_filled_ages(people: DataFrame, source_people: DataFrame) -> DataFrame:
    """Add ``age_was_null``, which is true for people who never appear in the source with their current age."""
    person_key = F.struct(*PERSON_COLUMNS).alias("person")
    known_age_df = (
        source_people.filter("age IS NOT NULL")
        .select(person_key, F.lit(False).alias("age_was_null"))
        .distinct()
    )
    return (
        shuffle_join(people.select("*", person_key), known_age_df, ["person"], "left")
        .drop("person")
        .fillna(True)
    )
