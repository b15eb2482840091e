"""Clean raw crash and victim rows, and count rejected rows by reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import MISSING_CODE
from roadtoll.functions.calendar import month_start
from roadtoll.functions.clock import normalize_time
from roadtoll.functions.crash import in_reporting_period
from roadtoll.functions.text import parse_whole_number
from roadtoll.operators.cleaning import sentinel_to_null
from roadtoll.operators.joins import JoinFunction, shuffle_join, skew_safe_join
from roadtoll.operators.unions import union_labelled
from roadtoll.sources.buckets import Buckets


def decode(rows: DataFrame) -> DataFrame:
    """Parse the year as an integer and replace the missing-value sentinel with null in numeric columns.

    ``update_id`` is skipped: every notice has an ID, so the sentinel is an ordinary value there.
    """
    year = parse_whole_number(F.col("year")).try_cast("int")
    return sentinel_to_null(
        rows.withColumn("year", year), MISSING_CODE, skip=["update_id"]
    )


def clean_rows(rows: DataFrame) -> DataFrame:
    """Decode the rows and filter to the reporting period. Rows without a parseable year are dropped."""
    return decode(rows).filter(in_reporting_period(F.col("year")))


def clean_and_repartition(rows: DataFrame) -> DataFrame:
    """Apply ``clean_rows`` and repartition into bounded-size partitions for deduplication.

    A scan partition can hold millions of highly compressed rows, and deduplicating it would keep them all in memory.
    Rows are partitioned on all columns unless there is a hot key, whose rows might all be identical.
    """
    buckets = Buckets.plan([decode(rows)], "crash_id")
    cleaned_df = clean_rows(rows)
    return (
        buckets.gather(cleaned_df)
        if buckets.hot_keys
        else cleaned_df.repartition(buckets.count, *cleaned_df.columns)
    )


def stage_crashes(cleaned_crashes: DataFrame) -> DataFrame:
    """Normalise ``time`` in the cleaned crashes, and set ``date`` to the first day of the month."""
    return cleaned_crashes.withColumns(
        {
            "time": normalize_time(F.col("time")),
            "date": month_start(F.col("year"), F.col("month")),
        }
    )


def stage_victims(
    cleaned_fatalities: DataFrame,
    cleaned_crashes: DataFrame,
    join: JoinFunction = skew_safe_join,
) -> DataFrame:
    """Return the cleaned victim rows that match a cleaned crash.

    An inner join on distinct IDs stands in for a semi-join. Spark would push a semi-join below an
    aggregation of the victims, shuffling a hot key before it is pre-aggregated.
    A plain ``shuffle_join`` is for tables without hot keys. There, a semi-join avoids holding a set of IDs in each task.
    """
    valid_crash_ids = cleaned_crashes.select("crash_id")
    if join is shuffle_join:
        return join(cleaned_fatalities, valid_crash_ids, ["crash_id"], "left_semi")
    return join(cleaned_fatalities, valid_crash_ids.distinct(), ["crash_id"], "inner")


def _year_rejection_reason() -> Column:
    year = parse_whole_number(F.col("year"))
    is_invalid = year.isNull() | (year == MISSING_CODE)
    return F.when(is_invalid, "bad_year").when(
        ~in_reporting_period(year), "out_of_range"
    )


def _count_outcomes(
    counts_df: DataFrame, outcome: Column, outcome_names: list[str]
) -> DataFrame:
    count_exprs = [
        F.expr(f"coalesce(sum(if(outcome = '{name}', count, 0)), 0) AS {name}")
        for name in outcome_names
    ]
    return (
        counts_df.withColumn("outcome", outcome)
        .agg(*count_exprs)
        .unpivot([], outcome_names, "outcome", "row_count")
    )


def count_staging_outcomes(crashes: DataFrame, fatalities: DataFrame) -> DataFrame:
    """Count the raw rows of each table that staging keeps, and those it rejects for each reason."""
    rejection_reason = _year_rejection_reason().alias("fault")
    valid_crash_ids = (
        clean_rows(crashes).select("crash_id", F.lit("kept").alias("kept")).distinct()
    )

    # Pre-aggregating leaves at most three rows per crash ID, which avoids skew in the join.
    victim_counts = shuffle_join(
        fatalities.groupBy("crash_id", rejection_reason).count(),
        valid_crash_ids,
        ["crash_id"],
        "left",
    )
    counts_by_table = {
        "crashes": _count_outcomes(
            crashes.groupBy(rejection_reason).count(),
            F.coalesce("fault", F.lit("kept")),
            ["bad_year", "out_of_range", "kept"],
        ),
        "fatalities": _count_outcomes(
            victim_counts,
            F.coalesce("fault", "kept", F.lit("no_crash")),
            ["bad_year", "out_of_range", "no_crash", "kept"],
        ),
    }
    return union_labelled(counts_by_table, "table_name")
