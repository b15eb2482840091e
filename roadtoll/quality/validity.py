"""Validity checks for years, times and dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from roadtoll.domain import MISSING_CODE
from roadtoll.functions.calendar import parse_date
from roadtoll.functions.clock import is_malformed_time
from roadtoll.functions.crash import in_reporting_period
from roadtoll.functions.text import parse_whole_number
from roadtoll.operators.lineage import measure

MAX_EXAMPLES = 5


def _is_out_of_range(year: Column) -> Column:
    parsed_year = parse_whole_number(year.cast("string"))
    return ~in_reporting_period(parsed_year) & (parsed_year != MISSING_CODE)


def _count_rows_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("row_count"))))


def summarize_time_faults(rows: DataFrame) -> DataFrame:
    """Return a one-row summary of out-of-range years and malformed times, with examples of the latter.

    Missing or unparseable years do not count as out of range. Rows are pre-aggregated by year and
    time, so each distinct pair is validated only once.
    """
    value_counts_df = measure(
        rows.groupBy("year", "time").agg(F.count("*").alias("row_count"))
    ).frame
    return summarize_time_faults_from_counts(value_counts_df, value_counts_df)


def summarize_time_faults_from_counts(
    year_counts_df: DataFrame, time_counts_df: DataFrame
) -> DataFrame:
    """Compute the ``summarize_time_faults`` result from a pre-aggregated ``row_count`` per year and per time."""
    is_bad_time = is_malformed_time(F.col("time"))
    examples_df = (
        time_counts_df.filter(is_bad_time)
        .select("time")
        .distinct()
        .orderBy("time")
        .limit(MAX_EXAMPLES)
    )
    return time_counts_df.agg(
        _count_rows_where(F.lit(True)).alias("total_rows"),
        _count_rows_where(is_bad_time).alias("bad_times"),
    ).select(
        "total_rows",
        year_counts_df.agg(_count_rows_where(_is_out_of_range(F.col("year"))))
        .scalar()
        .alias("years_out_of_range"),
        "bad_times",
        examples_df.agg(F.sort_array(F.collect_list("time")))
        .scalar()
        .alias("sample_times"),
    )


def validate_date_column(
    rows: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Check, for each group, whether every value in a column can be parsed as a date.

    ``verdict`` is ``date`` if the column already has that type, ``invalid`` if any value fails to
    parse, and ``convertible`` otherwise. Nulls are counted but never make a column invalid.
    Rows are pre-aggregated by value, so each distinct value is parsed only once per group.
    """
    valid_verdict = (
        "date" if isinstance(rows.schema[column].dataType, DateType) else "convertible"
    )
    bad_date_count = _count_rows_where(F.isnotnull("_written") & F.isnull("_day"))
    return (
        rows.groupBy(*group_by, F.col(column).alias("_written"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("_day", parse_date(F.col("_written")))
        .groupBy(*group_by)
        .agg(
            _count_rows_where(F.lit(True)).alias("total_rows"),
            _count_rows_where(F.isnull("_written")).alias("null_dates"),
            bad_date_count.alias("bad_dates"),
            F.when(bad_date_count > 0, "invalid")
            .otherwise(valid_verdict)
            .alias("verdict"),
            F.min("_day").alias("first_date"),
            F.max("_day").alias("last_date"),
        )
    )
