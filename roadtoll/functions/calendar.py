"""Southern Hemisphere calendar attributes, period keys and date parsing.

Functions that derive a season, quarter, key or date return null for a month outside 1-12.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtoll.functions.text import trim_whitespace

# The months of each Australian season, tourism period and holiday period.
SEASONS = {
    "Summer": (12, 1, 2),
    "Autumn": (3, 4, 5),
    "Winter": (6, 7, 8),
    "Spring": (9, 10, 11),
}
TOURISM_SEASONS = {
    "Peak": (12, 1, 2),
    "Secondary Peak": (6, 7),
    "Off Peak": (3, 4, 5, 8, 9, 10, 11),
}
HOLIDAY_SEASON_MONTHS = (11, 12, 1)
SCHOOL_HOLIDAY_MONTHS = (1, 4, 7, 9, 10)

YEAR_MONTH_DAY_PATTERN = r"\A((?!0000)\d{4}-\d{1,2}-\d{1,2})(?:[ T]|\z)"
SECONDS_PER_DAY = 86_400


def is_valid_month(month: Column) -> Column:
    """Return whether the month is between 1 and 12."""
    return month.between(1, 12)


def _month_to_label(
    month: Column, months_by_label: Mapping[str, Sequence[int]]
) -> Column:
    return F.coalesce(
        *[
            F.when(month.isin(*months), label)
            for label, months in months_by_label.items()
        ]
    )


def season_of(month: Column) -> Column:
    """Map a month to ``Summer``, ``Autumn``, ``Winter`` or ``Spring``."""
    return _month_to_label(month, SEASONS)


def tourism_season(month: Column) -> Column:
    """``Peak``, ``Secondary Peak`` or ``Off Peak``."""
    return _month_to_label(month, TOURISM_SEASONS)


def quarter_of(month: Column) -> Column:
    """Return the calendar quarter, 1 to 4."""
    return F.when(is_valid_month(month), F.ceil(month / 3).cast("int"))


def is_holiday_season(month: Column) -> Column:
    """Return 1 for November through January, otherwise 0."""
    return F.when(is_valid_month(month), month.isin(*HOLIDAY_SEASON_MONTHS).cast("int"))


def is_school_holiday(month: Column) -> Column:
    """Return 1 for a month with school holidays, otherwise 0."""
    return F.when(is_valid_month(month), month.isin(*SCHOOL_HOLIDAY_MONTHS).cast("int"))


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month."""
    return F.when(is_valid_month(month), F.make_date(year, month, F.lit(1)))


def year_start(year: Column) -> Column:
    """Return the first day of the year."""
    return F.make_date(year, F.lit(1), F.lit(1))


def time_id(year: Column, month: Column) -> Column:
    """Build a numeric YYYYMM key."""
    return F.when(is_valid_month(month), year * 100 + month)


def season_id(year: Column, month: Column) -> Column:
    """Build a year-quarter key such as ``2015_3``, shared by all three months of the quarter."""
    return F.concat(year.cast("string"), F.lit("_"), quarter_of(month).cast("string"))


def year_month(year: Column, month: Column) -> Column:
    """Format the year and month as YYYY-MM."""
    return F.date_format(month_start(year, month), "yyyy-MM")


def parse_date(value: Column) -> Column:
    """Parse a year-month-day date, ignoring surrounding whitespace and any time part. Null if invalid."""
    date_text = F.regexp_extract(
        trim_whitespace(value.cast("string")), YEAR_MONTH_DAY_PATTERN, 1
    )
    return F.nullif(date_text, F.lit("")).try_cast("date")


def iso_date(value: Column) -> Column:
    """Format a date, or a string that ``parse_date`` accepts, as YYYY-MM-DD."""
    return parse_date(value).cast("string")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
