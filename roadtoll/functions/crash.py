"""Labels and flags derived from the attributes of a crash record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtoll.domain import FIRST_YEAR, LAST_YEAR, STATES, UNKNOWN, VEHICLE_FLAGS
from roadtoll.functions.text import first_contained_word, trim_whitespace

YES = "Yes"

# Some reporting offices encode the involvement flags as 1 and 0.
INVOLVED_VALUES = (YES, "1")

# The smallest ID that contains four year digits and a state digit.
MIN_ENCODED_CRASH_ID = 10_000


def in_reporting_period(year: Column) -> Column:
    """Return whether the year is within the reporting period."""
    return year.between(FIRST_YEAR, LAST_YEAR)


def _extract_id_digits(crash_id: Column, start: int, length: int) -> Column:
    digits = F.substring(crash_id.cast("string"), start, length)
    return F.when(crash_id >= MIN_ENCODED_CRASH_ID, digits).cast("int")


def year_from_crash_id(crash_id: Column) -> Column:
    """Extract the year from the first four digits of a crash ID. Null if the ID is too short."""
    return _extract_id_digits(crash_id, 1, 4)


def state_from_crash_id(crash_id: Column) -> Column:
    """Decode the fifth digit of a crash ID to an uppercase state. Null if the digit is missing or invalid."""
    return F.get(
        F.lit([state.upper() for state in STATES]),
        _extract_id_digits(crash_id, 5, 1) - 1,
    )


def normalize_state(state: Column) -> Column:
    """Trim and uppercase a state so that case and whitespace variants compare equal."""
    return F.upper(trim_whitespace(state))


def state_from_name(area_name: Column) -> Column:
    """Return the first state whose abbreviation occurs in the area name, otherwise ``Unknown``."""
    return F.coalesce(first_contained_word(area_name, STATES), F.lit(UNKNOWN))


def vehicle_type() -> Column:
    """Return the heavy vehicle type for the first of the three involvement flags that is set, otherwise ``Other``."""
    labels = [
        F.when(F.col(flag).isin(*INVOLVED_VALUES), label)
        for label, flag in VEHICLE_FLAGS.items()
    ]
    return F.coalesce(*labels, F.lit("Other"))


def holiday_status() -> Column:
    """Return ``Holiday`` for rows in the Christmas or Easter period, otherwise ``Non-Holiday``."""
    is_holiday = (F.col("christmas_period") == YES) | (F.col("easter_period") == YES)
    return F.when(is_holiday, "Holiday").otherwise("Non-Holiday")


def provenance(population: Column) -> Column:
    """Label an area as sourced from a population report or derived only from crash records."""
    return F.when(population.isNotNull(), "Reference Data").otherwise("Derived")
