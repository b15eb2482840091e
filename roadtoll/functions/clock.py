"""Time-of-day expressions. Times remain strings so that malformed values are preserved for auditing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtoll.functions.text import is_full_match

# The expected time format, and the default replacement for malformed values.
CLOCK_TIME_PATTERN = r"\d{2}:\d{2}"
MIDNIGHT = "00:00"


def normalize_time(time: Column) -> Column:
    """Normalize times such as ``930``, ``9:30`` and ``9:30:00`` to ``09:30``.

    Only strings of digits and colons are modified; nulls and other values pass through. Most times
    already have one colon between two pairs of characters and would not change, so they skip the regexes.
    """
    is_normalized = (
        (F.octet_length(time) == 5)
        & (F.locate(":", time) == 3)
        & (F.locate(":", time, 4) == 0)
    )
    without_seconds = F.regexp_replace(time, r"\A(\d{1,2}:\d{2}):\d{2}\z", "$1")
    four_digits = F.lpad(F.replace(without_seconds, F.lit(":")), 4, "0")
    needs_normalization = ~is_normalized & is_full_match(time, r"[\d:]++")
    return F.when(
        needs_normalization, F.overlay(four_digits, F.lit(":"), 3, 0)
    ).otherwise(time)


def is_malformed_time(time: Column) -> Column:
    """Return whether a time is non-null and not HH:MM. Only the format is checked, so ``99:99`` is accepted."""
    return time.isNotNull() & ~is_full_match(time, CLOCK_TIME_PATTERN)


def repair_time(time: Column, default: str = MIDNIGHT) -> Column:
    """Replace malformed times with ``default``, preserving nulls."""
    return F.when(is_malformed_time(time), default).otherwise(time)
