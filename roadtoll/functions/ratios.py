"""Rates, percentages and ratio comparisons.

Floating-point error breaks ties and thresholds (0.07 * 100 is greater than 7), and products of large
counts overflow 64 bits. Rounding and comparisons therefore use 38-digit integer arithmetic.
"""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER_TYPE = "decimal(38,0)"

_DIGIT_GROUP_BASE = 10**10
_NUM_DIGIT_GROUPS = 6


def to_wide_integer(count: Column) -> Column:
    """Cast a count to ``decimal(38,0)`` to avoid 64-bit overflow in multiplication."""
    return count.cast(WIDE_INTEGER_TYPE)


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def rate_per_100(amount: Column, base: Column) -> Column:
    """Return 100 * amount / base to two decimals, rounding half away from zero. Null unless base is positive."""
    hundredths = _integer_divide(
        F.abs(to_wide_integer(amount)) * 20_000 + base, to_wide_integer(base) * 2
    )
    return F.when(base > 0, F.when(amount < 0, -hundredths).otherwise(hundredths) / 100)


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total to two decimals, rounding half to even. Null unless total is positive."""
    scaled_numerator = to_wide_integer(part) * 20_000 + total
    tie_rounds_to_odd = (
        scaled_numerator % (to_wide_integer(total) * 4) == to_wide_integer(total) * 2
    )
    hundredths = _integer_divide(
        scaled_numerator, to_wide_integer(total) * 2
    ) - tie_rounds_to_odd.cast("int")
    return F.when(total > 0, hundredths / 100)


def per_100k(amount: Column, population: Column) -> Column:
    """Return the unrounded rate per 100,000 residents. Null unless the population is positive and finite."""
    return F.when(
        (population > 0) & (population < math.inf), 100_000.0 * amount / population
    )


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Return whether a ratio is at least the threshold, which is treated as an exact decimal."""
    exact_threshold = Fraction(str(threshold))
    return (
        to_wide_integer(numerator) * exact_threshold.denominator
        >= to_wide_integer(denominator) * exact_threshold.numerator
    )


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an array sort key that preserves the exact order and ties of non-negative fractions.

    The key contains the integer part and 60 decimal places, enough to distinguish any two fractions
    whose denominators have up to 28 digits.
    """
    dividend = to_wide_integer(numerator)
    divisor = to_wide_integer(denominator)
    digit_groups = [_integer_divide(dividend, divisor)]
    for _ in range(_NUM_DIGIT_GROUPS):
        dividend = dividend % divisor * _DIGIT_GROUP_BASE
        digit_groups.append(_integer_divide(dividend, divisor))
    return F.array(*digit_groups)
