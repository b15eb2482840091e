"""String trimming, matching and strict numeric parsing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

SIGNED_DIGITS = r"[+-]?\d++"
UNSIGNED_NUMBER = r"(?:\d++\.?\d*+|\.\d++)"
DECIMAL_NUMBER = rf"[+-]?{UNSIGNED_NUMBER}(?:[eE]{SIGNED_DIGITS})?"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's ``trim`` only strips spaces."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing line break, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def find_contained_words(text: Column, words: Sequence[str]) -> Column:
    """Return the entries of ``words`` that are substrings of the text, preserving list order."""
    return F.filter(F.lit(list(words)), lambda word: text.contains(word))


def first_contained_word(text: Column, words: Sequence[str]) -> Column:
    """Return the first entry of ``words`` that is a substring of the text, or null if there is none."""
    return F.get(find_contained_words(text, words), 0)


def _matches_with_padding(text: Column, pattern: str) -> Column:
    return is_full_match(text, rf"\s*+{pattern}\s*+")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, ignoring surrounding whitespace. Null if invalid or out of range."""
    return F.when(_matches_with_padding(text, SIGNED_DIGITS), text.try_cast(data_type))


def parse_finite_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding whitespace. Null if invalid."""
    number = text.try_cast("double")
    return F.when(
        _matches_with_padding(text, DECIMAL_NUMBER) & (F.abs(number) < math.inf), number
    )


def parse_unsigned_number(text: Column) -> Column:
    """Parse digits with an optional decimal point as a double. Signs, exponents and separators yield null."""
    return F.when(_matches_with_padding(text, UNSIGNED_NUMBER), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number, such as ``2015`` or `` 2015.0``, as a double. Null for any other value.

    Nearly every value is a plain four-digit year. These take a fast path that skips the regex, making
    a scan of the column about five times faster.
    """
    number = text.try_cast("double")
    return F.coalesce(
        F.when(F.octet_length(text) == 4, text.try_cast("int")).cast("double"),
        F.when(_matches_with_padding(text, DECIMAL_NUMBER) & (number % 1 == 0), number),
    )


def try_cast_lossless(value: Column, data_type: str) -> Column:
    """Cast a value to ``data_type``, returning null if the cast would lose information.

    Tools that store integers as floats write ``2.0``, which is parsed as exactly 2. The zero fraction
    is stripped first, because a failed cast costs Spark an exception per value.
    """
    if data_type not in ("int", "bigint"):
        return value.try_cast(data_type)
    text = value.cast("string")
    decimal_value = text.try_cast("decimal(38,18)")
    digits = F.when(
        is_full_match(text, rf"{SIGNED_DIGITS}\.0++"), F.substring_index(text, ".", 1)
    ).otherwise(text)
    return F.coalesce(
        digits.try_cast(data_type),
        F.when(
            decimal_value == F.floor(decimal_value), decimal_value.try_cast(data_type)
        ),
    )


def cast_or_fail(column: str, data_type: str) -> Column:
    """Cast a column with ``try_cast_lossless``, raising an error for any non-blank value that cannot be cast."""
    text = F.col(column).cast("string")
    message = F.concat(F.lit(f"{column} holds a value that is no {data_type}: "), text)
    return F.coalesce(
        try_cast_lossless(F.col(column), data_type),
        F.when(trim_whitespace(text) != "", F.raise_error(message)),
    )
