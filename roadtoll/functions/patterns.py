"""Validation, matching and static analysis for columns of regular expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUANTIFIERS = r"(?:[*+?]|\{[\d,]*+\})++"

# An escape sequence or non-nested character class that matches at most one character.
_SINGLE_CHARACTER_TOKEN = (
    r"\\(?:[^A-Za-z0-9]|[dDsSwW])|\[\^?+\]?+(?:\\[^cQ]|[^\\\[\]])*+\]"
)

# A quantified character, or an innermost group that is quantified or contains an alternation.
_OPTIONAL_CONSTRUCTS = (
    rf"(?s)(?:\([^()]*+\)|[^()|]){_QUANTIFIERS}|\([^()|]*+\|[^()]*+\)"
)

# Inline flags, lookarounds, quoting and control escapes, which can change how the rest of a pattern is interpreted.
_UNSUPPORTED_SYNTAX = r"\(\?|\\[cQ]"

_MAX_GROUP_DEPTH = 3


def is_valid_regex(pattern: Column) -> Column:
    """Return whether a string is a valid regex. Spark's built-in regex functions fail on invalid patterns."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def regex_search(pattern: Column, text: Column) -> Column:
    """Return whether a valid pattern matches anywhere in the text. Uses DOTALL, so ``.`` matches line breaks."""
    return F.regexp_like(text, F.concat(F.lit("(?s)"), pattern))


def required_literals(pattern: Column) -> Column:
    """For each alternative of a valid pattern, extract literal substrings that every match must contain.

    Optional or unsupported constructs are treated as wildcards, so a list may contain only the
    empty string. This can slow down a search but never causes false negatives.
    """
    simplified = F.regexp_replace(
        F.when(pattern.rlike(_UNSUPPORTED_SYNTAX), "").otherwise(pattern),
        _SINGLE_CHARACTER_TOKEN,
        ".",
    )
    for _ in range(_MAX_GROUP_DEPTH):
        required_only = F.regexp_replace(
            F.regexp_replace(simplified, r"(?s)\A.*[\\\[].*", ""),
            _OPTIONAL_CONSTRUCTS,
            ".",
        )
        simplified = F.regexp_replace(required_only, r"\(([^()|]*+)\)(?![*+?{])", "$1")
    supported_pattern = F.regexp_replace(simplified, r"(?s)\A.*[(){*+?].*", "")
    return F.transform(
        F.split(supported_pattern, r"\|"),
        lambda alternative: F.split(alternative, r"[.^$]"),
    )
