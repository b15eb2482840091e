"""Column expressions for the text statistics used by the quality rules."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtoll.llm.expressions import WORD_PATTERN, count_characters, let, or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8


def _sliding_windows(
    words: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return one value per window of ``REPEAT_WINDOW_WORDS`` words, built by combining half-length windows."""

    def double_length(windows: Column, length: int) -> Column:
        return let(
            windows,
            lambda arr: F.zip_with(arr, F.slice(arr, length + 1, F.size(arr)), combine),
        )

    windows, length = words, 1
    while length < REPEAT_WINDOW_WORDS:
        windows, length = double_length(windows, length), 2 * length
    return F.slice(windows, 1, F.size(words) - REPEAT_WINDOW_WORDS + 1)


def _count_covered_words(ordered: Column) -> Column:
    """Count the words covered by repeated windows, given all ``(words, start)`` structs sorted by ``words``."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return (window.words == F.get(ordered, i - 1).words) | (
            window.words == F.get(ordered, i + 1).words
        )

    def sum_coverage(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return let(F.sort_array(F.filter(ordered, is_duplicate).start), sum_coverage)


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    A cheap hash check rules out most texts. For the rest, the windows are sorted and compared as strings.
    """
    hashes = _sliding_windows(words, lambda left, right: F.xxhash64(left, right))
    all_distinct = (
        F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW_WORDS + 1
    )
    ngrams = _sliding_windows(
        words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    windows = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
    )
    fast_path = F.when(F.size(words) <= REPEAT_WINDOW_WORDS, 0).when(all_distinct, 0)
    return fast_path.otherwise(let(F.sort_array(windows), _count_covered_words))


def text_counts(text: Column) -> Column:
    """Return a one-element array with a struct of counts, for use with ``inline``.

    Words are separated by ASCII whitespace, and only lines containing a word are counted.
    All counts are 0 if the text is null or has no words.
    """
    text = or_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts_struct(words: Column, lines: Column, characters: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(characters),
            "n_symbols": count_characters(characters, SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_characters(characters, r"\p{Lu}"),
            "n_non_letters": count_characters(characters, r"\P{L}"),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    def compute_counts(words: Column) -> Column:
        inputs = F.struct(
            lines.alias("lines"), F.array_join(words, "").alias("characters")
        )
        return let(
            inputs,
            lambda fields: build_counts_struct(words, fields.lines, fields.characters),
        )

    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)), compute_counts
    )
