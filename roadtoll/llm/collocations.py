"""Rank the frequent phrases of a corpus by the association strength of their words.

A phrase that occurs a times is split into two parts that occur l and r times. The split's *symmetric
conditional probability* is a * a / (l * r), and the phrase's score is the minimum over all its splits.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.ratios import to_wide_integer
from roadtoll.llm.frequent_phrases import SAMPLE_FRACTION, find_frequent_phrases
from roadtoll.llm.storage import materialize_with_total
from roadtoll.operators.joins import shuffle_join, skew_safe_join
from roadtoll.operators.ordering import top_k_per_group

SCORE_SCALE = 1_000_000

# Each top-k round reduces the number of buckets by this factor.
_TOP_K_FAN_IN = 4

_PHRASE_KEY = ["lang", "phrase"]


def _slice_phrase(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _drop_fragments(
    candidates: DataFrame, min_words: int, fragment_share: float
) -> DataFrame:
    """Drop candidates contained in a longer candidate that has at least ``fragment_share`` of their count."""
    length = F.col("length")
    threshold = Fraction(str(fragment_share))
    subphrases = (
        candidates.filter(F.col("n_words") > min_words)
        .withColumn(
            "length", F.explode(F.sequence(F.lit(min_words), F.col("n_words") - 1))
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.col("n_words") - length + 1))
        )
        .groupBy("lang", _slice_phrase(F.col("first"), length).alias("phrase"))
        .agg(F.max("count").alias("longer_count"))
    )
    is_fragment = (
        to_wide_integer(F.col("longer_count")) * threshold.denominator
        >= to_wide_integer(F.col("count")) * threshold.numerator
    )
    return shuffle_join(candidates, subphrases, _PHRASE_KEY, "left").filter(
        F.isnull("longer_count") | ~is_fragment
    )


def _score_weakest_splits(
    candidates: DataFrame, frequent_phrases: DataFrame
) -> DataFrame:
    """Score every split and keep the lowest. Parts of a frequent phrase are also frequent, so their counts are known."""
    split_position = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    parts = {
        "left": _slice_phrase(1, split_position),
        "right": _slice_phrase(split_position + 1, F.col("n_words")),
    }
    for side, part in parts.items():
        part_counts = frequent_phrases.select(
            "lang", F.col("phrase").alias(side), F.col("count").alias(f"{side}_count")
        )
        splits = skew_safe_join(
            splits.withColumn(side, part), part_counts, ["lang", side], "inner"
        ).drop(side)
    count, left_count, right_count = (
        to_wide_integer(F.col(name)) for name in ("count", "left_count", "right_count")
    )
    score = F.call_function(
        "div", count * count * SCORE_SCALE, left_count * right_count
    ).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    return (
        splits.groupBy(*_PHRASE_KEY, "count")
        .agg(weakest_split)
        .select(*_PHRASE_KEY, "count", "weakest.*")
    )


def score_collocations(
    frequent_phrases: DataFrame, min_words: int = 2, fragment_share: float = 0.5
) -> DataFrame:
    """Score the phrases from ``find_frequent_phrases`` that have at least ``min_words`` words, dropping fragments.

    A *fragment* is contained in a longer frequent phrase that has at least ``fragment_share`` of its count.
    The result has ``lang``, ``phrase``, ``count``, ``score`` (in millionths, rounded down) and, for the
    lowest-scoring split, ``cut`` (the number of words before it), ``left_count`` and ``right_count``. Ties
    go to the earliest split. The arithmetic is exact for counts up to 10^16.
    """
    if min_words < 2:
        raise ValueError("A collocation has at least two words")
    candidates = frequent_phrases.filter(F.col("n_words") >= min_words)
    return _score_weakest_splits(
        _drop_fragments(candidates, min_words, fragment_share), frequent_phrases
    )


def rank_collocations(scored_phrases: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language by score, then count, then text, with a 1-based ``rank``.

    The top-k runs in rounds over hash buckets of bounded size, so no task sorts a whole language.
    """
    sort_order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    candidates, n_rows = materialize_with_total(scored_phrases, F.count("*"))
    n_buckets = n_rows // top
    while (n_buckets := n_buckets // _TOP_K_FAN_IN) > 1:
        bucketed = candidates.withColumn(
            "heat", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        candidates = top_k_per_group(
            bucketed, ["lang", "heat"], sort_order, top, "rank"
        ).drop("heat", "rank")
    return top_k_per_group(candidates, ["lang"], sort_order, top, "rank")


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    top: int = 2000,
    sample_fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Return the ``top`` collocations per language in ``docs``, with the language's word count as ``language_words``.

    All counts are exact and cover every text, regardless of sampling. See ``find_frequent_phrases`` for the
    definition of a phrase and the handling of nulls, long texts, duplicate rows and empty tables. A language
    with no phrase that occurs at least ``min_count`` times produces no rows.
    """
    frequent_phrases = find_frequent_phrases(
        docs, min_count, max_words, sample_fraction
    )
    language_totals = frequent_phrases.filter("n_words = 0").select(
        "lang", F.col("count").alias("language_words")
    )
    return skew_safe_join(
        rank_collocations(score_collocations(frequent_phrases), top),
        language_totals,
        ["lang"],
        "inner",
    )
