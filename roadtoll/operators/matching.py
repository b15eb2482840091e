"""Substring and regex matching of names, using equi-joins instead of a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.patterns import regex_search, is_valid_regex, required_literals
from roadtoll.functions.text import quoted
from roadtoll.operators.hot_keys import salted_join
from roadtoll.operators.joins import skew_safe_join
from roadtoll.operators.lineage import checkpoint
from roadtoll.operators.ordering import first_row_per_key

NGRAM_LENGTH = 3


def _substrings(text: Column, width: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.length(text) - width + 1),
        lambda start: text.substr(start, width),
    )


def _explode_substrings(
    entries: DataFrame, text: str, search_terms_df: DataFrame
) -> DataFrame:
    """Explode each entry into one row per distinct substring (``_piece``) with the length of any search term."""
    full_text = F.col(quoted(text))
    widths_df = search_terms_df.select(F.length("_piece").alias("_width")).distinct()
    entry_widths_df = entries.withColumn(
        "_width", F.explode(F.sequence(F.lit(0), F.length(full_text)))
    )
    substrings = F.explode(F.array_distinct(_substrings(full_text, F.col("_width"))))
    return (
        skew_safe_join(entry_widths_df, widths_df, ["_width"], "left_semi")
        .withColumn("_piece", substrings)
        .drop("_width")
    )


def _find_substring_matches(
    names: DataFrame, entries: DataFrame, text: str
) -> DataFrame:
    return _explode_substrings(entries, text, names.toDF("_piece")).withColumnRenamed(
        "_piece", "_name"
    )


def _find_regex_matches(names: DataFrame, entries: DataFrame, text: str) -> DataFrame:
    """Return the entries that match each pattern, testing only those that contain its rarest required trigram."""
    patterns_df = checkpoint(names.distinct().filter(is_valid_regex(F.col("_name"))))
    literal = F.col("_literal")
    required_ngrams_df = checkpoint(
        patterns_df.select(
            "_name",
            F.posexplode(required_literals(F.col("_name"))).alias(
                "_alternative", "_literals"
            ),
        )
        .withColumn("_literal", F.explode("_literals"))
        .withColumn(
            "_piece",
            F.explode(
                _substrings(literal, F.least(F.length(literal), F.lit(NGRAM_LENGTH)))
            ),
        )
        .select("_name", "_alternative", "_piece")
    )
    ngrams_df = required_ngrams_df.select("_piece").distinct()
    index_df = checkpoint(
        skew_safe_join(
            _explode_substrings(entries, text, ngrams_df),
            ngrams_df,
            ["_piece"],
            "left_semi",
        )
    )
    ngram_counts_df = skew_safe_join(
        required_ngrams_df,
        index_df.groupBy("_piece").agg(F.count("*").alias("_entries")),
        ["_piece"],
    )
    rarest_ngrams_df = checkpoint(
        first_row_per_key(
            ngram_counts_df, ["_name", "_alternative"], ["_entries", "_piece"]
        )
    )
    candidates_df = salted_join(
        index_df,
        rarest_ngrams_df.select("_name", "_piece"),
        ["_piece"],
        both_sides=True,
    )
    return candidates_df.filter(regex_search(F.col("_name"), F.col(quoted(text)))).drop(
        "_piece"
    )


def join_first_containing_match(
    names: DataFrame,
    name: str,
    entries: DataFrame,
    text: str,
    order: Sequence[str],
    *,
    regex: bool = False
) -> DataFrame:
    """Left-join each name to the first entry, sorted by ``order``, whose text contains it.

    Each entry is exploded into substrings of the lengths found in ``names``. The first entry per
    substring is kept, and names are joined to those. The cost scales with the sum of the two
    table sizes rather than their product. The remaining entry columns are added to ``names``.

    With ``regex``, each name is a regular expression, and invalid patterns match nothing. Entries
    are then indexed by trigram. Only a pattern with no required literal, such as ``.*``, has to be
    tested against every entry, and that work is distributed across tasks.
    """
    matches_df = (_find_regex_matches if regex else _find_substring_matches)(
        names.select(F.col(quoted(name)).alias("_name")), entries, text
    )
    first_matches_df = first_row_per_key(matches_df.drop(text), ["_name"], order).drop(
        *order
    )
    return skew_safe_join(
        names, first_matches_df.withColumnRenamed("_name", name), [name]
    )
