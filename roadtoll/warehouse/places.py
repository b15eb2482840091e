"""Canonicalise local government area (LGA) names and impute missing statistical area (SA4) names.

All matching runs on the distinct spellings. The crash locations are only counted and joined to the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import LGA, SA4, UNKNOWN
from roadtoll.functions.text import trim_whitespace
from roadtoll.operators.joins import lookup_join, shuffle_join, skew_safe_join
from roadtoll.operators.lineage import measure
from roadtoll.operators.spellings import merge_variants, with_name_key
from roadtoll.schemas import PLACE_SPELLINGS

_AREA_KEY = ["clean_state", "leader"]


def _clean_state() -> Column:
    return F.upper(trim_whitespace(F.col("state"))).alias("clean_state")


def _has_known_name(col_name: str) -> Column:
    return F.coalesce(
        ~F.lower(trim_whitespace(F.col(col_name))).isin("", UNKNOWN.lower()),
        F.lit(False),
    )


def _mode_per_area(counts_df: DataFrame, col_name: str, alias: str) -> DataFrame:
    """Return the most frequent value of a column per area, breaking ties by code point order."""
    value_counts = counts_df.groupBy(*_AREA_KEY, col_name).agg(
        F.sum("row_count").alias("row_count")
    )
    return value_counts.groupBy(_AREA_KEY).agg(
        F.min(F.struct(-F.col("row_count"), col_name))[col_name].alias(alias)
    )


def place_spellings(locations: DataFrame) -> DataFrame:
    """Map each LGA spelling in each state to its row count, canonical name and its area's most frequent SA4.

    An area is a cluster of spellings from ``merge_variants``, and its most frequent spelling is canonical.
    A name that is missing or has no state belongs to no cluster and is left unchanged.
    """
    counts_df = locations.groupBy(
        _clean_state(), F.col(LGA).alias("spelling"), SA4
    ).agg(F.count("*").alias("row_count"))
    keyed_df = measure(with_name_key(counts_df, "spelling")).frame
    valid_df = keyed_df.filter(F.isnotnull("clean_state") & _has_known_name("key"))
    key_counts = valid_df.groupBy("clean_state", "key").agg(
        F.sum("row_count").alias("row_count")
    )
    clusters = merge_variants(key_counts, ["clean_state"]).drop("row_count")
    clustered_df = measure(
        skew_safe_join(keyed_df, clusters, ["clean_state", "key"])
    ).frame

    canonical_names = _mode_per_area(clustered_df, "spelling", "area_name")
    areas = shuffle_join(
        canonical_names,
        _mode_per_area(
            clustered_df.filter(_has_known_name(SA4)), SA4, "usual_sa4_name"
        ),
        _AREA_KEY,
        "left",
    )
    spellings = clustered_df.groupBy(*_AREA_KEY, "spelling").agg(
        F.sum("row_count").alias("row_count")
    )
    mapping_df = skew_safe_join(spellings, areas, _AREA_KEY).withColumn(
        "clean_lga_name", F.coalesce("area_name", "spelling")
    )
    return mapping_df.select(*PLACE_SPELLINGS)


def with_clean_places(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add ``clean_state``, ``clean_sa4_name`` and ``clean_lga_name``. Names not in ``spellings`` are unchanged."""
    keyed_df = rows.select("*", _clean_state(), F.col(LGA).alias("spelling"))
    return lookup_join(
        keyed_df, spellings.drop("row_count"), ["clean_state", "spelling"]
    ).select(
        *rows.columns,
        "clean_state",
        F.coalesce(F.when(~_has_known_name(SA4), F.col("usual_sa4_name")), SA4).alias(
            "clean_sa4_name"
        ),
        F.coalesce("clean_lga_name", LGA).alias("clean_lga_name"),
    )
