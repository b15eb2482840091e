"""Match spelling variants of a name that differ by whitespace padding, case, Unicode form or truncation."""

import unicodedata
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.text import quoted, trim_whitespace
from roadtoll.operators.joins import lookup_join, shuffle_join, skew_safe_join
from roadtoll.operators.lineage import measure

# A variant is only merged into a name that has at least this many times as many rows.
DOMINANCE_RATIO = 10


def with_name_key(spellings_df: DataFrame, name_col: str) -> DataFrame:
    """Add a ``key`` column holding the trimmed, NFC-normalized, lowercased name.

    Spark has no built-in Unicode normalization, so this runs in Python. Pass distinct spellings, not all rows.
    """

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalized = [
                text and unicodedata.normalize("NFC", text)
                for text in batch["key"].to_pylist()
            ]
            yield batch.set_column(
                batch.schema.get_field_index("key"),
                "key",
                pa.array(normalized, batch["key"].type),
            )

    keyed_df = spellings_df.withColumn("key", trim_whitespace(F.col(quoted(name_col))))
    return keyed_df.mapInArrow(normalize_batches, keyed_df.schema).withColumn(
        "key", F.lower("key")
    )


def _prefix_pairs(groups_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Pair each group with every group whose key is a proper prefix of its own, via an equi-join on prefixes."""
    key_lengths_df = groups_df.select(F.length("key").alias("width")).distinct()
    exploded_df = groups_df.filter("length(key) > 1").withColumn(
        "width", F.expr("explode(sequence(1, length(key) - 1))")
    )
    longer_df = lookup_join(
        exploded_df, key_lengths_df, ["width"], "left_semi"
    ).selectExpr(*groups_df.columns, "left(key, width) AS prefix")
    shorter_df = groups_df.selectExpr(
        *scope_cols, "key AS prefix", "row_count AS prefix_rows"
    )
    return skew_safe_join(longer_df, shorter_df, [*scope_cols, "prefix"], "inner")


def _resolve_roots(edges_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Resolve each ``key`` to its root ``leader`` by pointer jumping, doubling the hops in each iteration."""
    while True:
        next_hop_df = edges_df.selectExpr(
            *scope_cols, "key AS leader", "leader AS next_leader"
        )
        joined_df = measure(
            skew_safe_join(edges_df, next_hop_df, [*scope_cols, "leader"])
        ).frame
        if joined_df.filter("next_leader IS NOT NULL").isEmpty():
            return edges_df
        edges_df = joined_df.selectExpr(
            *scope_cols, "key", "coalesce(next_leader, leader) AS leader"
        )


def merge_variants(
    groups_df: DataFrame,
    scope_cols: Sequence[str],
    dominance_ratio: int = DOMINANCE_RATIO,
) -> DataFrame:
    """Map each group, given as a ``key`` and its ``row_count``, to a canonical key in ``leader``.

    A group's merge candidates are the groups in the same scope that have at least ``dominance_ratio``
    times its rows, where one key is a prefix of the other. A group with exactly one candidate is merged
    into it, transitively. A group with zero or multiple candidates keeps its own key. Row counts grow
    by at least that ratio at each hop, so merge chains are short and acyclic.
    """
    if dominance_ratio < 2:
        raise ValueError(
            "A leader has at least twice the rows of a group that joins it"
        )
    groups_df = measure(groups_df.select(*scope_cols, "key", "row_count")).frame
    pairs_df = _prefix_pairs(groups_df, scope_cols)
    candidates_df = pairs_df.filter(
        f"greatest(row_count, prefix_rows) >= {dominance_ratio:d} * least(row_count, prefix_rows)"
    )
    edges_df = candidates_df.selectExpr(
        *scope_cols,
        "if(row_count < prefix_rows, key, prefix) AS key",
        "if(row_count < prefix_rows, prefix, key) AS leader",
    )
    parents_df = edges_df.groupBy(*scope_cols, "key").agg(
        F.expr("if(count(*) = 1, min(leader), NULL) AS leader")
    )
    roots_df = _resolve_roots(
        measure(parents_df.dropna(subset="leader")).frame, scope_cols
    )
    return shuffle_join(groups_df, roots_df, [*scope_cols, "key"], "left").withColumn(
        "leader", F.coalesce("leader", "key")
    )
