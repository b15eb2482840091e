"""Prefix filtering: split skewed candidate groups into subgroups whose pairs can reach a Jaccard threshold.

A group's shingles are ordered by frequency, rarest first. The overlap of two sets is bounded by the number
of shingles each has from their first common shingle onward, so similar sets must share a shingle in their
prefixes (Xiao, Wang, Lin and Yu, 2008). Pages built from the same template start with their own unique
shingles, so their prefixes do not overlap.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.llm.batches import (
    BatchColumns,
    sizes_to_offsets,
    to_list_array,
    map_batches,
    places,
    slice_batches,
)
from roadtoll.llm.components import find_unresolved_groups
from roadtoll.llm.storage import store
from roadtoll.llm.words import distinct, hash_words, mix64, ngram_hashes, split_words
from roadtoll.operators.joins import lookup_join, shuffle_join, skew_safe_join


def _build_shingle_index(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Build an inverted index from shingle to ``holders`` for each batch slice of the ``payload`` column.

    ``group`` is the shingle's hash, salted with the id of its skewed group. Template shingles are hot keys,
    so they are counted and joined as one row per slice rather than one per page.
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for chunk in slice_batches(batches, "payload"):
            words, offsets = split_words(pc.ascii_lower(chunk["payload"]))
            hashes, offsets = ngram_hashes(hash_words(words), offsets, shingle_words)
            sets = [
                distinct(text_hashes) for text_hashes in np.split(hashes, offsets[1:-1])
            ]
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            text_idx = places(sizes)[0]
            keys = (
                np.concatenate(sets)
                ^ mix64(chunk["crowd"].to_numpy().view(np.uint64))[text_idx]
            ).view(np.int64)
            groups, counts = np.unique(keys, return_counts=True)
            postings = pa.StructArray.from_arrays(
                [chunk["node"], pa.array(sizes)], ["node", "set_size"]
            )
            yield [
                groups,
                to_list_array(
                    postings.take(text_idx[np.argsort(keys)]), sizes_to_offsets(counts)
                ),
            ]

    return store(
        map_batches(
            texts,
            index_batches,
            "group bigint, holders array<struct<node bigint, set_size bigint>>",
        )
    )


def _build_prefix_groups(shingle_index: DataFrame, threshold: Fraction) -> DataFrame:
    """Group nodes so that every similar pair shares at least one group. Each group's smallest set is its pivot."""

    def meets_threshold(overlap_col: str, other_size_col: str) -> Column:
        size_sum = F.col("set_size") + F.col(other_size_col)
        return (
            F.col(overlap_col) * (threshold.numerator + threshold.denominator)
            >= size_sum * threshold.numerator
        )

    counts = (
        shingle_index.groupBy("group")
        .agg(F.sum(F.size("holders")).alias("count"))
        .filter("count > 1")
    )
    shared = skew_safe_join(shingle_index, counts, ["group"], "inner").select(
        "group", "count", F.inline("holders")
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), F.desc("group"))
    )
    ranked = shared.withColumn("rest", suffix_length.cast("bigint"))
    prefixes = store(
        ranked.filter(
            F.col("rest") * threshold.denominator
            >= F.col("set_size") * threshold.numerator
        )
    )

    # The smaller set of a similar pair has enough remaining shingles to match even a set of its own size.
    smaller_sets = prefixes.filter(meets_threshold("rest", "set_size")).groupBy("group")
    bounds = smaller_sets.agg(
        F.min(F.struct("set_size", "node")).alias("smallest"),
        F.max("rest").alias("most_rest"),
    )
    is_candidate = meets_threshold("rest", "smallest.set_size") & meets_threshold(
        "most_rest", "smallest.set_size"
    )
    candidates = skew_safe_join(prefixes, bounds, ["group"], "inner").filter(
        is_candidate
    )
    return candidates.selectExpr("group", "node", "node = smallest.node AS is_pivot")


def split_skewed_groups(
    skewed_members: DataFrame,
    payloads: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    block_weight: int,
) -> tuple[DataFrame, DataFrame]:
    """Split skewed groups, returning the members of the new subgroups and the members of the unsplit groups.

    ``skewed_members`` is the input to a ``SkewedGroupStrategy``, with each node in one group, and ``payloads``
    has the texts. A group is left unsplit if its subgroups overlap so much that they would cost more to compare.
    Either way, similar texts that are not yet connected still share a group.
    """
    nodes = skewed_members.selectExpr("node", "group AS crowd", "weight", "label")
    shingle_index = _build_shingle_index(
        shuffle_join(nodes, payloads, ["node"]), shingle_words
    )
    members = store(
        shuffle_join(_build_prefix_groups(shingle_index, threshold), nodes, ["node"])
    )
    subgroups = store(
        skew_safe_join(
            members, find_unresolved_groups(members, block_weight), ["group"], "inner"
        )
    )

    costs = subgroups.selectExpr("crowd", "probe_blocks AS excess").union(
        skewed_members.selectExpr("group", "-probe_blocks")
    )
    unsplit = store(
        costs.groupBy("crowd")
        .agg(F.sum("excess").alias("excess"))
        .filter("excess > 0")
        .select("crowd")
    )
    return (
        lookup_join(subgroups, unsplit, ["crowd"], "left_anti").select(
            "group", "node", "weight", "is_pivot"
        ),
        lookup_join(skewed_members, unsplit.toDF("group"), ["group"], "left_semi"),
    )
