"""Near-duplicate detection using MinHash LSH with odd-sketch verification.

Each document is represented as its set of ASCII-lowercased word shingles. Exact duplicates are collapsed
into one node. Nodes that share an LSH band are compared by their odd sketches, which yields candidate
clusters without shuffling any text. Only the texts in those clusters are then re-read and compared on
their full shingle sets, so there are no false positives. Large groups of similar texts that do not match,
such as pages generated from one template, are first pruned with an exact prefix filter.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.batches import (
    BatchColumns,
    sizes_to_offsets,
    to_list_array,
    map_texts,
)
from roadtoll.llm.components import SkewedGroupStrategy, components_within_groups
from roadtoll.llm.expressions import unpack_row, text_digest, pack_row
from roadtoll.llm.odd_sketch import OddSketcher
from roadtoll.llm.prefix_filter import split_skewed_groups
from roadtoll.llm.storage import store, materialize_with_row_ids
from roadtoll.llm.words import (
    distinct,
    hash_words,
    ngram_hashes,
    ngram_ids,
    split_words,
)
from roadtoll.operators.joins import lookup_join, skew_safe_join

BLOCK_ROWS = 256
BLOCK_BYTES = 4 * 1024 * 1024

# Leftover nodes are compared against their entire group only if they fit in this many blocks.
MAX_SKETCH_BLOCKS = 64
MAX_TEXT_BLOCKS = 2


def _compute_signatures(
    texts: pa.Array, shingle_words: int, sketcher: OddSketcher
) -> BatchColumns:
    words, offsets = split_words(pc.ascii_lower(texts))
    sizes, minhashes = sketcher.sample(
        *ngram_hashes(hash_words(words), offsets, shingle_words)
    )
    keys = sketcher.band_keys(minhashes)
    return [
        sizes,
        to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]),
        sketcher.fold(minhashes),
    ]


def _make_exact_matcher(
    texts: pa.Array, shingle_words: int, threshold: Fraction
) -> Callable[[int, np.ndarray], np.ndarray]:
    shingles, offsets = ngram_ids(*split_words(pc.ascii_lower(texts)), shingle_words)
    shingle_sets = [
        distinct(text_shingles) for text_shingles in np.split(shingles, offsets[1:-1])
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])

    def is_similar(probe: int, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(shingles) + 1, bool)
        in_probe[shingle_sets[probe]] = True
        is_shared = in_probe[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return (
            overlap * threshold.denominator
            >= (sizes[probe] + sizes[candidates] - overlap) * threshold.numerator
        )

    return is_similar


def _verify_candidates(
    candidates: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Find the connected components within each candidate cluster using exact Jaccard similarity."""
    texts = candidates.select("node", "payload")
    matcher = partial(
        _make_exact_matcher, shingle_words=shingle_words, threshold=threshold
    )

    def apply_prefix_filter(skewed_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        subgroups, dense = split_skewed_groups(
            skewed_groups, texts, shingle_words, threshold, BLOCK_BYTES
        )
        return components_within_groups(subgroups, texts, matcher, BLOCK_BYTES), dense

    skew_strategy = SkewedGroupStrategy(MAX_TEXT_BLOCKS, apply_prefix_filter)
    return components_within_groups(
        candidates.drop("payload"), texts, matcher, BLOCK_BYTES, skew_strategy
    )


def _cluster_texts(
    docs: DataFrame, shingle_words: int, threshold: float, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's signature, and ``(digest, component_id, is_first)`` for each text with duplicates."""
    sketcher = OddSketcher(threshold)
    texts = docs.select("doc_id", text_digest("text").alias("digest"), "text")
    signature_fn = partial(
        _compute_signatures, shingle_words=shingle_words, sketcher=sketcher
    )
    signatures = store(
        map_texts(
            texts, signature_fn, "n_shingles bigint, bands array<bigint>, sketch binary"
        )
    )
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    nodes = materialize_with_row_ids(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("payload"),
        ),
        "node",
    )

    buckets = nodes.select(
        F.explode("bands").alias("group"), "node", F.lit(1).alias("weight")
    )
    skew_strategy = SkewedGroupStrategy(
        MAX_SKETCH_BLOCKS,
        lambda skewed: (skewed.select("node", "largest"), skewed.limit(0)),
    )
    sketches = nodes.select("node", "payload")
    clusters = components_within_groups(
        buckets, sketches, sketcher.matcher, block_rows, skew_strategy
    )

    candidate_nodes = lookup_join(
        nodes.select("node", "digest", "doc_id"), clusters, ["node"], "inner"
    )
    candidate_texts = lookup_join(
        texts,
        candidate_nodes.withColumnRenamed("doc_id", "first_id"),
        ["digest"],
        "inner",
    )
    weight = F.greatest(F.octet_length("text"), F.lit(BLOCK_BYTES // block_rows))
    candidates = store(
        candidate_texts.filter("doc_id <=> first_id")
        .select(
            F.col("component").alias("group"),
            "node",
            weight.alias("weight"),
            F.col("text").alias("payload"),
        )
        .dropDuplicates(["node"])
    )
    components = _verify_candidates(
        candidates, shingle_words, Fraction(threshold).limit_denominator()
    )

    members = (
        lookup_join(
            nodes.select("node", "digest", "doc_id", "copies"),
            components,
            ["node"],
            "left",
        )
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("component", F.coalesce("component", "node"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "digest")
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("first"))
    duplicate_groups = skew_safe_join(
        members, representatives, ["component"]
    ).selectExpr(
        "digest", "first.doc_id AS component_id", "digest = first.digest AS is_first"
    )
    return signatures, duplicate_groups


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the lowest id in the connected component, and the document with that id is kept.
    A pair exactly at the threshold is missed with probability at most 2e-6. ``block_rows`` limits how
    much one task compares at a time and does not affect the result.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has no
    shingles and matches nothing. Duplicate rows get duplicate results. Null ids sort last and compare
    equal to each other. Other columns are ignored, and empty input gives empty output. Texts are never
    truncated, and a task needs roughly 20 times a text's size in memory.
    """
    signatures, duplicate_groups = _cluster_texts(
        docs, shingle_words, threshold, block_rows
    )
    joined = skew_safe_join(
        signatures.select("doc_id", "digest", "n_shingles"),
        duplicate_groups,
        ["digest"],
    )
    component_id = F.coalesce("component_id", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the component's lowest id is kept. If several rows have that id, only one is kept.
    """
    _, duplicate_groups = _cluster_texts(docs, shingle_words, threshold, block_rows)
    rows = docs.select(pack_row(docs), "doc_id", text_digest("text").alias("digest"))
    joined = lookup_join(rows, duplicate_groups, ["digest"])
    singletons = joined.filter("is_first IS NULL")
    representatives = joined.filter(
        "is_first AND doc_id <=> component_id"
    ).dropDuplicates(["digest"])
    return singletons.unionByName(representatives).select(unpack_row(docs))
