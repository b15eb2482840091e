"""Select seeds from benchmark passages and find candidate seed matches in documents.

A *target* is a benchmark item, or a passage shared by many items. It has two kinds of seeds:

- Span seeds cover each span of the minimum length that counts as a copy (the ``stretch`` column). They find
  every verbatim copy, however short or common its words, and every match is a true copy.
- Triple seeds are rare word triples that find edited copies. A triple may skip one word between its words,
  in both the target and the document, so it tolerates substitutions, insertions and deletions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.llm.bloom import BloomFilter
from roadtoll.operators.joins import skew_safe_join

# Offsets of a triple's words, relative to its first word.
SEED_SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 2, 4))
SEED_WORDS = 3

# Target and document shapes pair up in 16 ways, so a triple must be 16 times rarer to be matched with gaps.
GAP_BITS = 4


def _combine_word_hashes(word_hashes: Column) -> Column:
    """Combine an array of word hashes into one hash, equivalent to repeatedly applying ``_extend_hashes``."""

    def extend_hash(acc: Column, word_hash: Column) -> Column:
        return (
            F.shiftleft(acc, 1)
            .bitwiseOR(F.shiftrightunsigned(acc, 63))
            .bitwiseXOR(word_hash)
        )

    return F.aggregate(word_hashes, F.lit(0).cast("bigint"), extend_hash)


def _extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return (hashes << 1 | hashes >> 63) ^ word_hashes


def word_places(
    targets: DataFrame, surprisals: DataFrame, longest_stretch: int
) -> DataFrame:
    """Return one row per target word, with a lookahead window of ``words`` and their surprisal in ``bits``.

    The surprisal is null for a word that appears in no document.
    """
    words_df = targets.select(
        "target",
        "stretch",
        F.size("target_words").alias("n_words"),
        F.posexplode("target_words").alias("place", "key"),
    )
    lookahead_window = (
        Window.partitionBy("target")
        .orderBy("place")
        .rowsBetween(0, max(longest_stretch - 1, SEED_SHAPES[-1][-1]))
    )
    following = (
        F.collect_list(F.struct("key", "bits"))
        .over(lookahead_window)
        .alias("following")
    )
    positions_df = skew_safe_join(words_df, surprisals, ["key"]).select(
        "target", "stretch", "n_words", "place", following
    )
    return positions_df.selectExpr(
        "* EXCEPT (following)", "following.key AS words", "following.bits AS bits"
    )


def build_triple_seeds(positions_df: DataFrame) -> DataFrame:
    """Return every triple in the output of ``word_places``, with its ``shape``, ``seed`` hash and total ``bits``."""

    def build_triple(shape_index: int, shape: Sequence[int]) -> Column:
        seed = _combine_word_hashes(
            F.array(*[F.get("words", offset) for offset in shape])
        )
        bits = sum(F.get("bits", offset) for offset in shape)
        return F.struct(
            F.lit(shape_index).alias("shape"), seed.alias("seed"), bits.alias("bits")
        )

    triples = F.inline(
        F.array(
            *[build_triple(*indexed_shape) for indexed_shape in enumerate(SEED_SHAPES)]
        )
    )
    return positions_df.select("target", "n_words", "place", triples).filter(
        "seed IS NOT NULL"
    )


def build_distinctive_triple_seeds(
    candidates: DataFrame, is_shared: Column
) -> DataFrame:
    """Keep the unshared triples that have at most one word covered by a shared contiguous triple.

    Words that always co-occur carry little more information than one of them alone.
    """
    overlap_window = (
        Window.partitionBy("target")
        .orderBy("place")
        .rangeBetween(1 - SEED_WORDS, SEED_SHAPES[-1][-1])
    )
    shared_starts = F.collect_list(
        F.when(is_shared & (F.col("shape") == 0), F.col("place"))
    ).over(overlap_window)

    def is_covered(offset: Column) -> Column:
        return F.exists(
            "shared_starts",
            lambda start: (F.col("place") + offset - start).between(0, SEED_WORDS - 1),
        )

    offsets = F.lit([list(shape) for shape in SEED_SHAPES])[F.col("shape")]
    is_distinctive = ~is_shared & (F.size(F.filter(offsets, is_covered)) <= 1)
    return (
        candidates.withColumn("shared_starts", shared_starts)
        .filter(is_distinctive)
        .drop("shared_starts")
    )


def rare_seeds(candidates: DataFrame, seed_bits: float, min_seeds: int) -> DataFrame:
    """Keep the triples that are rare, or among the rarest for their target and shape.

    Triples with a word that appears in no document cannot match and are dropped.
    """
    rank = F.row_number().over(
        Window.partitionBy("target", "shape").orderBy(F.desc("bits"), "place")
    )
    with_gaps = (F.col("bits") >= seed_bits + GAP_BITS) | (rank <= min_seeds)
    flagged_df = candidates.filter("bits IS NOT NULL").withColumn(
        "with_gaps", with_gaps
    )
    selected_df = flagged_df.filter(f"with_gaps OR shape = 0 AND bits >= {seed_bits}")
    return selected_df.selectExpr(
        "* EXCEPT (shape, bits)", "seed AS opening", f"{SEED_WORDS} AS length"
    )


def build_span_seeds(positions_df: DataFrame) -> DataFrame:
    """Return a seed for each span in the output of ``word_places``, with its prefix hash as ``opening``."""
    span_length = F.col("stretch")
    return positions_df.filter(F.size("words") >= span_length).select(
        "target",
        "n_words",
        "place",
        _combine_word_hashes(F.slice("words", 1, span_length)).alias("seed"),
        F.lit(False).alias("with_gaps"),
        _combine_word_hashes(
            F.slice("words", 1, F.least(span_length, F.lit(SEED_WORDS)))
        ).alias("opening"),
        span_length.alias("length"),
    )


@dataclass(frozen=True)
class SeedFilter:
    """Three bounded-size Bloom filters that let a scan discard nearly all non-seed hashes."""

    seeds: Broadcast
    with_gaps: Broadcast
    openings: Broadcast
    lengths: frozenset[int]

    @classmethod
    def of(cls, seeds: DataFrame) -> "SeedFilter":
        """Build and broadcast the filters from a materialized DataFrame of seeds."""
        key_dfs = [
            seeds.select("seed"),
            seeds.filter("with_gaps").select("seed"),
            seeds.select("opening"),
        ]
        return cls(
            *map(BloomFilter.broadcast, key_dfs),
            frozenset(seeds.agg(F.collect_set("length")).first()[0]),
        )

    def _possible_hits(
        self, word_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        padded = np.append(
            word_hashes, np.zeros(max([SEED_SHAPES[-1][-1], *self.lengths]), np.uint64)
        )

        def hash_shape(shape: Sequence[int]) -> np.ndarray:
            return (
                _extend_hashes(
                    hash_shape(shape[:-1]), padded[shape[-1] :][: len(word_hashes)]
                )
                if shape[1:]
                else word_hashes
            )

        def probe_filter(
            seeds: Broadcast, hashes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            indices = np.flatnonzero(seeds.value.may_hold(hashes))
            return indices, hashes[indices]

        for shape in SEED_SHAPES[1:]:
            yield probe_filter(self.with_gaps, hash_shape(shape))
        for length in self.lengths.intersection(range(SEED_WORDS)):
            yield probe_filter(self.seeds, hash_shape(range(length)))
        starts, hashes = probe_filter(self.openings, hash_shape(SEED_SHAPES[0]))
        for length in range(SEED_WORDS, max(self.lengths, default=0) + 1):
            indices, matched_hashes = probe_filter(self.seeds, hashes)
            yield starts[indices], matched_hashes
            hashes = _extend_hashes(hashes, padded[starts + length])

    def hits(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of candidate seeds in ``word_hashes``, in ascending order, and their hashes."""
        positions, hashes = map(np.concatenate, zip(*self._possible_hits(word_hashes)))
        order = np.argsort(positions)
        return positions[order], hashes[order].view(np.int64)
