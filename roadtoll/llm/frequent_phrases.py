"""Frequent phrase mining by sampling and verification (Toivonen, 1996).

Phrases that are frequent in a sample form the proposal (the candidate set). Its *negative border* is
the set of other phrases whose subphrases are all proposed. A full pass counts the proposal and its
border exactly. A frequent border phrase is a *failure*, because longer phrases that contain it may
have been missed. Failures are added to the proposal, and the next pass counts only the new border
phrases. This repeats until a pass has no failures.

The border is never materialized: tasks identify a border phrase by looking up its two subphrases in
Bloom filters, one of bounded size per pass. An overfull filter returns more false positives, which
increases the number of phrases counted but does not affect the result.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.batches import BatchColumns, map_batches
from roadtoll.llm.bloom import BloomFilter
from roadtoll.llm.expressions import or_empty
from roadtoll.llm.phrase_tallies import (
    NEVER_PROPOSED,
    ProposalPassLookup,
    merge_bucket_counts,
    iter_language_blocks,
    phrase_hashes,
    count_phrases_for_pass,
)
from roadtoll.llm.storage import store, materialize_with_total
from roadtoll.operators.unions import union_all

log = logging.getLogger(__name__)

UNDETERMINED_LANGUAGE = "und"
SAMPLE_FRACTION = 0.1

# Lower the sample's proportional support threshold by this factor to reduce the number of failures.
THRESHOLD_SLACK = 0.8

# Bytes of input text per phrase bucket. A task aggregates one bucket at a time.
BUCKET_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class _Proposal:
    """The candidate phrases so far, as one broadcast Bloom filter of newly proposed phrases per pass."""

    filters: tuple[Broadcast, ...] = ()

    def expanded(self, phrases: DataFrame) -> "_Proposal":
        return _Proposal((*self.filters, BloomFilter.broadcast(phrases.select("hash"))))

    def proposed_in(self, hashes: np.ndarray) -> np.ndarray:
        passes = np.full(len(hashes), NEVER_PROPOSED)
        for pass_no, broadcast_filter in enumerate(self.filters):
            unmatched = np.flatnonzero(passes == NEVER_PROPOSED)
            passes[unmatched[broadcast_filter.value.may_hold(hashes[unmatched])]] = (
                pass_no
            )
        return passes


def _propose_all(hashes: np.ndarray) -> np.ndarray:
    return np.zeros(len(hashes), np.uint8)


def _count_phrases(
    texts: DataFrame,
    n_bytes: float,
    max_words: int,
    min_count: int,
    proposed_in: ProposalPassLookup,
    pass_no: int = 0,
) -> DataFrame:
    """Count this pass's phrases and return the frequent ones. ``n_bytes`` is the approximate size of ``texts``."""
    n_buckets = max(
        math.ceil(n_bytes / BUCKET_BYTES),
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for lang, block in iter_language_blocks(batches):
            for bucket_counts in count_phrases_for_pass(
                block, lang, max_words, proposed_in, pass_no, n_buckets
            ):
                yield [pa.repeat(lang, len(bucket_counts[0])), *bucket_counts]

    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for lang, phrases, counts in merge_bucket_counts(batches):
            keep_mask = (counts >= min_count) | (
                pc.binary_length(phrases).to_numpy() == 0
            )
            frequent = phrases.filter(keep_mask)
            hashes, lengths = phrase_hashes(frequent, lang)
            is_failure = (
                (0 < lengths)
                & (lengths < max_words)
                & (proposed_in(hashes) == NEVER_PROPOSED)
            )
            yield [
                pa.repeat(lang, len(frequent)),
                frequent,
                lengths,
                counts[keep_mask],
                hashes.view(np.int64),
                is_failure,
            ]

    partial_counts = map_batches(
        texts,
        count_blocks,
        "lang string, bucket bigint, phrases string, counts array<int>",
    )
    partitioned = partial_counts.repartition("bucket", "lang").sortWithinPartitions(
        "bucket", "lang"
    )
    schema = "lang string, phrase string, n_words int, count bigint, hash bigint, is_failure boolean"
    return map_batches(partitioned, filter_frequent, schema).withColumn(
        "found_in_pass", F.lit(pass_no + 1)
    )


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    sample_fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Find the phrases of 1 to ``max_words`` words that occur at least ``min_count`` times, per language.

    Texts are ASCII-lowercased, split into segments on ``.,;:!?`` and line breaks, and tokenized on spaces
    and tabs. Phrases never span segments, and overlapping occurrences are all counted.
    The result has ``lang``, ``phrase``, ``n_words``, the exact ``count``, and ``found_in_pass`` (1-based).
    Only ``found_in_pass`` depends on the sample, and there are at most ``max_words`` full passes. Each
    language also has a row for the empty phrase, whose count is the language's total word count.

    A null ``lang`` is treated as ``und`` and a null ``text`` as empty. Duplicate rows are counted each time,
    other columns are ignored, and empty input gives empty output. Each text must fit in a task's memory.
    """
    if min_count < 1 or not 1 <= max_words < NEVER_PROPOSED:
        raise ValueError(
            f"Phrases have 1 to {NEVER_PROPOSED - 1} words, and occur at least once"
        )
    texts = docs.select(
        F.coalesce("lang", F.lit(UNDETERMINED_LANGUAGE)).alias("lang"),
        or_empty("text").alias("text"),
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    # Maximum-length phrases are counted whether they are proposed or on the border, so skip them in the sample.
    sample_min_count = max(
        min(2, min_count), math.floor(THRESHOLD_SLACK * sample_fraction * min_count)
    )
    sample = texts.sample(float(sample_fraction), seed)
    sample_bytes = n_bytes * sample_fraction
    new_candidates = store(
        _count_phrases(
            sample, sample_bytes, max_words - 1, sample_min_count, _propose_all
        )
    )

    proposal, pass_results = _Proposal(), []
    while True:
        proposal = proposal.expanded(new_candidates)
        phrase_counts = _count_phrases(
            texts,
            n_bytes,
            max_words,
            min_count,
            proposal.proposed_in,
            len(pass_results),
        )
        frequent, n_failures = materialize_with_total(
            phrase_counts, F.count_if("is_failure")
        )
        pass_results.append(frequent)
        log.info(
            "Pass %d found %d frequent phrases on the border",
            len(pass_results),
            n_failures,
        )
        if not n_failures:
            break
        new_candidates = frequent.filter("is_failure")
    for broadcast_filter in proposal.filters:
        broadcast_filter.unpersist()
    return union_all(pass_results).drop("hash", "is_failure")
