"""Remove passages that recur in a corpus, using sharded Aho-Corasick automata.

The number of passages grows with the corpus, so a single automaton cannot hold them all, and
scanning every document against every shard is too expensive. Windows are sharded by anchor instead:

1. Split all documents into anchored spans (see ``word_windows``). A span with a unique anchor has
   no recurring window. Extract the text of the remaining spans and deduplicate it.
2. Each shard verifies word for word which passages recur, storing their text and count but not their locations.
3. Each shard compiles its passages into an automaton and streams its spans through it.

An anchor with many distinct spans, such as a line that appears on a third of all pages, would skew
its shard. Its spans are split into single windows, which are distributed by their own hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtoll import folders
from roadtoll.llm.batches import (
    BatchColumns,
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    map_batches,
    places,
    to_byte_buffer,
    slice_batches,
    chunk_by_size,
    rebatch_by_key,
)
from roadtoll.llm.expressions import (
    document_key,
    or_empty,
    unpack_row,
    text_digest,
    pack_row,
)
from roadtoll.llm.phrase_automaton import MAX_VOCABULARY, PhraseAutomaton
from roadtoll.llm.storage import store, materialize_with_total
from roadtoll.llm.word_windows import (
    verify_passages,
    find_anchored_spans,
    rolling_hashes,
)
from roadtoll.llm.words import hash_words, join_word_runs, split_words
from roadtoll.operators.joins import broadcast_if_small, skew_safe_join

WINDOW_WORDS = 35

# Target number of words per shard, small enough for its automaton to fit in the CPU cache.
SHARD_WORDS = 1 << 15

# An anchor is treated as skewed once it has roughly 2**SKEW_BUCKET_BITS distinct spans.
SKEW_BUCKET_BITS = 11

_CUT_WORDS_PER_STEP = 1 << 20
_DOCUMENT_KEY = ["owner", "version"]
_PASSAGE_KEY = ["shard", "passage"]
_ADDED_COLUMNS = ("n_words", "n_removed", "removed_spans", "kept_text")


def _extract_anchored_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each span's location and anchor. ``rank`` has bit n set for one in 2^(n+1) distinct span texts."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in slice_batches(batches, "text"):
            words, offsets = split_words(batch["text"])
            spans = find_anchored_spans(
                hash_words(words), offsets, window, anchor_words=-(-window // 3)
            )
            doc_keys = [batch[name].take(spans.text) for name in _DOCUMENT_KEY]
            yield [
                *doc_keys,
                spans.start,
                spans.windows,
                spans.anchor,
                spans.wording & -spans.wording,
            ]

    schema = "owner bigint, version bigint, start int, windows int, anchor bigint, rank bigint"
    return store(map_batches(texts, extract_spans, schema))


def _find_candidate_spans(spans: DataFrame, crowd_bits: int) -> DataFrame:
    """Collect each document's spans whose anchor occurs more than once. Skewed anchors are set to null.

    The number of distinct spans per anchor is estimated from their ranks (Flajolet and Martin, 1985).
    """
    rank_mask = 2**crowd_bits - 1
    repeated_anchors = (
        spans.groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            F.expr(f"bit_or(rank) & {rank_mask} = {rank_mask} AS is_crowded"),
        )
        .filter("uses > 1")
    )
    candidate = F.expr("struct(start, windows, if(is_crowded, NULL, anchor) AS anchor)")
    joined = skew_safe_join(spans, repeated_anchors, ["anchor"], "inner")
    return joined.groupBy(_DOCUMENT_KEY).agg(
        F.collect_set(candidate).alias("candidates")
    )


def _extract_candidate_text(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return each candidate's text, sharding ``key`` and locations, deduplicated within each chunk of a batch."""

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in slice_batches(batches, "text"):
            words, offsets = split_words(batch["text"])
            starts, window_counts, anchors = batch["candidates"].flatten().flatten()
            is_skewed = anchors.is_null().to_numpy(zero_copy_only=False)
            span_idx, window_idx = places(
                np.where(is_skewed, window_counts.to_numpy(), 1)
            )
            doc_idx = places(batch["candidates"].value_lengths().to_numpy())[0][
                span_idx
            ]
            start = (starts.to_numpy()[span_idx] + window_idx).astype(np.int32)
            first_word = offsets[doc_idx] + start
            length = (
                np.where(is_skewed, 1, window_counts.to_numpy())[span_idx] + window - 1
            )
            key = anchors.fill_null(0).to_numpy()[span_idx]
            if is_skewed.any():
                key = np.where(
                    is_skewed[span_idx],
                    rolling_hashes(hash_words(words), window).view(np.int64)[
                        first_word
                    ],
                    key,
                )
            doc_keys = [batch[name].take(doc_idx) for name in _DOCUMENT_KEY]
            locations = pa.StructArray.from_arrays(
                [*doc_keys, pa.array(start)], [*_DOCUMENT_KEY, "offset"]
            )
            for chunk in chunk_by_size(length, _CUT_WORDS_PER_STEP):
                encoded = join_word_runs(
                    words, first_word[chunk], length[chunk]
                ).dictionary_encode()
                codes = encoded.indices.to_numpy()
                order = np.argsort(codes) + chunk.start
                group_offsets = sizes_to_offsets(np.bincount(codes))
                yield [
                    key[order[group_offsets[:-1]]],
                    encoded.dictionary,
                    to_list_array(locations.take(order), group_offsets),
                ]

    schema = "key bigint, text string, places array<struct<owner bigint, version bigint, offset int>>"
    return map_batches(
        skew_safe_join(texts, candidates, _DOCUMENT_KEY, "inner"), extract_text, schema
    )


def _partition_by_shard(rows: DataFrame) -> DataFrame:
    return rows.repartition("shard").sortWithinPartitions("shard")


def _verify_candidates(candidate_texts: DataFrame, window: int) -> DataFrame:
    def verify_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in rebatch_by_key(batches, "shard"):
            source_idx, passages, counts = verify_passages(
                batch["text"], batch["copies"].to_numpy(), window
            )
            yield [batch["shard"].take(source_idx), passages, counts]

    return map_batches(
        _partition_by_shard(candidate_texts),
        verify_shards,
        "shard bigint, text string, occurrences bigint",
    )


def _match_shard_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
    """Build automata from each shard's passages (rows with a null digest) and match its other rows against them."""
    for batch in rebatch_by_key(batches, "shard"):
        _, shard_starts, shard_sizes = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard in map(batch.slice, shard_starts, shard_sizes):
            passages = shard["text"].filter(shard["digest"].is_null())
            candidates = shard.drop_null()
            for chunk in chunk_by_size(
                pc.binary_length(passages).to_numpy(), MAX_VOCABULARY
            ):
                text_idx, start, stop, phrase_idx = PhraseAutomaton(
                    passages[chunk]
                ).find(candidates["text"])
                matched_rows, match_counts = np.unique(text_idx, return_counts=True)
                match_spans = pa.StructArray.from_arrays(
                    [start.astype(np.int32), stop.astype(np.int32)], ["start", "stop"]
                )
                list_columns = [
                    to_list_array(values, sizes_to_offsets(match_counts))
                    for values in (match_spans, pa.array(phrase_idx + chunk.start))
                ]
                yield [
                    candidates["shard"].take(matched_rows),
                    candidates["digest"].take(matched_rows),
                    *list_columns,
                ]


class RecurringPassages:
    """Index of the passages that recur in a ``text`` column. Building it scans the documents twice.

    ``passages`` holds each passage's ``shard``, ``text`` and ``occurrences``. Every window that occurs at
    least twice belongs to exactly one passage. ``shard_words`` and ``crowd_bits`` only affect how the work
    is partitioned and where passages are split, never which words they cover.
    """

    def __init__(
        self,
        docs: DataFrame,
        window: int = WINDOW_WORDS,
        shard_words: int = SHARD_WORDS,
        crowd_bits: int = SKEW_BUCKET_BITS,
    ) -> None:
        if window < 1:
            raise ValueError("A window has at least one word")
        texts = docs.select(*document_key(), or_empty("text").alias("text"))
        candidate_texts = _extract_candidate_text(
            texts,
            _find_candidate_spans(_extract_anchored_spans(texts, window), crowd_bits),
            window,
        )
        self._cuttings, row_count = materialize_with_total(
            candidate_texts, F.count("*")
        )
        shard = F.pmod("key", F.lit(row_count * window // shard_words + 1)).alias(
            "shard"
        )
        self._wordings = self._cuttings.groupBy(shard, "text").agg(
            F.sum(F.size("places")).alias("copies")
        )
        self.passages = store(_verify_candidates(self._wordings, window))

    def locate(self) -> DataFrame:
        """Return every passage occurrence as its ``document_key`` and the word range ``[start, stop)``.

        A passage is identified by its ``shard`` and by ``passage``, its index within that shard.
        """
        digest = text_digest("text").alias("digest")
        candidates = self._wordings.select(
            "shard", "text", F.lit(True).alias("is_searched")
        )
        shards = _partition_by_shard(
            candidates.union(self.passages.select("shard", "text", F.lit(False)))
        )
        labelled = shards.select(
            "shard", "text", F.when(F.col("is_searched"), digest).alias("digest")
        )
        schema = "shard bigint, digest binary, matches array<struct<start int, stop int>>, passages array<bigint>"
        matches = store(map_batches(labelled, _match_shard_passages, schema))
        return (
            skew_safe_join(
                self._cuttings.select(digest, "places"), matches, ["digest"], "inner"
            )
            .select(F.inline("places"), "shard", "matches", "passages")
            .selectExpr("*", "posexplode(matches) AS (match_no, span)")
            .withColumn("passage", F.expr("passages[match_no]"))
            .selectExpr(
                *_DOCUMENT_KEY,
                "offset + span.start AS start",
                "offset + span.stop AS stop",
                *_PASSAGE_KEY,
            )
        )

    def locate_repeats(self) -> DataFrame:
        """Like ``locate``, but exclude each passage's first occurrence, ordered by ``document_key`` and ``start``."""
        occurrences = store(self.locate())
        location = F.struct(*_DOCUMENT_KEY, "start")
        first_occurrences = occurrences.groupBy(_PASSAGE_KEY).agg(
            F.min(location).alias("first")
        )
        return (
            skew_safe_join(occurrences, first_occurrences, _PASSAGE_KEY, "inner")
            .filter(location != F.col("first"))
            .drop("first")
        )


def _merge_overlapping_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent word spans. A merged span ends where no span is still open."""
    return (
        occurrences.groupBy(_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "stop")).alias("found"))
        .selectExpr(
            *_DOCUMENT_KEY,
            "sort_array(found.start) AS starts",
            "sort_array(found.stop) AS stops",
        )
        .selectExpr(
            *_DOCUMENT_KEY,
            "filter(starts, (word, n) -> n = 0 OR word > get(stops, n - 1)) AS start",
            "filter(stops, (word, n) -> n = size(stops) - 1 OR word < get(starts, n + 1)) AS stop",
        )
        .select(*_DOCUMENT_KEY, F.arrays_zip("start", "stop").alias("removed_spans"))
    )


def _strip_spans(texts: pa.Array, removed_spans: pa.Array) -> BatchColumns:
    """Return each text's original word count, and its bytes with the spans and their trailing whitespace removed."""
    data, offsets = to_byte_buffer(texts)
    is_whitespace = (data == 32) | (data - np.uint8(9) <= 4)
    follows_whitespace = np.append(True, is_whitespace)
    follows_whitespace[offsets] = True
    word_starts = np.append(
        np.flatnonzero(follows_whitespace[:-1] & ~is_whitespace), len(data)
    )
    first_word = np.searchsorted(word_starts, offsets)

    doc_idx = places(removed_spans.value_lengths().to_numpy())[0]
    byte_bounds = [
        word_starts[first_word[doc_idx] + bound.to_numpy()]
        for bound in removed_spans.flatten().flatten()
    ]
    removed_ranges = np.minimum(
        np.stack(byte_bounds, axis=1), offsets[doc_idx + 1, None]
    )
    run_lengths = np.diff(removed_ranges.ravel(), prepend=0, append=len(data))
    removed_sizes = np.bincount(
        doc_idx, removed_ranges[:, 1] - removed_ranges[:, 0], len(texts)
    ).astype(np.int64)
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    return [
        np.diff(first_word),
        to_binary_array(kept_bytes, offsets - sizes_to_offsets(removed_sizes)),
    ]


def remove_recurring_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    keep_first: bool = False,
    **sharding_options: int,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs at another position.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first, even if they overlap or are in the same document. Every row of ``docs`` gains
    ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word offsets, ``stop`` exclusive) and
    ``kept_text``, in which each word keeps its trailing whitespace. Existing columns with those names
    are replaced, and all others are preserved. ``sharding_options`` is forwarded to ``RecurringPassages``.

    Null text is treated as empty, and text shorter than a window is unchanged. Text length is limited
    only by task memory. Duplicate rows count as copies of each other, so all their windows are
    removed. IDs may be null or non-unique. Empty input produces empty output.

    With ``keep_first``, a sequence is removed only if it also occurs earlier, so the corpus keeps one
    copy. Documents are ordered by ``doc_id``, with null treated as 0 and ties broken by a hash of the
    text. Rows with the same ID and text therefore share a position and keep the same words.
    """
    with folders.scratch():
        passage_index = RecurringPassages(docs, window, **sharding_options)
        removed_spans = broadcast_if_small(
            _merge_overlapping_spans(
                passage_index.locate_repeats() if keep_first else passage_index.locate()
            )
        )
    joined = skew_safe_join(
        docs.select(pack_row(docs), *document_key()), removed_spans, _DOCUMENT_KEY
    )
    rows = joined.selectExpr("row", "coalesce(removed_spans, array()) AS removed_spans")

    def strip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        with_text = (
            batch.append_column("text", batch["row"].field("text").fill_null(""))
            for batch in batches
        )
        for chunk in slice_batches(with_text, "text"):
            yield [
                chunk["row"],
                chunk["removed_spans"],
                *_strip_spans(chunk["text"], chunk["removed_spans"]),
            ]

    schema = StructType(
        [*rows.schema, *StructType.fromDDL("n_words bigint, kept_text binary")]
    )
    return map_batches(rows, strip_batches, schema).select(
        *unpack_row(docs, _ADDED_COLUMNS),
        "n_words",
        F.expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"
        ),
        "removed_spans",
        F.col("kept_text").cast("string"),
    )
