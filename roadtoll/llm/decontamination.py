"""Detect verbatim or edited benchmark items in training documents using seed-and-extend alignment.

1. Build seeds for each item (see ``seeds``). Passages shared by many items become separate targets, so
   that a template phrase doesn't cause a many-to-many join between its documents and its items.
2. Scan the corpus and keep the few n-grams that may be seeds. Joining them to the seeds gives the
   candidate passages for each target.
3. Score each candidate passage against its target with word-level Smith-Waterman alignment. A shared passage
   is aligned once per occurrence, and its items are aligned only where it reaches the score threshold.

Case and punctuation are ignored throughout.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.alignment import GAP, MATCH, align
from roadtoll.llm.batches import (
    BatchColumns,
    sizes_to_offsets,
    to_list_array,
    map_batches,
    map_texts,
    slice_batches,
)
from roadtoll.llm.bloom import BloomFilter
from roadtoll.llm.expressions import or_empty, unpack_row, text_digest, pack_row
from roadtoll.llm.key_sums import count_keys
from roadtoll.llm.plain_words import plain_word_hashes
from roadtoll.llm.seeds import (
    SEED_WORDS,
    SeedFilter,
    build_distinctive_triple_seeds,
    rare_seeds,
    build_span_seeds,
    build_triple_seeds,
    word_places,
)
from roadtoll.llm.storage import store, materialize_with_row_ids, materialize_with_total
from roadtoll.operators.joins import lookup_join, shuffle_join, skew_safe_join

# Maximum number of item-specific words in a template slot that a shared passage can span.
SLOT_WORDS = 4

# A triple is in a shared passage's core if its item count is at least 1 / _CORE_RATIO of the most common triple's.
_CORE_RATIO = 4


@dataclass(frozen=True)
class SensitivityConfig:
    """Thresholds for selecting seeds and accepting matches.

    A word triple is a seed if its total surprisal reaches ``seed_bits``. A target's ``min_seeds`` rarest
    triples of each shape are always seeds. Triples found in more than ``seed_items`` items seed the
    shared passage that contains them, instead of each item.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It is a
    match if it reaches ``similarity`` of the item's maximum score. The threshold is at least the score of
    ``short_match`` matching words (or the whole item, if shorter) and at most that of ``long_match`` words.
    A single-word item matches every text containing that word, unless ``min_item_words`` excludes it.
    """

    seed_bits: float = 26.0
    seed_items: int = 8
    min_seeds: int = 8
    similarity: float = 0.5
    short_match: int = 8
    long_match: int = 13
    min_item_words: int = 1

    def needed_score(self, item_words: Column) -> Column:
        """Return the minimum score for a passage to match an item with ``item_words`` words."""
        min_words = F.least(item_words, F.lit(self.short_match))
        return MATCH * F.least(
            F.greatest(self.similarity * item_words, min_words), F.lit(self.long_match)
        )


def _sanitize_texts(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", F.make_valid_utf8(or_empty("text")))


def _min_match_words() -> Column:
    return F.ceil(F.col("needed") / MATCH).cast("int").alias("stretch")


def _deduplicate_items(benchmark: DataFrame, config: SensitivityConfig) -> DataFrame:
    def hash_words(texts: pa.Array) -> BatchColumns:
        words, offsets = plain_word_hashes(texts)
        return [to_list_array(words.view(np.int64), offsets)]

    texts = _sanitize_texts(
        benchmark.select(text_digest("text").alias("item_digest"), "text").distinct()
    )
    n_words = F.size("target_words")
    items = map_texts(texts, hash_words, "target_words array<bigint>").filter(
        n_words >= max(config.min_item_words, 1)
    )
    return materialize_with_row_ids(
        items.withColumn("needed", config.needed_score(n_words)).select(
            "*", _min_match_words()
        ),
        "target",
    )


def _compute_surprisals(items: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the surprisal (``bits``) of each item word that occurs in the corpus."""
    item_word_filter = BloomFilter.broadcast(items.select(F.explode("target_words")))

    def extract_word_keys(
        text_batch: pa.Array,
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        # Words rejected by the Bloom filter are in no item, so they are all counted under key 0.
        words, offsets = plain_word_hashes(text_batch)
        yield pa.array(
            (words * item_word_filter.value.may_hold(words)).view(np.int64)
        ), offsets

    word_counts, n_words = materialize_with_total(
        count_keys(texts, extract_word_keys, "bigint"), F.sum("count")
    )
    return word_counts.select(
        "key", F.log2((n_words + 1) / F.col("count")).alias("bits")
    )


def _find_shared_runs(
    starts: np.ndarray, item_counts: np.ndarray, min_match_words: int
) -> Iterator[np.ndarray]:
    """Yield the word positions of each run in an item that shared triples cover, if it is long enough to match.

    A short prefix or suffix found in far fewer items is trimmed. Otherwise a template would produce a
    separate target for every common word that follows it.
    """

    def get_covered_positions(triple_indices: np.ndarray) -> np.ndarray:
        return np.unique(np.add.outer(starts[triple_indices], range(SEED_WORDS)))

    for run in np.split(
        np.arange(len(starts)),
        np.flatnonzero(np.diff(starts) > SEED_WORDS + SLOT_WORDS) + 1,
    ):
        core = run[item_counts[run] * _CORE_RATIO >= item_counts[run].max()]
        if len(get_covered_positions(core)) >= min_match_words:
            first = (
                core[0]
                if core[0] - run[0] < min_match_words - SEED_WORDS + 1
                else run[0]
            )
            last = (
                core[-1]
                if run[-1] - core[-1] < min_match_words - SEED_WORDS + 1
                else run[-1]
            )
            run = np.arange(first, last + 1)
        if len(get_covered_positions(run)) >= min_match_words:
            yield get_covered_positions(run)


def _extract_shared_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[BatchColumns]:
    for batch in batches:
        rows = []
        for item in batch.to_pylist():
            words, (starts, item_counts) = (
                np.array(item["target_words"]),
                np.array(item["triples"]).T,
            )
            item_fields = item["target"], len(words), item["needed"]
            rows += [
                (*item_fields, run[0], run[-1], words[run])
                for run in _find_shared_runs(starts, item_counts, item["stretch"])
            ]
        yield list(zip(*rows))


def _find_shared_passages(
    items: DataFrame, shared_triples: DataFrame
) -> tuple[DataFrame, int]:
    """Return the shared passages in each ``item`` and the row count. Shared passages have negative target IDs."""
    sorted_triples = F.sort_array(F.collect_list(F.array("place", "holders"))).alias(
        "triples"
    )
    item_triples = (
        shared_triples.filter("shape = 0").groupBy("target").agg(sorted_triples)
    )
    schema = "item bigint, n_words int, needed double, first bigint, last bigint, target_words array<bigint>"
    passages = map_batches(
        shuffle_join(items, item_triples, ["target"]), _extract_shared_passages, schema
    )
    target_id = F.bitwise_not(F.shiftrightunsigned(F.xxhash64("target_words"), 1))
    return materialize_with_total(
        passages.withColumn("target", target_id), F.count("*")
    )


def _scan(
    batches: Iterator[pa.RecordBatch], seeds: SeedFilter
) -> Iterator[BatchColumns]:
    """Yield the documents with an n-gram that may be a seed, along with their words and those n-grams."""
    for batch in slice_batches(batches, "text"):
        words, offsets = plain_word_hashes(batch["text"])
        positions, hashes = seeds.hits(words)
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        n_hits = np.bincount(row_indices, minlength=len(batch))
        hit_columns = [
            to_list_array(values, sizes_to_offsets(n_hits))
            for values in (hashes, positions - offsets[row_indices])
        ]
        columns = [
            batch["doc_id"],
            batch["digest"],
            to_list_array(words.view(np.int64), offsets),
            *hit_columns,
        ]
        yield [column.filter(n_hits > 0) for column in columns]


def _passages(origins: DataFrame, suspects: DataFrame) -> DataFrame:
    """Group hits by estimated target start (``origin``) and extract all words an alignment through them can reach.

    The padding is bounded because an alignment's insertion penalties cannot exceed the score of a full verbatim match.
    """
    n_words = F.col("n_words")
    padding = n_words * (MATCH // -GAP)
    regions = origins.groupBy(
        "suspect", "target", n_words, F.floor(F.col("origin") / padding)
    ).agg(
        F.greatest(F.min("origin") - padding, F.lit(0)).alias("first"),
        (F.max("origin") + n_words + padding).alias("last"),
    )
    with_words = skew_safe_join(
        regions, suspects.select("suspect", "words"), ["suspect"], "inner"
    )
    passage = F.slice("words", F.col("first") + 1, F.col("last") - F.col("first"))
    return with_words.select("suspect", "target", "first", passage.alias("passage"))


def _align_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
    for batch in batches:
        pairs = zip(batch["target_words"], batch["passage"])
        alignments = [
            align(target.values.to_numpy(), passage.values.to_numpy())
            for target, passage in pairs
        ]
        score, start, stop = np.array(alignments).T
        passage_start = batch["first"].to_numpy()
        yield [
            batch["suspect"],
            batch["target"],
            batch["needed"],
            score,
            passage_start + start,
            passage_start + stop,
        ]


def _align_candidates(
    origins: DataFrame, suspects: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the alignments that reach the score threshold, skipping passages that lack too many target words."""
    target_lookup = targets.select("target", "target_words", "needed")
    pairs = lookup_join(
        _passages(origins, suspects), target_lookup, ["target"], "inner"
    )
    candidate_pairs = pairs.filter(
        f"{MATCH} * (size(target_words) - size(array_except(target_words, passage))) >= needed"
    )
    schema = "suspect bigint, target bigint, needed double, score int, start_word int, stop_word int"
    return (
        map_batches(candidate_pairs, _align_passages, schema)
        .filter("score >= needed")
        .drop("needed")
    )


def _estimate_item_start_ranges(
    shared_matches: DataFrame, item_passages: DataFrame
) -> DataFrame:
    """Return the earliest and latest start position of each item whose threshold a shared passage match reaches."""
    matched_items = skew_safe_join(
        shared_matches, item_passages.drop("target_words"), ["target"], "inner"
    ).filter("score >= needed")
    origin_sql = "explode(array(start_word - last, stop_word - first)) AS origin"
    return matched_items.selectExpr("suspect", "item AS target", "n_words", origin_sql)


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: SensitivityConfig
) -> DataFrame:
    """Return the best match of each distinct item text in each document row."""
    texts = _sanitize_texts(
        docs.select(
            F.col("doc_id").cast("bigint"), text_digest("text").alias("digest"), "text"
        )
    )
    items = _deduplicate_items(benchmark, config)
    get_word_positions = partial(
        word_places,
        surprisals=_compute_surprisals(items, texts),
        longest_stretch=config.long_match,
    )
    select_rare_seeds = partial(
        rare_seeds, seed_bits=config.seed_bits, min_seeds=config.min_seeds
    )

    word_positions = store(get_word_positions(items))
    item_counts = (
        build_triple_seeds(word_positions)
        .groupBy("seed")
        .agg(F.count_distinct("target").alias("holders"))
    )
    triples = store(
        skew_safe_join(build_triple_seeds(word_positions), item_counts, ["seed"])
    )
    is_shared = F.col("holders") > config.seed_items
    seeds = build_span_seeds(word_positions).unionByName(
        select_rare_seeds(
            build_distinctive_triple_seeds(triples, is_shared).drop("holders")
        )
    )
    item_passages, n_shared = _find_shared_passages(items, triples.filter(is_shared))
    shared_targets = (
        item_passages.groupBy("target", "target_words")
        .agg(F.min("needed").alias("needed"))
        .select("*", _min_match_words())
    )
    seeds = store(
        seeds.unionByName(
            select_rare_seeds(build_triple_seeds(get_word_positions(shared_targets)))
        )
        if n_shared
        else seeds
    )

    scan_schema = "doc_id bigint, digest binary, words array<bigint>, seed array<bigint>, found_at array<int>"
    candidate_docs = materialize_with_row_ids(
        map_batches(texts, partial(_scan, seeds=SeedFilter.of(seeds)), scan_schema),
        "suspect",
    )
    candidate_ngrams = candidate_docs.select(
        "suspect", F.inline(F.arrays_zip("seed", "found_at"))
    )
    hits = skew_safe_join(candidate_ngrams, seeds, ["seed"], "inner")
    origins = hits.selectExpr(
        "suspect", "target", "n_words", "found_at - place AS origin"
    )
    if n_shared:
        shared_matches = _align_candidates(
            origins.filter("target < 0"), candidate_docs, shared_targets
        )
        origins = origins.filter("target >= 0").union(
            _estimate_item_start_ranges(shared_matches, item_passages)
        )

    best_alignment = F.min(
        F.struct((-F.col("score")).alias("rank"), "start_word", "stop_word", "score")
    ).alias("best")
    best_matches = (
        _align_candidates(origins, candidate_docs, items)
        .groupBy("suspect", "target")
        .agg(best_alignment)
    )
    item_metadata = items.select(
        "target", "item_digest", F.size("target_words").alias("item_words")
    )
    with_doc_ids = skew_safe_join(
        best_matches,
        candidate_docs.select("suspect", "doc_id", "digest"),
        ["suspect"],
        "inner",
    )
    return lookup_join(with_doc_ids, item_metadata, ["target"], "inner")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SensitivityConfig = SensitivityConfig(),
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) found in it.

    The result has ``doc_id``, ``item_id``, the best alignment's ``score``, its ``similarity`` (1 for a full
    verbatim copy), and its span from ``start_word`` to ``stop_word`` (exclusive). Ties go to the earliest
    alignment. Every verbatim copy is found, for items of any length and in any script. An edited copy
    is found if it keeps three rare words with at most one other word between consecutive ones.

    Null texts and texts without words never match, on either side. Long texts are searched in full. IDs are
    only passed through, so duplicate rows on either side produce duplicate matches. Other columns are ignored,
    and the result is empty if either table is empty.
    """
    item_ids = benchmark.select("item_id", text_digest("text").alias("item_digest"))
    return lookup_join(
        _find_best_matches(docs, benchmark, config), item_ids, ["item_digest"], "inner"
    ).selectExpr(
        "doc_id",
        "item_id",
        "best.score",
        f"best.score / ({MATCH} * item_words) AS similarity",
        "best.start_word",
        "best.stop_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SensitivityConfig = SensitivityConfig(),
) -> DataFrame:
    """Drop the rows whose text has a match in ``find_contamination``, preserving all columns."""
    contaminated_digests = (
        _find_best_matches(docs, benchmark, config).select("digest").distinct()
    )
    packed_rows = docs.select(pack_row(docs), text_digest("text").alias("digest"))
    return lookup_join(
        packed_rows, contaminated_digests, ["digest"], "left_anti"
    ).select(unpack_row(docs))
