"""Count candidate phrases per block of texts for a mining pass, and merge the partial counts.

Each partial count row packs many phrases, which keeps per-row shuffle overhead low.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadtoll.llm.batches import (
    BatchColumns,
    to_binary_array,
    to_list_array,
    to_byte_buffer,
    slice_batches,
)
from roadtoll.llm.words import hash_words, mix64, split_words

# Bytes of text counted per block. Larger blocks pre-aggregate more duplicates but use more memory.
BLOCK_BYTES = 6 * 1024 * 1024

# Sentinel pass number for a phrase whose two subphrases are not both in any proposal so far.
NEVER_PROPOSED = np.uint8(255)

# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(SEGMENT_DELIMITERS, b"\n" * len(SEGMENT_DELIMITERS)))
)
_PENDING_PHRASES = 1 << 20

ProposalPassLookup = Callable[[np.ndarray], np.ndarray]
"""Maps each phrase hash to the first pass whose proposal contains the phrase, or ``NEVER_PROPOSED``."""


def _iter_key_runs(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield the key values and rows of each run of consecutive rows with equal keys."""
    changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.any(changes, axis=0)) + 1, len(batch)]
    ):
        yield tuple(batch[key][start].as_py() for key in keys), batch[start:stop]


def iter_language_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield a task's texts in single-language blocks of bounded size."""

    def group_by_language(
        chunks: list[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Array]]:
        for (lang,), rows in (
            _iter_key_runs(pa.concat_batches(chunks).sort_by("lang"), ["lang"])
            if chunks
            else ()
        ):
            yield lang, rows["text"]

    buffer, buffered_bytes = [], 0
    for chunk in slice_batches(batches, "text"):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield from group_by_language(buffer)
            buffer, buffered_bytes = [], 0
    yield from group_by_language(buffer)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of the texts and the word offsets of each delimited segment."""
    data, offsets = to_byte_buffer(texts)
    normalized = to_binary_array(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8), offsets
    )
    return split_words(
        pc.split_pattern(normalized.cast(pa.binary()).view(pa.string()), "\n").values
    )


def _word_hashes(words: pa.Array, lang: str) -> np.ndarray:
    return hash_words(words) ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))


def _extend_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Extend each phrase hash by one word. The empty phrase hashes to 0, which ``mix64`` leaves unchanged."""
    return mix64(hashes) + next_word_hashes


def phrase_hashes(phrases: pa.Array, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's hash and word count. The hashes match those computed during a counting pass."""
    words, offsets = split_words(phrases)
    word_hashes = _word_hashes(words, lang)
    lengths = np.diff(offsets)
    hashes = np.zeros(len(phrases), np.uint64)
    for position in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > position)
        hashes[active] = _extend_hashes(
            hashes[active], word_hashes[offsets[active] + position]
        )
    return hashes, lengths


def _count_by_bucket(
    phrases: pa.Array, hashes: np.ndarray, buckets: int
) -> BatchColumns:
    """Aggregate occurrences into one row per bucket: bucket id, newline-separated phrases, and counts."""
    encoded = phrases.dictionary_encode()
    phrase_ids = encoded.indices.to_numpy()
    bucket_ids = np.empty(len(encoded.dictionary), np.int64)
    bucket_ids[phrase_ids] = hashes % np.uint64(buckets)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    offsets = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1, append=-1))
    lines = pc.binary_join(to_list_array(encoded.dictionary.take(order), offsets), "\n")
    return [
        bucket_ids[order[offsets[:-1]]],
        lines,
        to_list_array(np.bincount(phrase_ids).astype(np.int32)[order], offsets),
    ]


def count_phrases_for_pass(
    texts: pa.Array,
    lang: str,
    max_words: int,
    get_proposal_pass: ProposalPassLookup,
    pass_index: int,
    buckets: int,
) -> Iterator[BatchColumns]:
    """Yield partial counts of the phrases scheduled for this pass.

    Pass 0 counts single words and the empty phrase, whose count is the total number of words. A longer
    phrase is counted in the first pass whose proposal contains both its subphrases (without the first word
    and without the last word). The phrase is then either in the proposal itself or on the negative border.
    """
    words, offsets = _tokenize(texts)
    if pass_index == 0:
        yield [[0], [""], [[len(words)]]]
    is_segment_end = np.zeros(len(words) + 1, bool)
    is_segment_end[offsets - 1] = True
    word_hashes = _word_hashes(words, lang)
    hashes = word_hashes
    scheduled_pass = np.zeros(len(words), np.uint8)
    for length in range(1, max_words + 1):
        starts = np.flatnonzero(scheduled_pass == pass_index)
        if len(starts):
            phrases = pc.binary_join_element_wise(
                *[words[position:].take(starts) for position in range(length)], " "
            )
            yield _count_by_bucket(phrases, hashes[starts], buckets)
        if length < max_words:
            proposal_pass = np.maximum(scheduled_pass, get_proposal_pass(hashes))
            scheduled_pass = np.maximum(proposal_pass[:-1], proposal_pass[1:])
            scheduled_pass[is_segment_end[: len(scheduled_pass)]] = NEVER_PROPOSED
            hashes = _extend_hashes(hashes[:-1], word_hashes[length:])


def _totals(partial_counts: Iterable[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    """Sum partial counts by phrase, using memory proportional to the number of distinct phrases."""
    phrases, counts, n_pending = [], [], 0

    def compact() -> None:
        encoded = pa.concat_arrays(phrases).dictionary_encode()
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            totals, encoded.indices.to_numpy(), np.concatenate(counts, dtype=np.int64)
        )
        phrases[:], counts[:] = [encoded.dictionary], [totals]

    for batch in partial_counts:
        phrases.append(pc.split_pattern(batch["phrases"], "\n").values)
        counts.append(batch["counts"].flatten().to_numpy())
        n_pending += len(counts[-1])
        if n_pending > max(_PENDING_PHRASES, len(counts[0])):
            compact()
            n_pending = 0
    compact()
    return phrases[0], counts[0]


def merge_bucket_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Yield each bucket's language, phrases and totals. The input must be sorted by ``bucket`` and ``lang``."""
    runs = (
        run for batch in batches for run in _iter_key_runs(batch, ["bucket", "lang"])
    )
    for (_, lang), bucket_runs in groupby(runs, key=lambda run: run[0]):
        yield lang, *_totals(rows for _, rows in bucket_runs)
