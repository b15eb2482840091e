"""Tokenization and word n-grams for a batch of texts, stored as flat arrays with per-text offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadtoll.llm.batches import sizes_to_offsets, to_list_array, places

# Fibonacci hashing constant (2^64 / golden ratio). Multiplying by it spreads values over the high bits.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The multipliers of the SplitMix64 finaliser.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def join_word_runs(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Join each span of words, given by its start index and length, into a space-separated string."""
    span_idx, position = places(lengths)
    return pc.binary_join(
        to_list_array(
            words.take(starts[span_idx] + position), sizes_to_offsets(lengths)
        ),
        pa.scalar(" ", words.type),
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to Python bytes, whether or not they are valid UTF-8."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def _reduce_ngrams(
    codes: np.ndarray,
    offsets: np.ndarray,
    n: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(offsets)
    ngram_counts = np.maximum(lengths - n + 1, lengths > 0)
    text_idx, position = places(ngram_counts)
    starts = offsets[text_idx] + position
    text_lengths = lengths[text_idx]
    acc = codes[starts]
    for step in range(1, n):
        acc = combine(
            acc, codes.take(starts + step, mode="clip") * (step < text_lengths)
        )
    return acc, sizes_to_offsets(ngram_counts)


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-text offsets. A non-empty text of fewer than ``n`` words yields one n-gram."""
    return _reduce_ngrams(
        word_hashes, offsets, n, lambda acc, word_hash: mix64(acc) + word_hash
    )


def ngram_ids(
    words: pa.Array, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``ngram_hashes``, but return small, collision-free integer IDs instead of hashes."""

    def encode_ids(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode().indices.to_numpy().astype(np.int64) + 1

    return _reduce_ngrams(
        encode_ids(words),
        offsets,
        n,
        lambda acc, word_id: encode_ids(pa.array(acc << 32 | word_id)),
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On short arrays this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
