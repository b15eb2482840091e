"""Hash words directly from UTF-8 bytes, ignoring case and punctuation.

A word is a run of Unicode letters, marks and digits. In scripts written without spaces,
each character is a word. Words are never materialized as strings.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadtoll.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    places,
    to_byte_buffer,
)
from roadtoll.llm.words import GOLDEN_MULTIPLIER, mix64

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# Words are read in 8-byte chunks. These masks keep the first 0 to 8 bytes of a chunk.
_PART_BYTES = 8
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(_PART_BYTES + 1)], np.uint64
)


def _classify_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of word bytes and the start/end offsets of unspaced-script characters in lowercase UTF-8."""
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10)
    non_ascii = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii]
    offsets = np.append(np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii))
    characters = to_binary_array(non_ascii_bytes, offsets).dictionary_encode()

    def matches(pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(
            characters.dictionary.cast(pa.large_string()), pattern
        )
        return is_match.take(characters.indices).to_numpy(zero_copy_only=False)

    in_word[non_ascii] = np.repeat(matches(_WORD_CHARACTER), np.diff(offsets))
    unspaced = np.flatnonzero(matches(UNSPACED_CHARACTER))
    return (
        in_word,
        np.column_stack(
            [non_ascii[offsets[unspaced]], non_ascii[offsets[unspaced + 1] - 1] + 1]
        ).ravel(),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(_PART_BYTES, np.uint8)])
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = chunk_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")

    long_words = np.flatnonzero(lengths > _PART_BYTES)
    n_extra_chunks = (lengths[long_words] - 1) // _PART_BYTES
    long_word_idx, chunk_idx = places(n_extra_chunks)
    word_idx = long_words[long_word_idx]
    offset = (chunk_idx + 1) * _PART_BYTES
    chunks = chunk_view[starts[word_idx] + offset] & _PREFIX_BYTE_MASKS.take(
        lengths[word_idx] - offset, mode="clip"
    )
    salted = mix64(chunks + offset.view(np.uint64) * GOLDEN_MULTIPLIER)
    hashes[long_words] += np.add.reduceat(salted, sizes_to_offsets(n_extra_chunks)[:-1])
    return mix64(hashes)


def plain_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and the word offsets of each text. The texts must be valid UTF-8."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    # Pad each text with spaces so that words cannot span adjacent texts.
    data = np.insert(data, offsets, ord(" "))
    offsets = offsets + np.arange(len(offsets))
    in_word, split_points = _classify_bytes(data)
    if len(split_points):
        data = np.insert(data, split_points, ord(" "))
        in_word = np.insert(in_word, split_points, False)
        offsets += np.searchsorted(split_points, offsets, "right")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    return _hash_spans(
        data, starts, boundaries[1::2] - boundaries[::2]
    ), np.searchsorted(starts, offsets)
