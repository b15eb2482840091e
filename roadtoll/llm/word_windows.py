"""Compute anchors for sliding word windows over a batch of texts, and find duplicate windows.

A window's *anchor* is its minimizer: the shorter word n-gram within it that has the lowest hash, so it
depends only on the window's words. Adjacent windows usually share an anchor and are grouped into a *span*.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from roadtoll.llm.batches import places
from roadtoll.llm.words import join_word_runs, mix64, split_words

_POSITION_MASK = np.uint64(2**32 - 1)


class AnchoredSpans(NamedTuple):
    """Parallel arrays of each span's text index, starting word offset, window count, anchor hash and content hash."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    wording: np.ndarray


def _rolling_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``length`` values by repeatedly doubling the window size."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def rolling_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of the ``length``-word n-gram starting at each position."""
    return mix64(
        _rolling_reduce(word_hashes, length, lambda left, right: mix64(left) + right)
    )


def find_anchored_spans(
    word_hashes: np.ndarray, offsets: np.ndarray, window: int, anchor_words: int
) -> AnchoredSpans:
    """Group consecutive windows that share an anchor into spans. Every window belongs to exactly one span."""
    anchors = rolling_hashes(word_hashes, anchor_words)
    hash_with_position = anchors & ~_POSITION_MASK | np.arange(
        len(anchors), dtype=np.uint64
    )
    minimizers = _rolling_reduce(
        hash_with_position, window - anchor_words + 1, np.minimum
    )

    text_idx, start = places(np.maximum(np.diff(offsets) - window + 1, 0))
    anchor_pos = (minimizers[offsets[text_idx] + start] & _POSITION_MASK).astype(
        np.int64
    )
    span_starts = np.flatnonzero(np.diff(anchor_pos, prepend=-1))
    text_idx = text_idx[span_starts]
    start = start[span_starts]
    n_windows = np.diff(span_starts, append=len(anchor_pos))

    prefix_sums = np.cumsum(anchors)
    first = offsets[text_idx] + start
    content_hash = mix64(
        prefix_sums[first + n_windows - 1 + window - anchor_words]
        - prefix_sums[first]
        + anchors[first]
    )
    return AnchoredSpans(
        text_idx,
        start,
        n_windows,
        anchors[anchor_pos[span_starts]].view(np.int64),
        content_hash.view(np.int64),
    )


def _assign_window_ids(
    words: pa.Array, window_starts: np.ndarray, window: int
) -> np.ndarray:
    """Assign an id to each distinct window, in order of first occurrence."""
    codes = sliding_window_view(words.dictionary_encode().indices.to_numpy(), window)[
        window_starts
    ]
    keys = pa.Array.from_buffers(
        pa.binary(window * codes.itemsize),
        len(window_starts),
        [None, pa.py_buffer(codes)],
    )
    return keys.dictionary_encode().indices.to_numpy()


def verify_passages(
    texts: pa.Array, copy_counts: np.ndarray, window: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Find duplicate passages, returning for each the index of a text containing it, its words and its count.

    Every text must contain at least one full window. Windows are compared exactly, word for word. A
    passage is a maximal chain of windows that always occur together, so each duplicate window belongs
    to exactly one passage and never occurs outside it.
    """
    words, offsets = split_words(texts)
    text_idx, start = places(np.diff(offsets) - window + 1)
    window_starts = offsets[text_idx] + start
    window_ids = _assign_window_ids(words, window_starts, window)
    counts = np.bincount(window_ids, copy_counts[text_idx]).astype(np.int64)

    successor = np.append(np.where(start[1:] > 0, window_ids[1:], -1), -1)
    first_seen = np.flatnonzero(np.diff(np.maximum.accumulate(window_ids), prepend=-1))
    first_successor = successor[first_seen]
    is_chained = (first_successor >= 0) & (counts[first_successor] == counts)
    is_chained[window_ids[successor != first_successor[window_ids]]] = False

    chain_starts = np.flatnonzero(np.append(True, ~is_chained[:-1]))
    lengths = np.diff(chain_starts, append=len(counts)) + window - 1
    is_duplicate = counts[chain_starts] > 1
    first_idx = first_seen[chain_starts[is_duplicate]]
    return (
        text_idx[first_idx],
        join_word_runs(words, window_starts[first_idx], lengths[is_duplicate]),
        counts[chain_starts[is_duplicate]],
    )
