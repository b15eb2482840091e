"""Grouping of sliding byte windows by a content-defined anchor (minimizer).

A window's anchor is its fixed-length substring with the lowest hash (Schleimer, Wilkerson and
Aiken, 2003). Identical windows have identical anchors at the same offset, and consecutive windows
usually share an anchor, so a text has far fewer anchors than windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from roadtoll.llm.batches import sizes_to_offsets, places, chunk_by_size
from roadtoll.llm.words import GOLDEN_MULTIPLIER

# Number of windows hashed per chunk, regardless of text length.
WINDOWS_PER_STEP = 1 << 16

_POSITION_MASK = np.uint64(2**32 - 1)


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    source: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor_offset: np.ndarray
    fingerprint: np.ndarray


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    initial_width = min(length, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = np.ndarray(
        len(data) - initial_width + 1, "<u8", padded, strides=1
    ) << np.uint64(64 - 8 * initial_width)
    for step in _doubling_steps(initial_width, length):
        mixed = hashes[:-step] * GOLDEN_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes = mixed
    return (hashes ^ hashes >> 32) * GOLDEN_MULTIPLIER


def iter_anchored_runs(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int, anchor: int
) -> Iterator[AnchoredRuns]:
    """Split ranges of windows into runs that share an anchor. Range i has ``counts[i]`` windows from ``starts[i]``.

    A run's ``source`` is the index of its range, and its ``start`` is an offset into ``data``.
    """
    source, step = places(-(-counts // WINDOWS_PER_STEP))
    starts = starts[source] + step * WINDOWS_PER_STEP
    counts = np.minimum(counts[source] - step * WINDOWS_PER_STEP, WINDOWS_PER_STEP)
    sizes = counts + window - 1
    for chunk in chunk_by_size(sizes, WINDOWS_PER_STEP):
        buffer = np.concatenate(
            [
                data[offset : offset + size]
                for offset, size in zip(starts[chunk], sizes[chunk])
            ]
        )
        segment_starts = sizes_to_offsets(sizes[chunk])[:-1]
        segment_ends = segment_starts + counts[chunk]

        hashes = _substring_hashes(buffer, anchor)
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_steps(1, window - anchor + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_boundary[segment_starts] = is_boundary[segment_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        segment = np.searchsorted(segment_starts, boundaries[:-1], "right") - 1
        in_segment = boundaries[:-1] < segment_ends[segment]
        segment = segment[in_segment]
        run_start = boundaries[:-1][in_segment]
        n_windows = np.diff(boundaries)[in_segment]
        anchor_pos = (minimizers[run_start] & _POSITION_MASK).astype(np.int64)
        start = starts[chunk][segment] + run_start - segment_starts[segment]
        yield AnchoredRuns(
            source[chunk][segment],
            start,
            n_windows,
            anchor_pos - run_start,
            hashes[anchor_pos].view(np.int64),
        )
