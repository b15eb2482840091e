"""Suffix array construction by merge sort, with logarithmic-time suffix comparisons.

Prefix sums of a polynomial hash test substring equality in constant time, so a binary search finds
the longest common prefix (LCP) of two suffixes, and the next byte determines their order. The result
is verified against the raw bytes and sorted again with a different hash base after a collision.
"""

import random
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from roadtoll.llm.batches import places

PRIME = 2**31 - 1


class SuffixArray(NamedTuple):
    """The sorted suffix indices (``order``) and their LCP array (``shared``), which is -1 at the start of a group."""

    order: np.ndarray
    shared: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return a class ID per suffix, equal for suffixes in the same group that share a ``length``-byte prefix."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.shared < length)
        return class_ids


@lru_cache(maxsize=1)
def _hash_base_powers(base: int, doublings: int) -> np.ndarray:
    powers = np.ones(1, np.int32)
    for _ in range(doublings):
        next_powers = powers.astype(np.int64) * pow(base, len(powers), PRIME) % PRIME
        powers = np.concatenate([powers, next_powers.astype(np.int32)])
    return powers


class _Suffixes:
    """Selected suffixes of a byte string, each truncated to its own length."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ) -> None:
        self.starts = starts
        self.lengths = lengths
        self.longest = int(lengths.max())
        self.data = np.concatenate([data, np.zeros(self.longest + 1, np.uint8)])
        self.powers = _hash_base_powers(base, len(data).bit_length())
        self.prefix_hashes = np.zeros(len(data) + 1, np.int64)
        np.multiply(
            data, self.powers[: len(data)], out=self.prefix_hashes[1:], dtype=np.int64
        )
        np.cumsum(self.prefix_hashes, out=self.prefix_hashes)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, based on their hashes."""
        start_a = self.starts[left]
        start_b = self.starts[right]
        prefix_sums = self.prefix_hashes
        prefix_a = prefix_sums[start_a]
        prefix_b = prefix_sums[start_b]
        power_a = self.powers[start_a]
        power_b = self.powers[start_b]
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self.longest.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            hash_a = (prefix_sums[start_a + candidate] - prefix_a) % PRIME
            hash_b = (prefix_sums[start_b + candidate] - prefix_b) % PRIME
            lcp = np.where(
                (hash_a * power_b - hash_b * power_a) % PRIME == 0, candidate, lcp
            )
        return lcp

    def byte_after(self, suffix: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return the byte after the common prefix, or -1 if the suffix ends there."""
        next_byte = self.data[self.starts[suffix] + lcp].astype(np.int16)
        return np.where(lcp < self.lengths[suffix], next_byte, -1)

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a negative, zero or positive value where ``left`` sorts before, equal to or after ``right``."""
        lcp = self.common_extension(left, right)
        return self.byte_after(left, lcp) - self.byte_after(right, lcp)

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has exactly the given LCP length."""
        windows = sliding_window_view(self.data, self.longest + 1)
        mismatches = windows[self.starts[left]] != windows[self.starts[right]]
        mismatches[
            np.arange(len(left)), np.minimum(self.lengths[left], self.lengths[right])
        ] = True
        is_ordered = self.byte_after(left, lcp) <= self.byte_after(right, lcp)
        return bool(np.all(is_ordered & (mismatches.argmax(axis=1) == lcp)))


def _merge_sort(suffixes: _Suffixes, group_sizes: np.ndarray) -> np.ndarray:
    """Sort each group by bottom-up merge sort, ranking each suffix in the adjacent run by binary search."""
    group_ids, all_positions = places(group_sizes)
    order = np.arange(len(group_ids))
    for level in range(int(group_sizes.max() - 1).bit_length()):
        width = 1 << level
        indices = np.flatnonzero(group_sizes[group_ids] > width)
        position = all_positions[indices]
        suffix_ids = order[indices]
        group_start = indices - position
        run_start = position & -width
        other_start = run_start ^ width
        low = np.zeros(len(indices), np.int64)
        high = np.clip(group_sizes[group_ids[indices]] - other_start, 0, width)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sign = suffixes.compare(
                order[group_start[active] + other_start[active] + middle],
                suffix_ids[active],
            )
            is_before = (sign < 0) | (sign == 0) & (
                other_start[active] < run_start[active]
            )
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
        rank = (
            group_start
            + np.minimum(run_start, other_start)
            + position
            - run_start
            + low
        )
        order[indices] = suffix_ids[np.argsort(rank, kind="stable")]
    return order


def random_hash_bases() -> Iterator[int]:
    """Yield an infinite sequence of hash bases. The choice of base does not affect the results."""
    rng = random.Random(0)
    while True:
        yield rng.randrange(256, PRIME)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray,
    bases: Iterator[int] | None = None,
) -> SuffixArray:
    """Stably sort the strings ``data[start : start + length]`` within consecutive groups of ``group_sizes``."""
    bases = bases or random_hash_bases()
    non_first = np.flatnonzero(places(group_sizes)[1])
    while True:
        suffixes = _Suffixes(data, starts, lengths, next(bases))
        order = _merge_sort(suffixes, group_sizes)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.confirms(order[non_first - 1], order[non_first], lcp[non_first]):
            return SuffixArray(order, lcp)
