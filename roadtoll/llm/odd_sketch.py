"""MinHash signatures, LSH band keys and odd sketches for shingle sets.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two
sets cancel in the XOR of their sketches, so all the bits are used to estimate the few that differ.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from roadtoll.llm.batches import to_byte_buffer
from roadtoll.llm.words import distinct, mix64

# Permute shingles in chunks of this size so that the intermediate products fit in the CPU cache.
_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class OddSketcher:
    """Computes LSH band keys and odd sketches for a given Jaccard threshold.

    A pair exactly at the threshold shares no band with probability at most ``miss_rate``, and the
    same bound applies to failing the sketch test. More similar pairs are missed far less often.
    """

    threshold: float
    samples: int = 256
    bits: int = 512
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or (1 - self.threshold) ** self.samples > self.miss_rate
        ):
            raise ValueError(
                f"{self.samples} samples cannot find pairs of similarity {self.threshold}"
            )
        if self.bits % 64:
            raise ValueError("A sketch must have a multiple of 64 bits")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The band count and samples per band that meet ``miss_rate``, preferring wider and then fewer bands."""
        return next(
            (n_bands, width)
            for width in range(self.samples, 0, -1)
            for n_bands in range(1, self.samples // width + 1)
            if (1 - self.threshold**width) ** n_bands <= self.miss_rate
        )

    @cached_property
    def most_differing_bits(self) -> int:
        """The Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``.

        The number of differing samples is binomially distributed, and each one flips two random bits.
        """
        set_fraction = np.arange(self.bits + 1) / self.bits
        conditional_pmf = (set_fraction == 0).astype(float)
        distance_pmf = np.zeros(self.bits + 1)
        binomial_pmf = np.polynomial.polynomial.polypow(
            [self.threshold, 1 - self.threshold], self.samples
        )
        for probability in binomial_pmf:
            distance_pmf += probability * conditional_pmf
            for _ in range(2):
                conditional_pmf = np.roll(
                    conditional_pmf * (1 - set_fraction), 1
                ) + np.roll(conditional_pmf * set_fraction, -1)
        return int(np.searchsorted(np.cumsum(distance_pmf), 1 - self.miss_rate))

    def similarity(self, differing_bits: int) -> float:
        """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
        bit_bias = 1 - 2 * differing_bits / self.bits
        return (
            max(0.0, 1 + self.bits / (4 * self.samples) * math.log(bit_bias))
            if bit_bias > 0
            else 0.0
        )

    @cached_property
    def _estimates(self) -> np.ndarray:
        return np.array(
            [self.similarity(distance) for distance in range(self.bits + 1)]
        )

    def sample(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hash count and its MinHash samples, each hashed with its index."""
        index = np.arange(1, self.samples + 1, dtype=np.uint64)
        permutations = mix64(index).astype(np.uint32) | 1
        sizes = np.zeros(len(offsets) - 1, np.int64)
        minhashes = np.full(
            (len(sizes), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for text_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
            shingle_set = distinct(shingles[start:stop]).astype(np.uint32) | 1
            sizes[text_idx] = len(shingle_set)
            for chunk_start in range(0, len(shingle_set), _SHINGLES_PER_STEP):
                permuted = (
                    permutations[:, None]
                    * shingle_set[chunk_start : chunk_start + _SHINGLES_PER_STEP]
                )
                np.minimum(
                    minhashes[text_idx], permuted.min(axis=1), out=minhashes[text_idx]
                )
        return sizes, mix64(index << 32 | minhashes)

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per text and band."""
        n_bands, width = self.banding
        return (
            samples[:, : n_bands * width]
            .reshape(-1, n_bands, width)
            .sum(axis=2)
            .view(np.int64)
        )

    def fold(self, samples: np.ndarray) -> list[bytes]:
        """Return each text's odd sketch, in which a bit is set if an odd number of samples hash to it."""
        bit_indices = (samples % self.bits).astype(np.int64) + np.arange(len(samples))[
            :, None
        ] * self.bits
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(samples) * self.bits) & 1
        )
        return [
            row.tobytes()
            for row in np.packbits(parity.astype(np.uint8)).reshape(len(samples), -1)
        ]

    def matcher(self, sketches: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that tests whether estimated similarity reaches the threshold, allowing for error."""
        words = to_byte_buffer(sketches)[0].view(np.uint64).reshape(len(sketches), -1)
        min_similarity = self._estimates[self.most_differing_bits]

        def may_be_similar(probe: int, candidates: np.ndarray) -> np.ndarray:
            return (
                self._estimates[
                    np.bitwise_count(words[candidates] ^ words[probe]).sum(axis=1)
                ]
                >= min_similarity
            )

        return may_be_similar
