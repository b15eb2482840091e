"""A size-bounded Bloom filter, built with Spark and probed in tasks with vectorized lookups."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter uses at least two words per key, capped at 32 MiB. Past the cap, only the false positive rate grows.
MAX_WORDS = 1 << 22

# Each key sets four bits in one word. Its low bits select the word, and the six-bit fields at these offsets select the bits.
_HASH_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set of well-mixed 64-bit hashes, with possible false positives but no false negatives."""

    words: np.ndarray

    @classmethod
    def broadcast(cls, keys: DataFrame) -> Broadcast:
        """Build a filter from a single-column DataFrame and broadcast it to all executors."""
        words = np.zeros(
            min(MAX_WORDS, 2 << max(keys.count().bit_length(), 15)), np.uint64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _HASH_SHIFTS
        )
        by_word = keys.toDF("key").groupBy(F.col("key").bitwiseAND(len(words) - 1))
        word_masks = by_word.agg(F.bit_or(F.expr(mask_sql))).toArrow()
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy().view(np.uint64)
        return keys.sparkSession.sparkContext.broadcast(cls(words))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each unsigned key for membership. False means the key is definitely not in the set."""
        masks = reduce(
            np.bitwise_or,
            (np.uint64(1) << (keys >> shift & 63) for shift in _HASH_SHIFTS),
        )
        return (
            self.words[(keys & (len(self.words) - 1)).view(np.int64)] & masks == masks
        )
