"""A word-level Aho-Corasick automaton for phrase matching."""

import sys
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadtoll.llm.words import split_words

# Each vocabulary word is encoded as one code point. Code points 0 and 1 are reserved.
_OOV_WORD_ID = 1
MAX_VOCABULARY = sys.maxunicode - _OOV_WORD_ID


class PhraseAutomaton:
    """Finds all occurrences of a set of phrases in one pass, regardless of the whitespace between words."""

    def __init__(self, phrases: pa.Array) -> None:
        words, offsets = split_words(phrases)
        self._vocabulary = words.unique()
        if not 0 < len(self._vocabulary) <= MAX_VOCABULARY:
            raise ValueError(
                f"An automaton takes phrases of 1 to {MAX_VOCABULARY} distinct words"
            )
        self._automaton, encoded = ahocorasick.Automaton(
            ahocorasick.STORE_INTS
        ), self._spell(words)
        for phrase_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
            self._automaton.add_word(encoded[start:stop], phrase_idx)
        self._automaton.make_automaton()
        self._lengths = np.diff(offsets)

    def _spell(self, words: pa.Array) -> str:
        code_points = (
            pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
            + _OOV_WORD_ID
            + 1
        )
        return code_points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")

    def find(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word, stop word (exclusive) and phrase index of all matches, including overlaps."""
        words, offsets = split_words(texts)
        last_word, phrase_idx = (
            np.array(list(self._automaton.iter(self._spell(words))), np.int64)
            .reshape(-1, 2)
            .T
        )
        text_idx = np.searchsorted(offsets, last_word, "right") - 1
        stop = last_word + 1 - offsets[text_idx]
        start = stop - self._lengths[phrase_idx]
        within_text = start >= 0
        return (
            text_idx[within_text],
            start[within_text],
            stop[within_text],
            phrase_idx[within_text],
        )
