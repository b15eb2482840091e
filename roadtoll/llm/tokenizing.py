"""Tokenize documents and split long ones into chunks that fit the sequence length."""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadtoll.llm.batches import (
    BatchColumns,
    to_binary_array,
    sizes_to_offsets,
    map_batches,
    places,
    to_byte_buffer,
    slice_batches,
)
from roadtoll.llm.expressions import or_empty
from roadtoll.llm.words import as_bytes, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits for each Python worker's word-to-token-ID cache, which uses about 80 MB when full.
MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_BYTES = 40

_WORDS_PER_CALL = 128

_BYTE_VALUES = np.arange(256)
_IS_LETTER = np.isin(_BYTE_VALUES, list(string.ascii_letters.encode()))
_ASCII_LOWERCASE_BIT = 0x20
_PUNCTUATION_BYTES = b".,;:!?#$%&*"
_WHITESPACE_PROBE_TEXT = " It's  one\ttwo,\n\nthree 4 5\r\n( é ) 's\x0b\x0cend. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer wrapper that encodes batches of texts.

    If the tokenizer drops whitespace and never merges across it, a text's IDs are the concatenated IDs
    of its words. Each distinct word is then encoded only once, which is several times faster. Other
    tokenizers encode whole texts.
    """

    def __init__(self, definition: str, memo_words: int = MAX_CACHED_WORDS) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._memo_words = memo_words
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo: dict[bytes, bytes] = {}
        probe = _WHITESPACE_PROBE_TEXT.encode()
        self.is_wordwise = self._encode(probe) == b"".join(
            map(self._encode, probe.split())
        )

        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        separable_punct = [
            byte
            for byte in _PUNCTUATION_BYTES
            if self._encode(b"so%c" % byte) == self._encode(b"so %c" % byte)
        ]
        self._is_detached = np.isin(
            _BYTE_VALUES,
            [byte for byte in separable_punct if byte not in b"".join(added_tokens)],
        )
        self._ignores_case = self._encode(b"So") == self._encode(b"so") and not any(
            token[:1].isalpha() for token in added_tokens
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def _encode(self, text: bytes) -> bytes:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoded.ids, TOKEN_ID_DTYPE).tobytes()

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode alphabetic words in one call and split the result at end-of-word tokens.

        Falls back to encoding each word separately unless there is exactly one such token per word.
        """
        joined_ids = self._encode(b" ".join(words))
        word_ends = (
            np.flatnonzero(self._ends_word[np.frombuffer(joined_ids, TOKEN_ID_DTYPE)])
            + 1
        ) * TOKEN_ID_DTYPE.itemsize
        if len(word_ends) != len(words):
            return list(map(self._encode, words))
        return [
            joined_ids[start:stop] for start, stop in pairwise([0, *word_ends.tolist()])
        ]

    def _simplest_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into normalized words, and return them with each text's word offsets.

        Punctuation after a letter is split off and initial letters are lowercased, where this changes no token IDs.
        """
        words, text_offsets = split_words(texts)
        data, word_offsets = to_byte_buffer(words)
        is_start = np.zeros(len(data) + 1, bool)
        punct_positions = np.flatnonzero(self._is_detached[data])
        is_start[word_offsets] = is_start[
            punct_positions[_IS_LETTER[data[punct_positions - 1]]]
        ] = True
        if self._ignores_case:
            # Skip initials followed by a non-ASCII byte: a combining accent may compose with only one of the two cases.
            data, initials = data.copy(), word_offsets[:-1]
            data[
                initials[
                    _IS_LETTER[data[initials]]
                    & (data.take(initials + 1, mode="clip") < 128)
                ]
            ] |= _ASCII_LOWERCASE_BIT
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, starts), np.searchsorted(
            starts, word_offsets[text_offsets]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        cached_ids = pa.array(
            list(map(self._memo.get, as_bytes(words))), pa.large_binary()
        )
        cache_misses = words.filter(cached_ids.is_null())
        is_alpha = pc.utf8_is_alpha(cache_misses.cast(pa.large_string()))
        alpha_words = as_bytes(cache_misses.filter(is_alpha))
        other_words = as_bytes(cache_misses.filter(pc.invert(is_alpha)))
        for start in range(0, len(alpha_words), _WORDS_PER_CALL):
            batch = alpha_words[start : start + _WORDS_PER_CALL]
            self._memo.update(zip(batch, self._encode_together(batch)))
        self._memo.update(zip(other_words, map(self._encode, other_words)))
        new_ids = pa.array(
            list(map(self._memo.get, as_bytes(cache_misses))), cached_ids.type
        )
        self._forget(alpha_words + other_words)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _forget(self, new_words: list[bytes]) -> None:
        """Evict long words, then the newest entries if over capacity, as words seen first tend to be frequent."""
        for word in new_words:
            if len(word) > MAX_CACHED_WORD_BYTES:
                del self._memo[word]
        if len(self._memo) > self._memo_words:
            for _ in range(len(self._memo) - self._memo_words * 7 // 8):
                self._memo.popitem()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and the offsets that delimit each text."""
        segments, text_offsets = (
            self._simplest_words(texts)
            if self.is_wordwise
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = segments.dictionary_encode()
        if self.is_wordwise:
            ids = self._recall(dict_encoded.dictionary)
        else:
            ids = pa.array(
                map(self._encode, as_bytes(dict_encoded.dictionary)), pa.large_binary()
            )
        data, byte_offsets = to_byte_buffer(ids.take(dict_encoded.indices))
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )


@dataclass(frozen=True)
class _BroadcastTokenizer:
    """A tokenizer definition to broadcast. Its encoder is cached for as long as a worker's tasks use the broadcast."""

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self.definition)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each chunk.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only documents
    longer than ``max_tokens`` are split, into full chunks and a remainder. ``ids`` holds little-endian
    unsigned 32-bit integers. Document IDs are passed through, and other columns are ignored.
    The tokenizer is a JSON file for the ``tokenizers`` library and need not exist on the executors.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        _BroadcastTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = broadcast_tokenizer.value.encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            row_index, chunk_index = places(-(-doc_lengths // max_tokens))
            start = chunk_index * max_tokens
            length = np.minimum(doc_lengths[row_index] - start, max_tokens)
            packed_ids = to_binary_array(
                ids, sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
            )
            yield [
                batch["doc_id"].take(row_index),
                chunk_index,
                start,
                length,
                packed_ids,
            ]

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(or_empty("text")).alias("text"),
    )
    return map_batches(
        texts_df,
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
