"""Corpus-wide key counts (words, byte n-grams) and per-document sums of key values.

The key table grows with the corpus, so it cannot be broadcast, and joining every occurrence would
shuffle many times the corpus size. However, a few keys account for most occurrences, so a bounded set
of *hot keys* is broadcast and only occurrences of the long-tail keys are joined.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.batches import (
    BatchColumns,
    sizes_to_offsets,
    to_list_array,
    map_batches,
    map_texts,
    slice_batches,
)
from roadtoll.llm.expressions import document_key, or_empty
from roadtoll.llm.storage import materialize_with_row_ids
from roadtoll.llm.words import GOLDEN_MULTIPLIER, as_bytes
from roadtoll.operators.joins import shuffle_join

KeyReader = Callable[[pa.Array], Iterator[tuple[pa.Array, np.ndarray]]]
"""Yields the keys of an array of texts in ordered chunks, each with the offsets of every text's keys."""

MAX_HOT_KEYS = 1 << 19
MAX_HOT_KEY_BYTES = 64


class _NumericHashTable:
    """A fixed-size, vectorized hash table that maps numeric keys to slots, or to -1 if they have none."""

    _BITS, _PROBES, _EMPTY = 20, 16, np.iinfo(np.int64).min

    def __init__(self) -> None:
        self.keys = np.full(2**self._BITS + self._PROBES, self._EMPTY)

    def places(self, keys: pa.Array, admit: bool = False) -> np.ndarray:
        int_keys = keys.to_numpy()
        slots = (int_keys.view(np.uint64) * GOLDEN_MULTIPLIER >> 64 - self._BITS).view(
            np.int64
        )
        pending = np.flatnonzero(self.keys.take(slots) != int_keys)
        for _ in range(self._PROBES):
            if not len(pending):
                break
            if admit:
                insertable = pending[self.keys[slots[pending]] == self._EMPTY]
                self.keys[slots[insertable]] = int_keys[insertable]
            pending = pending[self.keys[slots[pending]] != int_keys[pending]]
            slots[pending] += 1
        slots[pending] = -1
        return slots


class _HotKeyLookup:
    """A value lookup for the most frequent keys. The index is built once per worker."""

    def __init__(self, table: pa.Table) -> None:
        self._keys = table["key"].combine_chunks()
        self._values = table["value"].to_numpy()

    @cached_property
    def _by_number(self) -> tuple[_NumericHashTable, np.ndarray]:
        table = _NumericHashTable()
        values = np.full(len(table.keys) + 1, np.nan)
        values[table.places(self._keys, admit=True)] = self._values
        values[-1] = np.nan
        return table, values

    @cached_property
    def _by_text(self) -> dict[bytes, float]:
        return dict(zip(as_bytes(self._keys), self._values.tolist()))

    def values(self, keys: pa.Array) -> np.ndarray:
        """Return each key's value, or NaN if the key is not found."""
        if pa.types.is_integer(keys.type):
            table, values = self._by_number
            return values.take(table.places(keys))
        encoded = keys.dictionary_encode()
        dictionary_values = map(
            self._by_text.get, as_bytes(encoded.dictionary), repeat(np.nan)
        )
        return np.fromiter(dictionary_values, float, len(encoded.dictionary)).take(
            encoded.indices.to_numpy()
        )


def _count_numeric_keys(chunks: Iterator[pa.Array]) -> Iterator[BatchColumns]:
    table = _NumericHashTable()
    counts = np.zeros(len(table.keys) + 1, np.int64)
    for keys in chunks:
        slots = table.places(keys, admit=True)
        np.add.at(counts, slots, 1)
        yield keys.take(np.flatnonzero(slots < 0)).value_counts().flatten()
    occupied = np.flatnonzero(counts[:-1])
    yield [table.keys[occupied], counts[occupied]]


def count_keys(docs: DataFrame, read_keys: KeyReader, key_type: str) -> DataFrame:
    """Return ``(key, count)`` over all texts for ``bigint`` or ``string`` keys, pre-aggregating in each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        chunks = (
            keys
            for batch in slice_batches(batches, "text")
            for keys, _ in read_keys(batch["text"])
        )
        return (
            _count_numeric_keys(chunks)
            if key_type == "bigint"
            else (keys.value_counts().flatten() for keys in chunks)
        )

    partial_counts = map_batches(
        docs.select(or_empty("text").alias("text")),
        count_partition,
        f"key {key_type}, count bigint",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _select_hot_keys(table: DataFrame, max_hot_keys: int) -> pa.Table:
    """Collect up to ``max_hot_keys`` of the most frequent short keys, using a count histogram to set the cutoff."""
    short_keys = table.filter(
        F.octet_length(F.col("key").cast("string")) <= MAX_HOT_KEY_BYTES
    )
    count_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(short_keys.groupBy(count_bin).count().collect(), reverse=True)
    n_bins = np.searchsorted(
        np.cumsum([n_keys for _, n_keys in histogram]), max_hot_keys, "right"
    )
    return (
        short_keys.filter(count_bin.isin([row[0] for row in histogram[:n_bins]]))
        .select("key", "value")
        .toArrow()
    )


def sum_key_values(
    docs: DataFrame,
    read_keys: KeyReader,
    table: DataFrame,
    look_up: Callable[[DataFrame], DataFrame],
    max_hot_keys: int,
) -> DataFrame:
    """Return ``doc_id``, the ``document_key`` columns, ``n_keys``, ``n_unknown`` and ``total`` for every row.

    ``table`` has ``key``, ``count`` and ``value``. ``look_up`` adds ``value`` and ``is_known`` to
    rows with a ``key`` column, including keys that are missing from the table.
    """
    hot_keys = docs.sparkSession.sparkContext.broadcast(
        _HotKeyLookup(_select_hot_keys(table, max_hot_keys))
    )

    def sum_hot_keys(texts: pa.Array) -> BatchColumns:
        n_keys, n_tail_keys, totals = (
            np.zeros(len(texts), dtype) for dtype in (np.int64, np.int64, float)
        )
        tail_keys = []
        for keys, offsets in read_keys(texts):
            values = hot_keys.value.values(keys)
            counts = np.diff(offsets)
            tail_indices = np.flatnonzero(np.isnan(values))
            values[tail_indices] = 0
            totals[counts > 0] += np.add.reduceat(values, offsets[:-1][counts > 0])
            n_keys += counts
            n_tail_keys += np.diff(np.searchsorted(tail_indices, offsets))
            tail_keys.append(keys.take(tail_indices))
        return [
            n_keys,
            totals,
            to_list_array(pa.concat_arrays(tail_keys), sizes_to_offsets(n_tail_keys)),
        ]

    added_schema = (
        f"n_keys bigint, head_total double, rest array<{dict(table.dtypes)['key']}>"
    )
    hot_sums = materialize_with_row_ids(
        map_texts(
            docs.select("doc_id", *document_key(), "text"), sum_hot_keys, added_schema
        ),
        "row",
    )
    tail_by_row = look_up(
        hot_sums.select("row", F.explode("rest").alias("key"))
    ).groupBy("row")
    tail_sums = tail_by_row.agg(
        F.count_if(~F.col("is_known")).alias("n_unknown"),
        F.sum("value").alias("rest_total"),
    )
    return shuffle_join(hot_sums.drop("rest"), tail_sums, ["row"], "left").selectExpr(
        "doc_id",
        "owner",
        "version",
        "n_keys",
        "coalesce(n_unknown, 0) AS n_unknown",
        "head_total + coalesce(rest_total, 0) AS total",
    )
