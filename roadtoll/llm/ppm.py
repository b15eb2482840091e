"""Score texts with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

The model predicts each byte, and finally the end of the text, from the preceding bytes. If a context
has never been followed by the symbol, the model *escapes* to the next shorter context. The escape count
is the number of distinct symbols in the context (method C), and those symbols are *excluded* from the
shorter context. Below the empty context, all remaining symbols are equally likely.

A text is scored either by a model trained on a corpus or adaptively from its own preceding bytes.
The trained context trie is a table with one row per edge. An edge key packs the context and symbol
into one integer, so a bit shift gives its parent and a bit mask gives its next shorter context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.llm.batches import BatchColumns, map_texts, to_byte_buffer
from roadtoll.llm.key_sums import MAX_HOT_KEYS, count_keys, sum_key_values
from roadtoll.llm.saved_models import load_model, save_model
from roadtoll.llm.storage import store
from roadtoll.llm.words import as_bytes
from roadtoll.operators.joins import shuffle_join, skew_safe_join

# Bytes map to symbols 1 to 256. START pads the context of a text's first bytes and is never predicted.
END, START = 257, 258
N_SYMBOLS = 257
SYMBOL_BITS = 9
MAX_ORDER = 63 // SYMBOL_BITS - 1

_SYMBOLS_PER_STEP = 1 << 16


def _read_edges(
    texts: pa.Array, order: int, fold_case: bool
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    data, offsets = to_byte_buffer(pc.ascii_lower(texts) if fold_case else texts)
    start_padding = np.full(order, START, np.int16)
    end_marker = np.full(1, END, np.int16)
    symbols_by_text = np.split(data.astype(np.int16) + 1, offsets[1:-1])
    symbols = np.concatenate(
        [part for text in symbols_by_text for part in (start_padding, text, end_marker)]
    )
    edge_offsets = offsets + np.arange(len(offsets))
    for chunk_start in range(0, len(symbols) - order, _SYMBOLS_PER_STEP):
        chunk = symbols[chunk_start : chunk_start + _SYMBOLS_PER_STEP + order].astype(
            np.int64
        )
        keys = np.zeros(len(chunk) - order, np.int64)
        for position in range(order + 1):
            keys <<= SYMBOL_BITS
            keys |= chunk[position : position + len(keys)]
        keys = keys[chunk[order:] != START]
        yield pa.array(keys), edge_offsets.clip(0, len(keys))
        edge_offsets = edge_offsets - len(keys)


def _truncate_context(order: Column) -> Column:
    """Return the edge ``key`` with its context truncated to the last ``order`` symbols."""
    masks = F.array(
        *[
            F.lit(2 ** (SYMBOL_BITS * (length + 1)) - 1).cast("bigint")
            for length in range(MAX_ORDER + 1)
        ]
    )
    return F.col("key").bitwiseAND(masks[order])


def _expand_to_all_orders(edges: DataFrame, order: int) -> DataFrame:
    exploded = edges.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(order))))
    edge = _truncate_context(F.col("order"))
    return exploded.withColumns(
        {"edge": edge, "context": F.shiftright(edge, SYMBOL_BITS)}
    )


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM trie. ``edges`` has ``key``, ``order``, ``count`` and the context's ``total`` and ``symbols``."""

    edges: DataFrame
    order: int
    fold_case: bool

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 4, fold_case: bool = False
    ) -> "PpmModel":
        """Count every symbol of every row in all contexts of up to ``order`` bytes, without pruning.

        ``fold_case`` lowercases ASCII letters. Empty input gives a model where all symbols are equally likely.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
        max_order_counts = count_keys(
            docs, partial(_read_edges, order=order, fold_case=fold_case), "bigint"
        )
        grouped = _expand_to_all_orders(max_order_counts, order).groupBy(
            F.col("edge").alias("key"), "context", "order"
        )
        context_window = Window.partitionBy("context")
        edges = grouped.agg(F.sum("count").alias("count")).withColumns(
            {
                "total": F.sum("count").over(context_window),
                "symbols": F.count("*").over(context_window),
            }
        )
        return cls(store(edges), order, fold_case)

    def save(self, folder: str) -> None:
        """Write the model to a new folder. An unsaved model lasts only as long as the Spark application."""
        save_model(self.edges.sparkSession, folder, "ppm", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PpmModel":
        """Load a saved model from a folder."""
        return cls(**load_model(spark, folder, "ppm"))

    def _contexts(self) -> DataFrame:
        """Return each context with its exclusion count: the total count of its symbols in the next shorter context."""
        lower_order = self.edges.filter(F.col("order") < self.order).selectExpr(
            "key AS shorter", "count AS below"
        )
        suffix_key = F.when(F.col("order") > 0, _truncate_context(F.col("order") - 1))
        joined = skew_safe_join(
            self.edges.withColumn("shorter", suffix_key), lower_order, ["shorter"]
        )
        return joined.groupBy("context", "total", "symbols").agg(
            F.sum("below").alias("excludes")
        )

    def _escaping(self, keys: DataFrame) -> DataFrame:
        """Compute the log10 probability of unseen edges by backing off through successively shorter contexts."""
        steps = skew_safe_join(
            _expand_to_all_orders(keys, self.order), self._contexts(), ["context"]
        )
        steps = skew_safe_join(
            steps, self.edges.selectExpr("key AS edge", "count"), ["edge"]
        )
        backoff_window = Window.partitionBy("key").orderBy(F.desc("order"))
        denominator = (
            F.col("total")
            - F.coalesce(F.lag("excludes").over(backoff_window), F.lit(0))
            + F.col("symbols")
        )
        is_visited = (
            F.col("total").isNotNull() & F.lag("count").over(backoff_window).isNull()
        )
        log_prob = F.when(
            is_visited, F.log10(F.coalesce("count", "symbols") / denominator)
        ).otherwise(0.0)
        is_novel = (F.col("order") == 0) & F.col("count").isNull()
        uniform_log_prob = F.when(
            is_novel, -F.log10(N_SYMBOLS - F.coalesce("symbols", F.lit(0)))
        ).otherwise(0.0)
        return (
            steps.withColumn("value", log_prob + uniform_log_prob)
            .groupBy("key")
            .agg(F.sum("value").alias("value"))
        )

    def score(self, docs: DataFrame, max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
        """Return ``doc_id``, the document key (``owner``, ``version``) and the model's scores for every row.

        ``score`` is the log10 probability of the text and its end marker, ``code_bits`` its ideal code
        length, ``n_symbols`` its byte count plus one, and ``n_escaped`` the number of symbols that their
        longest context did not predict. A null or empty text consists of the end marker alone, and long
        texts are processed in chunks. Ids are passed through, and other columns are ignored.
        ``max_hot_keys`` limits the broadcast size and does not affect the result.
        """
        max_order_edges = self.edges.filter(F.col("order") == self.order)
        log_probs = max_order_edges.selectExpr(
            "key", "count", "log10(count / (total + symbols)) AS value"
        )

        def look_up_cold_keys(cold_keys: DataFrame) -> DataFrame:
            unseen = shuffle_join(
                cold_keys.select("key").distinct(), log_probs, ["key"], "left_anti"
            )
            escaped = self._escaping(unseen).withColumn("is_known", F.lit(False))
            return skew_safe_join(
                cold_keys,
                escaped.union(log_probs.select("key", "value", F.lit(True))),
                ["key"],
            )

        extract_keys = partial(_read_edges, order=self.order, fold_case=self.fold_case)
        return sum_key_values(
            docs, extract_keys, log_probs, look_up_cold_keys, max_hot_keys
        ).select(
            "doc_id",
            "owner",
            "version",
            F.col("n_keys").alias("n_symbols"),
            F.col("n_unknown").alias("n_escaped"),
            F.col("total").alias("score"),
            (F.col("total") * -math.log2(10)).alias("code_bits"),
        )


def _adaptive_code_bits(text: bytes, order: int) -> float:
    trie: dict[int, dict[int, int]] = {}
    masks = [2 ** (SYMBOL_BITS * length) - 1 for length in range(order, -1, -1)]
    history, bits = (
        sum(START << SYMBOL_BITS * position for position in range(order)),
        0.0,
    )
    for symbol in chain((byte + 1 for byte in text), [END]):
        contexts = [trie.setdefault(history & mask, {}) for mask in masks]
        excluded = {}
        for counts in filter(None, contexts):
            denominator = (
                sum(counts.values()) - sum(map(counts.get, excluded)) + len(counts)
            )
            bits += math.log2(denominator / counts.get(symbol, len(counts)))
            if symbol in counts:
                break
            excluded = counts
        else:
            bits += math.log2(N_SYMBOLS - len(excluded))
        for counts in contexts:
            counts[symbol] = counts.get(symbol, 0) + 1
        history = (history << SYMBOL_BITS | symbol) & masks[0]
    return bits


def adaptive_code_lengths(docs: DataFrame, order: int = 3) -> DataFrame:
    """Return ``doc_id``, ``n_symbols`` and ``code_bits`` per row, using an adaptive model reset for each text.

    No training is needed, and few bits per symbol indicate a repetitive text. Symbols must be processed
    sequentially, so this is much slower than a trained model. Edge cases such as null or empty texts are
    handled as in ``PpmModel.score``.
    """

    def compute_code_lengths(texts: pa.Array) -> BatchColumns:
        return list(
            zip(
                *[
                    (len(text) + 1, _adaptive_code_bits(text, order))
                    for text in as_bytes(texts)
                ]
            )
        )

    return map_texts(
        docs.select("doc_id", "text"),
        compute_code_lengths,
        "n_symbols bigint, code_bits double",
    )
