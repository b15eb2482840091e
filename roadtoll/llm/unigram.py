"""A smoothed unigram language model, used as the baseline for evaluating stronger language models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.key_sums import MAX_HOT_KEYS, count_keys, sum_key_values
from roadtoll.llm.storage import store
from roadtoll.llm.words import split_words
from roadtoll.operators.joins import skew_safe_join


def _tokenize_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    yield split_words(pc.ascii_lower(texts))


@dataclass(frozen=True)
class UnigramModel:
    """Unigram token counts. Each text is tokenized into ASCII-lowercased words plus one end-of-text token."""

    word_counts: DataFrame
    n_ends: int
    n_tokens: int
    n_distinct: int
    smoothing: float

    @classmethod
    def train(cls, docs: DataFrame, smoothing: float = 0.1) -> "UnigramModel":
        """Count the tokens in all documents. If the input is empty, every token has probability 1."""
        counts = store(count_keys(docs, _tokenize_words, "string"))
        n_words, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        n_ends = docs.count()
        return cls(
            counts,
            n_ends,
            (n_words or 0) + n_ends,
            n_distinct + (n_ends > 0),
            smoothing,
        )

    def _log_probability(self, count: Column) -> Column:
        return F.log10(
            (count + self.smoothing)
            / (self.n_tokens + self.smoothing * (self.n_distinct + 1))
        )

    def score(self, docs: DataFrame, max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
        """Return ``doc_id``, the ``document_key``, ``n_tokens``, ``n_known`` and the log10 ``score`` for each row.

        A text that is null or has no words consists of only the end-of-text token. ``max_hot_keys``
        does not affect the result.
        """

        def lookup_log_probs(words: DataFrame) -> DataFrame:
            count = F.coalesce("count", F.lit(0))
            joined = skew_safe_join(words, self.word_counts, ["key"])
            return joined.withColumns(
                {"value": self._log_probability(count), "is_known": count > 0}
            )

        log_probs = self.word_counts.withColumn(
            "value", self._log_probability(F.col("count"))
        )
        return sum_key_values(
            docs, _tokenize_words, log_probs, lookup_log_probs, max_hot_keys
        ).select(
            "doc_id",
            "owner",
            "version",
            (F.col("n_keys") + 1).alias("n_tokens"),
            (F.col("n_keys") - F.col("n_unknown") + int(self.n_ends > 0)).alias(
                "n_known"
            ),
            (F.col("total") + self._log_probability(F.lit(self.n_ends))).alias("score"),
        )
