"""Hard negative mining for contrastive training: rows with a different label that score just below a positive.

A row that scores as high as the positive is often a mislabelled positive, and one that scores far lower
gives no training signal. Negatives are therefore drawn from a window relative to the positive's score.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.errors import UnreadableValueError
from roadtoll.functions.ratios import to_wide_integer
from roadtoll.llm.cover_tree import SCORE_LIMIT
from roadtoll.llm.storage import store, materialize_with_row_ids, materialize_with_total
from roadtoll.llm.vector_index import VectorIndex
from roadtoll.operators.joins import shuffle_join

QUANTISATION_SCALE = 256


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Materialize the valid rows with quantised integer vectors and a unique row id."""
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    quantised = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    ).select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("label").cast("bigint").alias("label"),
        F.expr(
            f"transform(embedding, x -> try_cast(floor({scale:d} * double(x)) AS int)) AS vector"
        ),
        is_anchor.alias("is_anchor"),
        F.monotonically_increasing_id().alias("number"),
    )
    may_overflow = f"coalesce(aggregate(vector, 0D, (total, x) -> total + double(x) * x) >= {SCORE_LIMIT // 2}, true)"
    materialized, n_overflowing = materialize_with_total(
        quantised, F.count_if(F.expr(may_overflow))
    )
    if n_overflowing:
        raise UnreadableValueError(
            f"{n_overflowing} vectors are too long for 64-bit scores at a scale of {scale}"
        )
    return materialized


def _floor_score_fraction(score: Column, ratio: float) -> Column:
    """Compute ``floor(score * ratio)`` exactly, using the decimal representation of ``ratio``."""
    fraction = Fraction(str(ratio))
    product = to_wide_integer(score) * fraction.numerator
    divisor = F.lit(fraction.denominator)
    return F.call_function("div", product - F.pmod(product, divisor), divisor)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[float, float] = (0.5, 0.95),
    scale: int = QUANTISATION_SCALE,
    **index_options: int,
) -> DataFrame:
    """Return the top-scoring negatives within the window for each anchor and each of its top positives.

    ``embeddings`` has ``vec_id``, an integer ``label`` and ``embedding``. Each component x is quantised to
    ``floor(scale * x)``, and a row's score is its exact inner product with the anchor. Rows are ranked by
    descending score, then ascending id. Positives are other rows with the anchor's label. Negatives have a
    different label and score between the two ``window`` fractions of the positive's score, inclusive, so a
    positive that scores below 0 has none. The result has ``anchor_id``, ``positive_id``, ``rank`` (1-based),
    ``negative_id``, ``positive_score`` and ``negative_score``. It matches a brute-force search regardless of
    the ``index_options`` passed to ``VectorIndex``.

    A row is skipped if its id, label or vector is null, or if any component is null or not finite.
    Shorter vectors, including empty ones, are zero-padded. Rows with the same id are all used, but never
    match each other. Other columns are ignored, and empty input gives empty output. Raises
    ``UnreadableValueError`` for vectors whose scores could overflow 64 bits.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= window[0] <= window[1] <= 1:
        raise ValueError(
            "Ask for at least one positive and one negative, in a window between 0 and 1"
        )
    vectors = _quantise_embeddings(embeddings, is_anchor, scale)
    index = VectorIndex(vectors, **index_options)
    anchors = vectors.filter("is_anchor").drop("is_anchor")

    unbounded_queries = anchors.withColumns(
        {"lowest": F.lit(-SCORE_LIMIT), "highest": F.lit(SCORE_LIMIT)}
    )
    positives = shuffle_join(
        index.search(unbounded_queries, n_positives, same_label=True),
        anchors,
        ["number"],
    )
    score_windows = positives.select(
        "id",
        "label",
        "vector",
        F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        (-_floor_score_fraction(-F.col("score"), window[0])).alias("lowest"),
        _floor_score_fraction(F.col("score"), window[1]).alias("highest"),
    )
    pairs = materialize_with_row_ids(
        score_windows.filter("lowest <= highest"), "number"
    )
    negatives = store(index.search(pairs, n_negatives, same_label=False))
    return shuffle_join(negatives, pairs, ["number"]).selectExpr(
        "id AS anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
