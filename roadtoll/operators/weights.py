"""Helpers to total and expand weighted rows, where the weight is the number of identical rows represented."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.text import quoted

COPIES_PER_CHUNK = 100_000


def total_weight(df: DataFrame, weight_col: str) -> int:
    """Return the sum of the weights, i.e. the number of rows the DataFrame represents."""
    return df.agg(F.sum(weight_col)).first()[0] or 0


def expand_weights(
    df: DataFrame, weight_col: str, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row by its weight. Only high-weight rows are shuffled, in chunks, to avoid skew."""
    weight_sql = quoted(weight_col)
    low_weight_df = df.filter(f"{weight_sql} BETWEEN 1 AND {copies_per_chunk}")
    chunks_df = df.filter(f"{weight_sql} > {copies_per_chunk}").withColumn(
        "_before",
        F.expr(f"explode(sequence(0L, {weight_sql} - 1, {copies_per_chunk}))"),
    )
    repartitioned_df = chunks_df.repartition(*chunks_df.columns)
    high_weight_df = repartitioned_df.withColumn(
        weight_col, F.expr(f"least({weight_sql} - _before, {copies_per_chunk})")
    ).drop("_before")
    return (
        low_weight_df.union(high_weight_df)
        .withColumn(weight_col, F.expr(f"explode(sequence(1L, {weight_sql}))"))
        .drop(weight_col)
    )
