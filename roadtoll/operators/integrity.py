"""Referential integrity checks.

Keys from all tables are unioned and counted in one aggregation, using bitmaps where suitable. This
replaces one anti-join per relation with a single shuffle that is not affected by key skew.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from roadtoll.functions.text import quoted
from roadtoll.operators.key_sets import KeyComparison, TablePairs, is_bitmap_suitable
from roadtoll.operators.ordering import collect_lowest_values
from roadtoll.operators.unions import union_all
from roadtoll.session import map_concurrently, create_small_df


def _build_report(
    pairs: TablePairs, counts_df: DataFrame, samples_df: DataFrame
) -> DataFrame:
    """Build one report row per table pair, including pairs with no counts or samples."""
    pairs_df = create_small_df(
        counts_df.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        {"pair": "int", "parent_table": "string", "child_table": "string"},
    )

    # Counts and samples have at most one row per pair, so they are safe to broadcast.
    return (
        pairs_df.join(F.broadcast(counts_df), "pair", "left")
        .join(F.broadcast(samples_df), "pair", "left")
        .fillna(0)
        .withColumn("sample_keys", F.expr("coalesce(sample_keys, array())"))
        .drop("pair")
    )


def check_references(
    tables: Mapping[str, DataFrame], key: str, pairs: TablePairs, max_samples: int = 5
) -> DataFrame:
    """Report the child keys missing from the parent for each (parent, child) table pair. Null keys are ignored.

    The result has the distinct key count of each side, the orphan count and the lowest ``max_samples`` orphan
    keys. Sequential ids are compared as bitmaps. Strings and sparse numeric keys use one row per key instead.
    """
    spark = next(iter(tables.values())).sparkSession
    is_dense = dict(
        zip(
            tables,
            map_concurrently(
                spark, lambda df: is_bitmap_suitable(df, key), tables.values()
            ),
        )
    )
    dense_pairs = [pair for pair in pairs if all(map(is_dense.get, pair))]
    reports = []
    if dense_pairs:
        comparison = KeyComparison(tables, key, dense_pairs)
        reports.append(
            _build_report(
                dense_pairs, comparison.counts(), comparison.lowest_orphans(max_samples)
            )
        )
    if sparse_pairs := [pair for pair in pairs if pair not in dense_pairs]:
        sparse_tables = {name: tables[name] for pair in sparse_pairs for name in pair}
        reports.append(
            report_orphan_keys(
                build_key_presence(sparse_tables, key),
                sparse_tables,
                sparse_pairs,
                max_samples,
            )
        )
    return union_all(reports)


def build_key_presence(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return each distinct non-null key with a ``holders`` bitmask, where bit i is set if table i contains it."""
    tagged_dfs = [
        df.selectExpr(quoted(key), f"{1 << index}L AS bit")
        for index, df in enumerate(tables.values())
    ]
    return (
        union_all(tagged_dfs)
        .filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.bit_or("bit").alias("holders"))
    )


def report_orphan_keys(
    presence_df: DataFrame,
    table_names: Iterable[str],
    pairs: TablePairs,
    max_samples: int = 5,
) -> DataFrame:
    """Build the ``check_references`` report from the output of ``build_key_presence``."""
    key = presence_df.columns[0]
    table_bits = {name: 1 << index for index, name in enumerate(table_names)}
    predicates = [
        (f"holders & {table_bits[parent]} > 0", f"holders & {table_bits[child]} > 0")
        for parent, child in pairs
    ]
    stack_args = ", ".join(
        f"{index}, {in_parent}, {in_child}"
        for index, (in_parent, in_child) in enumerate(predicates)
    )
    stack_expr = (
        f"stack({len(predicates)}, {stack_args}) AS (pair, in_parent, in_child)"
    )
    is_orphan = "in_child AND NOT in_parent"

    # Aggregate by bitmask, or filter to orphans, before expanding to one row per table pair.
    counts_df = (
        presence_df.groupBy("holders")
        .count()
        .selectExpr("count", stack_expr)
        .groupBy("pair")
        .agg(
            F.expr("sum(if(in_parent, count, 0)) AS parent_keys"),
            F.expr("sum(if(in_child, count, 0)) AS child_keys"),
            F.expr(f"sum(if({is_orphan}, count, 0)) AS orphan_keys"),
        )
    )
    candidates_df = presence_df.filter(
        " OR ".join(
            f"{in_child} AND NOT {in_parent}" for in_parent, in_child in predicates
        )
    )
    orphans_df = candidates_df.selectExpr(quoted(key), stack_expr).filter(is_orphan)
    return _build_report(
        pairs,
        counts_df,
        collect_lowest_values(orphans_df, ["pair"], key, max_samples, "sample_keys"),
    )


def _normalize_key_sql(field: StructField) -> str:
    """Return SQL for a key as a (bigint, string) pair with one side null, so keys of any type can be unioned."""
    if isinstance(field.dataType, IntegralType):
        return f"bigint({quoted(field.name)}), string(NULL)"
    return f"bigint(NULL), string({quoted(field.name)})"


def count_key_violations(
    df: DataFrame, references: Mapping[str, DataFrame]
) -> DataFrame:
    """For each key column, count the rows whose key is null, has no match or has multiple matches.

    ``references`` maps each key column to the single-column DataFrame it references. A primary key
    references itself, and is unique if no row is ambiguous.
    """

    def unpivot_keys(
        source_df: DataFrame, key_fields: Mapping[int, StructField], use_count: int
    ) -> DataFrame:
        stack_args = ", ".join(
            f"{index}, {_normalize_key_sql(field)}"
            for index, field in key_fields.items()
        )
        return source_df.selectExpr(
            f"stack({len(key_fields)}, {stack_args}) AS (place, integer, text)",
            f"{use_count} AS uses",
            f"{1 - use_count} AS targets",
        )

    source_keys_df = unpivot_keys(
        df, {index: df.schema[name] for index, name in enumerate(references)}, 1
    )
    target_key_dfs = [
        unpivot_keys(ref_df, {index: ref_df.schema[0]}, 0)
        for index, ref_df in enumerate(references.values())
    ]
    placeholders_df = df.sparkSession.range(
        len(references), numPartitions=1
    ).selectExpr(
        "int(id) AS place",
        "bigint(NULL) AS integer",
        "string(NULL) AS text",
        "0 AS uses",
        "0 AS targets",
    )
    value_counts_df = (
        union_all([source_keys_df, *target_key_dfs, placeholders_df])
        .groupBy("place", "integer", "text")
        .agg(F.sum("uses").alias("uses"), F.sum("targets").alias("targets"))
        .withColumn("is_null", F.expr("integer IS NULL AND text IS NULL"))
    )
    return value_counts_df.groupBy(
        F.lit(list(references))[F.col("place")].alias("column_name")
    ).agg(
        F.expr("sum(uses) AS total_rows"),
        F.expr("sum(if(is_null, uses, 0)) AS null_rows"),
        F.expr("sum(if(NOT is_null AND targets = 0, uses, 0)) AS orphan_rows"),
        F.expr("sum(if(NOT is_null AND targets > 1, uses, 0)) AS ambiguous_rows"),
    )
