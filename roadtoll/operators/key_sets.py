"""Exact sets of integer keys, stored as one bitmap per range of 32,768 consecutive values.

Each task aggregates its rows into bitmaps before the shuffle, so sequential ids cost about one bit
each instead of one row, and hot keys cause no skew. Sets are counted and compared range by range,
and only the ranges that differ are decoded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from roadtoll.functions.text import quoted
from roadtoll.operators.lineage import measure
from roadtoll.operators.ordering import collect_lowest_values, top_k_per_group
from roadtoll.operators.unions import union_all

# Spark's bitmaps hold 2 ** RANGE_BITS bits, with the least significant bit of each byte first.
RANGE_BITS = 15

# Below this many keys per bitmap, bitmaps cost more than the rows they replace.
MIN_ROWS_PER_BITMAP = 8

_PROBE_ROWS = 4096

TablePairs = Sequence[tuple[str, str]]


def is_bitmap_suitable(df: DataFrame, key: str) -> bool:
    """Return whether the key is an integer that is densely clustered within partitions, based on the first rows."""
    if not isinstance(df.schema[key].dataType, IntegralType):
        return False
    range_ids = df.select(F.shiftright(quoted(key), RANGE_BITS)).take(_PROBE_ROWS)
    return len(set(range_ids)) * MIN_ROWS_PER_BITMAP <= _PROBE_ROWS


def _bitmap_byte(bitmap_col: str) -> Column:
    """Return the bitmap's byte at the offset in the ``byte_no`` column, or 0 if the bitmap is null."""
    return F.coalesce(
        F.conv(
            F.hex(F.substring(bitmap_col, F.col("byte_no") + 1, F.lit(1))), 16, 10
        ).cast("int"),
        F.lit(0),
    )


def _decode_missing_keys(ranges_df: DataFrame) -> DataFrame:
    """Return a (``pair``, ``key``) row for each bit that is set in ``child`` but not in ``parent``."""
    return (
        ranges_df.withColumn(
            "byte_no", F.explode(F.sequence(F.lit(0), F.lit(2**RANGE_BITS // 8 - 1)))
        )
        .select(
            "pair",
            "range",
            "byte_no",
            _bitmap_byte("child")
            .bitwiseAND(F.bitwise_not(_bitmap_byte("parent")))
            .alias("bits"),
        )
        .filter("bits != 0")
        .withColumn("bit_no", F.expr("explode(sequence(0, 7))"))
        .filter("getbit(bits, bit_no) = 1")
        .selectExpr(
            "pair", f"shiftleft(range, {RANGE_BITS}) + 8 * byte_no + bit_no AS key"
        )
    )


class KeyComparison:
    """Bitmap comparison of the keys in (parent, child) table pairs. Each table is read once, and nulls are ignored.

    In the results, the ``pair`` column holds the pair's index in ``pairs``.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], key: str, pairs: TablePairs
    ) -> None:
        table_ids = {
            name: index
            for index, name in enumerate(
                dict.fromkeys(name for pair in pairs for name in pair)
            )
        }
        keys_df = union_all(
            tables[name]
            .selectExpr(f"{table_id} AS source", f"bigint({quoted(key)}) AS key")
            .dropna()
            for name, table_id in table_ids.items()
        )
        bitmaps_df = keys_df.groupBy(
            F.shiftright("key", RANGE_BITS).alias("range"), "source"
        ).agg(
            F.bitmap_construct_agg(F.col("key").bitwiseAND(2**RANGE_BITS - 1)).alias(
                "bitmap"
            )
        )

        stack_args = [
            f"{index}, {table_ids[parent]}, {table_ids[child]}"
            for index, (parent, child) in enumerate(pairs)
        ]
        paired_df = bitmaps_df.selectExpr(
            "*",
            f"stack({len(pairs)}, {', '.join(stack_args)}) AS (pair, parent, child)",
        )
        comparison_df = (
            paired_df.filter("source IN (parent, child)")
            .groupBy("pair", "range")
            .agg(
                F.expr("bitmap_or_agg(if(source = parent, bitmap, NULL)) AS parent"),
                F.expr("bitmap_or_agg(if(source = child, bitmap, NULL)) AS child"),
                F.expr("bitmap_count(bitmap_or_agg(bitmap)) AS all_keys"),
            )
            .selectExpr(
                "*",
                "bitmap_count(parent) AS parent_keys",
                "bitmap_count(child) AS child_keys",
            )
            .withColumn("orphan_keys", F.expr("all_keys - parent_keys"))
        )
        bitmaps_with_orphans = {
            side: F.when(F.col("orphan_keys") > 0, F.col(side))
            for side in ("parent", "child")
        }
        self._ranges = measure(comparison_df.withColumns(bitmaps_with_orphans)).frame

    def counts(self) -> DataFrame:
        """Return the ``parent_keys``, ``child_keys`` and ``orphan_keys`` counts for each pair that has keys."""
        sums = [
            F.sum(name).alias(name)
            for name in ("parent_keys", "child_keys", "orphan_keys")
        ]
        return self._ranges.groupBy("pair").agg(*sums)

    def orphans(self) -> DataFrame:
        """Return every ``key`` that is in a pair's child table but not in its parent table."""
        return _decode_missing_keys(self._ranges.filter("orphan_keys > 0"))

    def lowest_orphans(self, k: int) -> DataFrame:
        """Return the ``k`` lowest orphan keys as ``sample_keys`` for each pair that has orphans.

        At most ``k`` ranges are decoded per pair.
        """
        lowest_ranges_df = top_k_per_group(
            self._ranges.filter("orphan_keys > 0"),
            ["pair"],
            [F.col("range")],
            k,
            "place",
        )
        return collect_lowest_values(
            _decode_missing_keys(lowest_ranges_df), ["pair"], "key", k, "sample_keys"
        )


def except_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys in ``child_df`` but not in ``parent_df``, using bitmaps where suitable."""
    if not (is_bitmap_suitable(child_df, key) and is_bitmap_suitable(parent_df, key)):
        tagged_df = child_df.selectExpr(quoted(key), "false AS _known").union(
            parent_df.selectExpr(quoted(key), "true")
        )
        presence_df = (
            tagged_df.filter(F.isnotnull(quoted(key)))
            .groupBy(quoted(key))
            .agg(F.bool_or("_known").alias("_known"))
        )
        return presence_df.filter("NOT _known").drop("_known")
    orphans_df = KeyComparison(
        {"parent": parent_df, "child": child_df}, key, [("parent", "child")]
    ).orphans()
    return orphans_df.select(
        F.col("key").cast(child_df.schema[key].dataType).alias(key)
    )
