"""Hot key detection and salted joins for skewed data."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from roadtoll.functions.text import quoted

# Keys with fewer rows than this setting are too small to cause a straggler task and are never hot.
MIN_HOT_ROWS_SETTING = "spark.roadtoll.minHotRows"
DEFAULT_MIN_HOT_ROWS = 100_000

# A key is hot if its row count is at least this fraction of the average rows per task.
HOT_KEY_LOAD_THRESHOLD = 0.5

# Target salt bucket size, as a fraction of the average rows per task. Small buckets balance better across tasks.
TARGET_LOAD_PER_SALT = 1 / 16

# Expected number of sampled rows for the smallest key that can be hot.
_SAMPLED_HOT_ROWS = 200

# Hash buckets per possible heavy hitter. At most about one in this many infrequent values lands in a heavy bucket.
CELLS_PER_HEAVY_VALUE = 64

_LEFT_PRESERVING_JOIN_TYPES = ("left", "left_semi", "left_anti")


@dataclass(frozen=True)
class KeyFrequencies:
    """Sample-based estimates of a table's total row count and the row counts of its most frequent keys."""

    rows: int
    frequent: Mapping[int | None, int]

    def hot(self, num_tasks: int) -> dict[int | None, float]:
        """Return the hot keys for ``num_tasks`` tasks, each with its load as a multiple of the average task size."""
        loads = {
            key: count * num_tasks / self.rows for key, count in self.frequent.items()
        }
        return {
            key: load for key, load in loads.items() if load >= HOT_KEY_LOAD_THRESHOLD
        }


def sample_key_frequencies(
    df: DataFrame, key: Column, max_tasks: int
) -> KeyFrequencies:
    """Find the values of an integer key, including null, that could be hot with up to ``max_tasks`` tasks.

    Runs in a single pass. Only a sample of the keys is shuffled, and at most two keys per task are collected.
    """
    min_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    stride = max(min_rows // _SAMPLED_HOT_ROWS, 1)
    sample_df = df.select(key.alias("key")).sample(1 / stride, seed=0)
    counts_df = sample_df.rollup("key").agg(
        F.grouping("key").alias("is_total"), (F.count("*") * stride).alias("rows")
    )
    sorted_df = counts_df.filter(f"is_total = 1 OR rows >= {min_rows}").orderBy(
        F.desc("is_total"), F.desc("rows")
    )
    top_rows = sorted_df.take(1 + math.ceil(max_tasks / HOT_KEY_LOAD_THRESHOLD))
    return KeyFrequencies(
        top_rows[0].rows if top_rows else 0, {row.key: row.rows for row in top_rows[1:]}
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int
) -> DataFrame:
    """Return exact counts of the values, including null, found in at least ``1 / inverse_support`` of the rows.

    The result has ``column_name``, the ``value`` as a string, its ``row_count`` and the table's ``total_rows``.
    Counting every value would shuffle one row per distinct id. Instead, a first pass counts rows in a fixed number
    of hash buckets, and a second pass counts only the values in heavy buckets (Park, Chen and Yu, 1995).
    """
    if inverse_support < 1 or not columns:
        raise ValueError("Name at least one column, and a share of at most all rows")
    strings_df = df.select(
        [
            F.col(quoted(name)).cast("string").alias(name)
            for name in dict.fromkeys(columns)
        ]
    )
    bucket = F.pmod(F.xxhash64("value"), F.lit(inverse_support * CELLS_PER_HEAVY_VALUE))
    values_df = strings_df.unpivot([], None, "column_name", "value").withColumn(
        "cell", bucket
    )
    row_count = F.count("*").alias("row_count")
    is_heavy = F.col("row_count") * inverse_support >= F.col("total_rows")

    # The bucket count bounds the window size. At most ``inverse_support`` buckets per column are heavy,
    # which bounds the broadcast.
    heavy_buckets_df = (
        values_df.groupBy("column_name", "cell")
        .agg(row_count)
        .withColumn(
            "total_rows", F.sum("row_count").over(Window.partitionBy("column_name"))
        )
        .filter(is_heavy)
        .drop("row_count")
    )
    candidates_df = values_df.join(
        F.broadcast(heavy_buckets_df), ["column_name", "cell"]
    )
    counts_df = candidates_df.groupBy("column_name", "value").agg(
        row_count, F.max("total_rows").alias("total_rows")
    )
    return counts_df.filter(is_heavy)


def _estimate_salt_counts(
    df: DataFrame, key_hash: Column, num_tasks: int
) -> dict[int, int]:
    loads = sample_key_frequencies(df, key_hash, num_tasks).hot(num_tasks)
    return {key: math.ceil(load / TARGET_LOAD_PER_SALT) for key, load in loads.items()}


def _salt_count(key_hash: Column, salt_counts: Mapping[int, int]) -> Column:
    keys, counts = (
        F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
        for values in (salt_counts, salt_counts.values())
    )
    return F.when(
        key_hash.isin(*salt_counts), F.map_from_arrays(keys, counts)[key_hash]
    ).otherwise(1)


def _assign_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a per-row salt that is stable across task retries.

    The partition id is part of the hash, so duplicate rows in different partitions can get different salts.
    """
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _plan_salts(
    left: DataFrame, right: DataFrame, key_hash: Column, both_sides: bool
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the salt count per hot key for each side.

    For a key that is hot on both sides, the salt grid is scaled down to what the task count requires.
    """
    num_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_salts = _estimate_salt_counts(left, key_hash, num_tasks)
    right_salts = (
        _estimate_salt_counts(right, key_hash, num_tasks) if both_sides else {}
    )
    for key in left_salts.keys() & right_salts.keys():
        scale = max(
            math.sqrt(
                left_salts[key] * right_salts[key] * TARGET_LOAD_PER_SALT / num_tasks
            ),
            1,
        )
        left_salts[key], right_salts[key] = math.ceil(
            left_salts[key] / scale
        ), math.ceil(right_salts[key] / scale)
    return left_salts, right_salts


def _add_salt_columns(
    left: DataFrame,
    right: DataFrame,
    key_hash: Column,
    rows: Mapping[int, int],
    columns: Mapping[int, int],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides with salt columns added, along with the names of those columns.

    ``rows`` and ``columns`` are the dimensions of the salt grid: the salt count per hot key of
    ``left`` and ``right``, respectively.
    """
    salt_cols = []
    if rows:
        num_salts = _salt_count(key_hash, rows)
        left = left.withColumn("_left_lane", _assign_salt(left, num_salts))
        right = right.withColumn("_left_lane", _explode_salts(num_salts))
        salt_cols.append("_left_lane")
    if columns:
        num_salts = _salt_count(key_hash, columns)
        left = left.withColumn("_right_lane", _explode_salts(num_salts))
        right = right.withColumn("_right_lane", _assign_salt(right, num_salts))
        salt_cols.append("_right_lane")
    return left, right, salt_cols


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    both_sides: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``left``. Works with or without adaptive execution.

    ``left`` is sampled eagerly. Each row of a hot key is assigned one of that key's salts, and the
    matching rows in ``right`` are replicated for every salt. Other keys are not salted or replicated.
    Inner joins can also salt ``both_sides``, in which case a key that is hot on both gets a salt grid.
    Sampling only affects partitioning, so the result is the same as that of a plain join.
    """
    if how != "inner" and (both_sides or how not in _LEFT_PRESERVING_JOIN_TYPES):
        raise ValueError(
            f"A side that a {how} join copies to several lanes would give its rows several times"
        )
    check_key_types(left, right, on)
    key_hash = F.xxhash64(*on)
    left, right, salt_cols = _add_salt_columns(
        left, right, key_hash, *_plan_salts(left, right, key_hash, both_sides)
    )
    return left.hint("merge").join(right, [*on, *salt_cols], how).drop(*salt_cols)


def salted_full_join(
    left: DataFrame, right: DataFrame, key: str, *, both_sides: bool = False
) -> DataFrame:
    """Full outer join on an integer key, salting hot keys. Adaptive execution does not handle skew in full joins.

    Salts are assigned as in ``salted_join``. A row is replicated only if its key was sampled on the
    other side, so an unmatched replica is redundant and is dropped. Rows with a null key never match
    and bypass the shuffle. The join key must be the only column the two sides have in common.
    """
    check_key_types(left, right, [key])
    if not isinstance(left.schema[key].dataType, IntegralType):
        raise TypeError(f"The join key {key} must be an integer")
    join_key = F.col(quoted(key)).cast("bigint")
    left_df = left.filter(join_key.isNotNull()).withColumn("_in_left", F.lit(True))
    right_df = right.filter(join_key.isNotNull()).withColumn("_in_right", F.lit(True))
    left_salts, right_salts = _plan_salts(left_df, right_df, join_key, both_sides)
    left_df, right_df, salt_cols = _add_salt_columns(
        left_df, right_df, join_key, left_salts, right_salts
    )

    is_unmatched_replica = (F.isnull("_in_left") & join_key.isin(list(left_salts))) | (
        F.isnull("_in_right") & join_key.isin(list(right_salts))
    )
    joined_df = (
        left_df.hint("merge")
        .join(right_df, [key, *salt_cols], "full")
        .filter(~is_unmatched_replica)
    )
    return (
        joined_df.drop("_in_left", "_in_right", *salt_cols)
        .unionByName(left.filter(join_key.isNull()), allowMissingColumns=True)
        .unionByName(right.filter(join_key.isNull()), allowMissingColumns=True)
    )


def check_key_types(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    """Raise ``TypeError`` if the join key types differ between sides, since equal values would hash differently."""
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in on):
        raise TypeError(
            f"The join keys {', '.join(on)} must have the same types on both sides"
        )
