"""Denormalize the stored star schema to one wide row per victim, for analyzing victims by crash circumstances.

Joining the six tables directly would fan out each victim across every combination of its crash's versions
and overcount deaths. Each crash dimension is therefore first deduplicated to the values its versions agree on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.consensus import consensus
from roadtoll.operators.joins import JoinFunction, shuffle_join
from roadtoll.operators.unions import union_all
from roadtoll.schemas import PER_CRASH_TABLES
from roadtoll.warehouse.store import Warehouse

INPUT_TABLES = ("dim_driver", *PER_CRASH_TABLES)


def _join_crash_dimensions(
    join_fn: JoinFunction, victims_df: DataFrame, *dimension_dfs: DataFrame
) -> DataFrame:
    crashes_df = victims_df.select("crash_id").distinct()
    conflict_columns = [f"{name}_disputes" for name in PER_CRASH_TABLES]
    for dimension_df, conflict_column in zip(dimension_dfs, conflict_columns):
        crashes_df = shuffle_join(
            crashes_df,
            consensus(dimension_df, "crash_id", conflict_column),
            ["crash_id"],
            "left",
        )
    all_conflicts = F.sort_array(
        F.concat(
            *[
                F.coalesce(conflict_column, F.array())
                for conflict_column in conflict_columns
            ]
        )
    )
    return join_fn(
        victims_df,
        crashes_df.withColumn("disputed_columns", all_conflicts).drop(
            *conflict_columns
        ),
        ["crash_id"],
        "left",
    )


def denormalize_victims(warehouse: Warehouse) -> DataFrame:
    """Return each ``dim_driver`` row once, with the location, vehicles, road, time and type of its crash.

    A value that conflicts between crash versions is null, and its column is listed in ``disputed_columns``.
    If a dimension has no row for the crash, its columns are also null but are not listed. In a loaded
    warehouse, only rows with hot keys are shuffled.
    """
    join_inputs = zip(warehouse.joins(*INPUT_TABLES), warehouse.aligned(*INPUT_TABLES))
    return union_all(
        _join_crash_dimensions(join_fn, *tables) for join_fn, tables in join_inputs
    )
