"""OLAP operators: slice, dice, roll-up, drill-down and cube.

The operators take cube cells: rows of dimension values and additive measures. Pre-aggregating the
cells to the finest grain means the fact rows are shuffled only once, and only the cells are
replicated for each coarser level.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.ordering import ascending
from roadtoll.operators.unions import union_all


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in measures]


def dice(
    cells_df: DataFrame, members_by_dimension: Mapping[str, Collection[object]]
) -> DataFrame:
    """Filter cells to the selected members of every given dimension."""
    for dimension, members in members_by_dimension.items():
        cells_df = cells_df.filter(F.col(dimension).isin(*members))
    return cells_df


def slice_at(cells_df: DataFrame, dimension: str, member: object) -> DataFrame:
    """Filter cells to one member of a dimension and drop that dimension's column."""
    return dice(cells_df, {dimension: [member]}).drop(dimension)


def roll_up(
    cells_df: DataFrame, hierarchy: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures at every level of a hierarchy. ``depth`` is the number of levels not rolled up."""
    depth = (len(hierarchy) - F.bit_count(F.grouping_id())).alias("depth")
    return (
        cells_df.rollup(*hierarchy)
        .agg(depth, *_sum_measures(measures))
        .select("depth", *hierarchy, *measures)
    )


def cube(
    cells_df: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures for every subset of the dimensions.

    ``grouping_mask`` has a bit set for each rolled-up dimension. The first dimension is the most significant bit.
    """
    grouping_mask = F.grouping_id().cast("int").alias("grouping_mask")
    totals_df = cells_df.cube(*dimensions).agg(grouping_mask, *_sum_measures(measures))
    return totals_df.select("grouping_mask", *dimensions, *measures)


def drill_down(
    cells_df: DataFrame,
    hierarchy: Sequence[str],
    path: Sequence[object],
    measures: Sequence[str],
) -> DataFrame:
    """Break down the member at ``path`` by the next hierarchy level. Deeper levels are null."""
    depth = len(path) + 1
    filtered_df = dice(
        cells_df, {level: [member] for level, member in zip(hierarchy, path)}
    )
    null_levels = {
        level: F.lit(None).cast(cells_df.schema[level].dataType)
        for level in hierarchy[depth:]
    }
    totals_df = (
        filtered_df.groupBy(*hierarchy[:depth])
        .agg(*_sum_measures(measures))
        .withColumns(null_levels)
    )
    return totals_df.select(F.lit(depth).alias("depth"), *hierarchy, *measures)


def drill_into_largest(
    cells_df: DataFrame, hierarchy: Sequence[str], measures: Sequence[str], rank_by: str
) -> DataFrame:
    """Drill down a hierarchy, following the member with the highest ``rank_by`` at each level.

    Ties are broken by ascending member. ``cells_df`` is scanned once per level, so it should be checkpointed.
    """
    path: list[object] = []
    level_dfs = [drill_down(cells_df, hierarchy, path, measures)]
    for level in hierarchy[:-1]:
        top_row = (
            level_dfs[-1].orderBy(F.desc_nulls_last(rank_by), *ascending(level)).first()
        )
        if top_row is None:
            break
        path.append(top_row[level])
        level_dfs.append(drill_down(cells_df, hierarchy, path, measures))
    return union_all(level_dfs)
