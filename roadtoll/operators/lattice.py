"""Cube lattice over dimension hierarchies, with selection of the groupings to materialize.

A *grouping* is a prefix of each hierarchy's levels, and its *code* has one digit per hierarchy giving the
prefix length. A grouping can be aggregated from any grouping that contains all its columns, at the cost of
scanning that source's cells. Groupings are selected greedily by the scan cost they save, which achieves at
least 63% of the optimal saving (Harinarayan, Rajaraman and Ullman, 1996).
"""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partitions are sized so that each task produces at most about this many cells during a rollup.
CELLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Lattice:
    """The lattice of all groupings over a set of hierarchies, each with up to nine levels."""

    hierarchies: Sequence[Sequence[str]]

    @property
    def codes(self) -> list[str]:
        """All grouping codes in ascending order, from the grand total to the finest grain."""
        return [
            "".join(map(str, depths))
            for depths in product(
                *[range(len(levels) + 1) for levels in self.hierarchies]
            )
        ]

    def columns(self, code: str) -> list[str]:
        """Return the columns of a grouping."""
        return [
            column
            for levels, depth in zip(self.hierarchies, code, strict=True)
            for column in levels[: int(depth)]
        ]

    def code_for(self, columns: Collection[str]) -> str:
        """Return the code of the coarsest grouping that contains all the given columns."""
        if unknown_cols := set(columns).difference(*self.hierarchies):
            raise ValueError(
                f"No hierarchy has the column {', '.join(sorted(unknown_cols))}"
            )
        depths = [
            [0, *[levels.index(column) + 1 for column in columns if column in levels]]
            for levels in self.hierarchies
        ]
        return "".join(str(max(required_depths)) for required_depths in depths)

    def all_cells(self, base_df: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Roll up the finest-grain cells into every grouping, identified by ``grouping_code``.

        Hierarchies are rolled up one at a time. Cells are first repartitioned by all other columns, so the
        shuffle happens before the explode and aggregation is partition-local. With four or more hierarchies,
        the last two share one shuffle, so list the lowest-cardinality hierarchies last.
        """
        columns = self.columns(self.codes[-1])
        steps = [[levels] for levels in self.hierarchies]
        if len(steps) >= 4:
            steps[-2:] = [list(self.hierarchies[-2:])]
        cells_df = base_df
        depth_cols = []
        estimated_rows = base_df.count()
        for step_hierarchies in steps:
            fan_out = math.prod(len(levels) + 1 for levels in step_hierarchies)
            num_partitions = max(
                math.ceil(estimated_rows * fan_out / CELLS_PER_TASK),
                base_df.sparkSession.sparkContext.defaultParallelism,
            )
            if partition_cols := [
                column
                for column in columns
                if not any(column in levels for levels in step_hierarchies)
            ]:
                cells_df = cells_df.repartition(
                    num_partitions, *depth_cols, *partition_cols
                )
            for levels in step_hierarchies:
                depth_cols.append(depth_col := f"_depth_{len(depth_cols)}")
                masked_cols = {
                    column: F.when(F.col(depth_col) > level, F.col(column))
                    for level, column in enumerate(levels)
                }
                cells_df = (
                    cells_df.withColumn(
                        depth_col, F.explode(F.sequence(F.lit(0), F.lit(len(levels))))
                    )
                    .withColumns(masked_cols)
                    .groupBy(*depth_cols, *columns)
                    .agg(*[F.sum(measure).alias(measure) for measure in measures])
                )
            # Aggregation merges some cells, so the row count grows by a factor between 1 and ``fan_out``.
            estimated_rows *= math.sqrt(fan_out)
        return cells_df.select(
            F.concat_ws("", *depth_cols).alias("grouping_code"), *columns, *measures
        )

    def choose(self, sizes: Mapping[str, int], num_views: int) -> list[str]:
        """Select the finest grouping, then greedily add up to ``num_views`` more that save the most scan cost.

        Ties are broken by the lowest code.
        """
        *candidates, finest = self.codes
        selected, costs = [finest], dict.fromkeys(self.codes, sizes[finest])

        def compute_costs_with(source: str) -> dict[str, int]:
            return {
                code: (
                    min(cost, sizes[source]) if covers_grouping(source, code) else cost
                )
                for code, cost in costs.items()
            }

        for _ in range(min(num_views, len(candidates))):
            selected.append(
                min(candidates, key=lambda code: sum(compute_costs_with(code).values()))
            )
            candidates.remove(selected[-1])
            costs = compute_costs_with(selected[-1])
        return selected


def covers_grouping(source: str, target: str) -> bool:
    """Return whether the ``source`` grouping contains all the columns of ``target``."""
    return all(
        source_depth >= target_depth
        for source_depth, target_depth in zip(source, target, strict=True)
    )


def find_cheapest_source(
    target: str, materialized: Iterable[str], sizes: Mapping[str, int]
) -> str:
    """Return the smallest materialized grouping that covers ``target``. Ties are broken by the lowest code."""
    return min(
        (source for source in materialized if covers_grouping(source, target)),
        key=lambda source: (sizes[source], source),
    )
