"""A forest of cover trees over labelled integer vectors, stored as a table with one row per tree.

Rows are dealt to trees, and queries to blocks, by a hash of their row numbers, so no vector or label
is hot. Every block of queries meets every tree in a task of bounded size. A tree passes on at most
``k`` rows per query, and the best of those are the exact answer.

The trees are searched in growing waves. A query's ``k``-th best score so far becomes the floor of its
window in the next, so later trees skip more nodes, and most pass on nothing. Ties aside, the rows that
are ranked for a query grow with the logarithm of the trees.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.batches import BatchColumns, to_list_array, map_batches, places
from roadtoll.llm.cover_tree import LEAF_ROWS, CoverTree
from roadtoll.llm.storage import store
from roadtoll.operators.joins import shuffle_join
from roadtoll.operators.ordering import top_k_per_group

# A tree, and a block of queries, has about this many components.
BLOCK_COMPONENTS = 1 << 19

# The first wave has this many trees, and each further one multiplies those searched by as much.
WAVE_GROWTH_FACTOR = 16

_TREE_SCHEMA = (
    "tree bigint, members array<struct<id bigint, label bigint, vector array<int>>>, order array<bigint>, "
    "first_row array<bigint>, stop_row array<bigint>, first_child array<bigint>, radius array<double>"
)


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as the lines of a matrix, cut or filled up with zeros to one width."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[places(lengths)] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _search_cell(cell: pa.RecordBatch, k: int, same_label: bool) -> BatchColumns:
    """Search one tree for one block of queries."""
    ids, labels, vectors = cell["members"].flatten().flatten()
    numbers, own_ids, own_labels, own_vectors, lowest, highest = (
        cell["queries"].flatten().flatten()
    )
    ids, labels, own_ids, own_labels = (
        column.to_numpy() for column in (ids, labels, own_ids, own_labels)
    )

    def admits(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return ((own_labels[queries, None] == labels[rows]) == same_label) & (
            own_ids[queries, None] != ids[rows]
        )

    tree = CoverTree(*[cell[name].flatten().to_numpy() for name in CoverTree._fields])
    matrix = _to_matrix(vectors)
    windows = np.column_stack([lowest.to_numpy(), highest.to_numpy()])
    query, row, score = tree.search(
        matrix, _to_matrix(own_vectors, matrix.shape[1]), windows, k, admits
    )
    return [numbers.take(query), ids[row], score]


def _hash_bucket(number: str, hands: int) -> Column:
    return F.pmod(F.xxhash64(number), F.lit(hands))


def _explode_range(numbers: range) -> Column:
    return F.explode(F.expr(f"sequence({numbers[0]}L, {numbers[-1]}L)"))


class VectorIndex:
    """An exact index of stored rows that have a unique ``number``, an ``id``, a ``label`` and a ``vector``."""

    def __init__(
        self,
        rows: DataFrame,
        block_components: int = BLOCK_COMPONENTS,
        leaf_rows: int = LEAF_ROWS,
        wave_growth: int = WAVE_GROWTH_FACTOR,
    ) -> None:
        if wave_growth < 2:
            raise ValueError("Waves have to grow by a factor of 2 or more")
        self._wave_growth = wave_growth
        count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        self._block_rows = max(block_components // max(width or 0, 16), 1)
        self._tree_count = self._blocks_for(count)

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
            for block in (
                batch.slice(place, 1)
                for batch in batches
                for place in range(len(batch))
            ):
                tree = CoverTree.build(
                    _to_matrix(block["members"].flatten().field("vector")), leaf_rows
                )
                yield [
                    *block.columns,
                    *[to_list_array(part, np.array([0, len(part)])) for part in tree],
                ]

        members = F.sort_array(F.collect_list(F.struct("id", "label", "vector"))).alias(
            "members"
        )
        blocks = rows.groupBy(
            _hash_bucket("number", self._tree_count).alias("tree")
        ).agg(members)
        self._trees = store(map_batches(blocks, build, _TREE_SCHEMA))

    def _blocks_for(self, rows: int) -> int:
        return max(math.ceil(rows / self._block_rows), 1)

    def search(self, queries: DataFrame, k: int, *, same_label: bool) -> DataFrame:
        """Each query's ``k`` best rows of its own label or of the others, but never one with its own id.

        ``queries`` is stored, and has the columns of an indexed row and the ``lowest`` and ``highest``
        score wanted. The result has the query's ``number``, and ``found_id``, ``score`` and ``rank``.
        Higher scores come first, and then smaller ids.
        """
        block_numbers = range(self._blocks_for(queries.count()))

        def ranked(found: DataFrame) -> DataFrame:
            return top_k_per_group(
                found, ["number"], [F.desc("score"), F.asc("found_id")], k, "rank"
            )

        wave = range(min(self._wave_growth, self._tree_count))
        best = ranked(self._search_wave(queries, block_numbers, wave, k, same_label))
        while wave := range(
            wave.stop, min(wave.stop * self._wave_growth, self._tree_count)
        ):
            leaders = store(best)
            floors = leaders.filter(F.col("rank") == k).select("number", "score")
            raised = shuffle_join(queries, floors, ["number"], "left").withColumn(
                "lowest", F.nvl("score", "lowest")
            )
            best = ranked(
                leaders.drop("rank").union(
                    self._search_wave(raised, block_numbers, wave, k, same_label)
                )
            )
        return best

    def _search_wave(
        self,
        queries: DataFrame,
        block_numbers: range,
        wave: range,
        k: int,
        same_label: bool,
    ) -> DataFrame:
        """Each query's ``k`` best rows in each tree of a wave."""

        def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
            cells = (
                batch.slice(place, 1)
                for batch in batches
                for place in range(len(batch))
            )
            return (_search_cell(cell, k, same_label) for cell in cells)

        packed = F.collect_list(
            F.struct("number", "id", "label", "vector", "lowest", "highest")
        )
        blocks = queries.groupBy(
            _hash_bucket("number", len(block_numbers)).alias("block")
        ).agg(packed.alias("queries"))
        cells = shuffle_join(
            self._trees.filter(F.col("tree").between(wave[0], wave[-1])).withColumn(
                "block", _explode_range(block_numbers)
            ),
            blocks.withColumn("tree", _explode_range(wave)),
            ["tree", "block"],
        )
        return map_batches(
            cells, search_cells, "number bigint, found_id bigint, score bigint"
        )
