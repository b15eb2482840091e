"""A cover tree for exact maximum inner product search within a score range.

An extra coordinate gives all candidates the same norm (Bachrach et al., 2014) and is 0 for queries.
A higher inner product then means a smaller angle, and a score range is a ring around the query.
A node's covering radius bounds the angles of all its rows, so nodes outside the ring are pruned.

The tree is built top-down (Beygelzimer, Kakade and Langford, 2006). A node at level i covers its
rows within ``LEVEL_RATIO ** i``. Its first child shares its centre, and its children's centres are
separated by more than the radius of the level below.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Angles concentrate in high dimensions, so halving the radius at each level would leave one row per child.
LEVEL_RATIO = 1.15
LEAF_ROWS = 256

# Rows still uncovered after this many children have no cluster structure at that level and become one leaf.
MAX_CHILDREN = 48

# Exclusive bound on the absolute value of any score.
SCORE_LIMIT = 2**62
SCORE_SENTINEL = -SCORE_LIMIT

# Exceeds the rounding error of any angle. It only loosens the pruning bounds; scores stay exact.
_TOLERANCE = 1e-5
_CELLS_PER_STEP = 1 << 21

# Growth factor for the number of nodes expanded at each traversal step.
_WIDENING_FACTOR = 4

# No partial sum of an inner product exceeds the product of the norms. While that product is below its
# limit, a dtype represents every intermediate value exactly. The narrowest such dtype is the fastest.
_EXACT_INTEGER_LIMITS = {np.float32: 2**23, np.float64: 2**52, np.int64: math.inf}

CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Takes query indices and row indices, and returns a boolean matrix of the pairs that may be returned."""


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Return the norms of integer vectors, using 1 for a zero vector."""
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / _norms(vectors).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


class _TopKResults:
    """The running top-k rows of each query, and the minimum score (``floor``) a new candidate must reach."""

    def __init__(self, lowest: np.ndarray, k: int) -> None:
        self.floor = lowest.copy()
        self.scores = np.full((len(lowest), k), SCORE_SENTINEL)
        self.rows = np.full((len(lowest), k), -1)

    def offer(
        self, query_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge ``rows``, sorted ascending, into the top-k. ``scores`` has one row per query and is modified in place."""
        query_positions = np.arange(len(query_ids))
        k = self.rows.shape[1]
        all_scores = [self.scores[query_ids]]
        all_rows = [self.rows[query_ids]]
        for _ in range(min(k, len(rows))):
            best = scores.argmax(axis=1)
            all_scores.append(scores[query_positions, best].astype(np.int64))
            all_rows.append(rows[best])
            scores[query_positions, best] = SCORE_SENTINEL
        all_scores = np.column_stack(all_scores)
        all_rows = np.column_stack(all_rows)
        top_k_index = (
            query_positions[:, None],
            np.lexsort((all_rows, -all_scores))[:, :k],
        )
        self.scores[query_ids], self.rows[query_ids] = (
            all_scores[top_k_index],
            all_rows[top_k_index],
        )
        self.floor[query_ids] = np.maximum(
            self.floor[query_ids], self.scores[query_ids, -1]
        )


class CoverTree(NamedTuple):
    """An index over integer vectors, stored as flat arrays.

    Node n holds the rows ``order[first_row[n]:stop_row[n]]``. The first is its centre, and the
    farthest is at angle ``radius[n]``. Its children are the nodes from ``first_child[n]`` up to,
    but not including, ``first_child[n + 1]``.
    """

    order: np.ndarray
    first_row: np.ndarray
    stop_row: np.ndarray
    first_child: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> "CoverTree":
        """Build a tree from one or more vectors."""
        points = _project_to_unit_sphere(vectors)
        order = np.arange(len(vectors))
        nodes = [(0, len(order), True)]
        first_child = []
        radii = []
        for start, stop, can_split in nodes:
            remaining = order[start:stop].copy()
            radius = _angles(points[remaining] @ points[remaining[0]]).max()
            radii.append(radius)
            first_child.append(len(nodes))
            if not can_split or len(remaining) <= leaf_rows or radius <= _TOLERANCE:
                continue
            level = math.ceil(math.log(radius, LEVEL_RATIO) - _TOLERANCE)
            while len(remaining):
                is_overflow_leaf = len(nodes) - first_child[-1] == MAX_CHILDREN
                is_covered = is_overflow_leaf | (
                    _angles(points[remaining] @ points[remaining[0]])
                    <= LEVEL_RATIO ** (level - 1)
                )
                covered = remaining[is_covered]
                remaining = remaining[~is_covered]
                order[start : start + len(covered)] = covered
                nodes.append((start, start + len(covered), not is_overflow_leaf))
                start += len(covered)
        first_row, stop_row, _ = np.array(nodes, np.int64).T.copy()
        return cls(
            order,
            first_row,
            stop_row,
            np.array([*first_child, len(nodes)]),
            np.array(radii),
        )

    def search(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        score_ranges: np.ndarray,
        k: int,
        candidate_filter: CandidateFilter,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, rows and scores for each query's top ``k`` rows that pass the filter and score in range.

        ``vectors`` must be those the tree was built from, and ``score_ranges`` has each query's minimum and maximum score.
        Each query's results are ordered by descending score, then ascending row index.
        """
        search = _Search(self, vectors, queries, score_ranges, k, candidate_filter)
        batch_size = max(_CELLS_PER_STEP // max(len(self.radius), LEAF_ROWS), 1)
        for start in range(0, len(queries), batch_size):
            search.descend(np.arange(start, min(start + batch_size, len(queries))))
        query_ids, ranks = np.nonzero(search.leaders.scores > SCORE_SENTINEL)
        return (
            query_ids,
            search.leaders.rows[query_ids, ranks],
            search.leaders.scores[query_ids, ranks],
        )


class _Search:
    """The state of a batched best-first search over one tree."""

    def __init__(
        self,
        tree: CoverTree,
        vectors: np.ndarray,
        queries: np.ndarray,
        score_ranges: np.ndarray,
        k: int,
        candidate_filter: CandidateFilter,
    ) -> None:
        self._tree = tree
        self._admits = candidate_filter
        self._highest = score_ranges[:, 1]
        self._reach = _norms(queries) * _norms(vectors).max()
        exact_dtype = next(
            dtype
            for dtype, limit in _EXACT_INTEGER_LIMITS.items()
            if self._reach.max(initial=0) < limit
        )
        self._vectors = vectors.astype(exact_dtype)
        self._queries = queries.astype(exact_dtype)
        self.leaders = _TopKResults(score_ranges[:, 0], k)

    def descend(self, query_ids: np.ndarray) -> None:
        """Expand each query's nodes in order of best possible score, until none can improve its results.

        ``min_angles`` is the frontier: the minimum angle between each pending node and each query. Each
        step expands more nodes per query, and queries that expand the same node are processed as a batch.
        """
        tree, n_to_expand = self._tree, 1
        min_angles = np.full((len(query_ids), len(tree.radius)), np.inf)
        min_angles[:, 0] = self._gaps(query_ids, slice(0, 1))[:, 0]
        while True:
            max_angle = _angles(self.leaders.floor[query_ids] / self._reach[query_ids])
            nth_best_angle = np.partition(min_angles, n_to_expand - 1, axis=1)[
                :, n_to_expand - 1
            ]
            should_expand = (
                min_angles <= np.minimum(max_angle, nth_best_angle)[:, None]
            ).T.copy()
            nodes = np.flatnonzero(should_expand.any(axis=1))
            if not len(nodes):
                return
            min_angles[should_expand.T] = np.inf
            for node in nodes:
                query_positions = np.flatnonzero(should_expand[node])
                children = slice(*tree.first_child[node : node + 2])
                if children.start < children.stop:
                    min_angles[query_positions, children] = self._gaps(
                        query_ids[query_positions], children
                    )
                else:
                    self._verify(
                        query_ids[query_positions],
                        np.sort(tree.order[tree.first_row[node] : tree.stop_row[node]]),
                    )
            n_to_expand = min(_WIDENING_FACTOR * n_to_expand, len(tree.radius))

    def _gaps(self, query_ids: np.ndarray, nodes: slice) -> np.ndarray:
        """Return a lower bound on the angle from each query to each node, or infinity if all its rows score above the range."""
        centres = self._vectors[self._tree.order[self._tree.first_row[nodes]]]
        norm_products = self._reach[query_ids, None]
        radius = self._tree.radius[nodes] + _TOLERANCE
        angles = _angles(self._queries[query_ids] @ centres.T / norm_products)
        return np.where(
            angles + radius >= _angles(self._highest[query_ids, None] / norm_products),
            angles - radius,
            np.inf,
        )

    def _verify(self, query_ids: np.ndarray, leaf: np.ndarray) -> None:
        """Compute exact scores for the rows of a leaf and update the top-k results."""
        query_vectors = self._queries[query_ids]
        max_scores = self._highest[query_ids, None].astype(self._queries.dtype)
        for start in range(0, len(leaf), LEAF_ROWS):
            rows = leaf[start : start + LEAF_ROWS]
            scores = query_vectors @ self._vectors[rows].T
            in_range = (
                scores >= self.leaders.floor[query_ids, None].astype(scores.dtype)
            ) & (scores <= max_scores)
            query_positions = np.flatnonzero(in_range.any(axis=1))
            is_candidate = in_range[query_positions] & self._admits(
                query_ids[query_positions], rows
            )
            has_candidate = is_candidate.any(axis=1)
            if len(query_positions := query_positions[has_candidate]):
                self.leaders.offer(
                    query_ids[query_positions],
                    rows,
                    np.where(
                        is_candidate[has_candidate],
                        scores[query_positions],
                        SCORE_SENTINEL,
                    ),
                )
