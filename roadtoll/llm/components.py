"""Connected components, from a list of links (edges) or from links found by pairwise comparison within groups."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.batches import BatchColumns, map_batches
from roadtoll.llm.storage import store, materialize_with_total
from roadtoll.operators.joins import lookup_join, skew_safe_join

Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]
"""Takes node payloads and returns a function that tests which candidate nodes are linked to a probe node."""

# Approximate number of members in a large group that the first pass compares with all other members.
NUM_PIVOTS = 16

# Approximate number of links contracted per task, which takes about 80 MB of memory.
LINKS_PER_TASK = 1 << 20

_LINK_SCHEMA = "node bigint, component bigint"


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
    """Replace a partition's links with one link from each node to the minimum node of its local component."""
    endpoints = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    nodes, (src, dst) = np.unique(
        np.hstack([np.zeros((2, 0), np.int64), *endpoints]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    yield [nodes, nodes[roots]]


def _propagate_min_labels(links: DataFrame) -> DataFrame:
    """Reattach each node's links to its minimum neighbour, and apply one pointer-jumping step where possible."""
    min_neighbours = links.groupBy("node").agg(F.min("component").alias("lowest"))
    joined = skew_safe_join(
        skew_safe_join(links, min_neighbours, ["node"]),
        min_neighbours.toDF("component", "above"),
        ["component"],
    )
    new_src = F.when(F.col("component") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lowest")
    )
    endpoints = [
        F.greatest(new_src, "above").alias("node"),
        F.least(new_src, "above").alias("component"),
    ]
    return joined.groupBy(endpoints).agg(
        F.expr("bool_or(component != lowest OR component != above) AS moved")
    )


def connected_components(
    links: DataFrame, n_links: int, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component``, the minimum node connected to it.

    ``links`` has two columns and at most ``n_links`` rows. Each task contracts a bounded number of links,
    then labels propagate between partitions, repeating until convergence. Even a chain needs only about
    log n iterations, and none collects a node's neighbours. Links that fit in one task need a single contraction.
    """
    while n_links > links_per_task:
        partitioned = links.repartition(-(-n_links // links_per_task), *links.columns)
        contracted, n_links = materialize_with_total(
            map_batches(partitioned, _contract_links, _LINK_SCHEMA), F.count("*")
        )
        propagated, n_changed = materialize_with_total(
            _propagate_min_labels(contracted), F.count_if("moved")
        )
        links = propagated.drop("moved")
        if not n_changed:
            return links
    return store(map_batches(links.repartition(1), _contract_links, _LINK_SCHEMA))


def _find_spanning_links(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[BatchColumns]:
    """Compare each tile's probes with the members that aren't connected to them yet."""
    for batch in batches:
        members = batch["members"].values
        all_labels = members.field("label").to_numpy().copy()
        is_probe = members.field("is_probe").to_numpy(zero_copy_only=False)
        payloads = members.field("payload")
        links = set()
        for start, stop in pairwise(batch["members"].offsets.to_pylist()):
            labels = all_labels[start:stop]
            is_linked = matcher(payloads[start:stop])
            is_pending = np.ones(stop - start, bool)
            for probe in is_probe[start:stop].nonzero()[0].tolist():
                is_pending[probe], probe_label = False, int(labels[probe])
                candidates = (is_pending & (labels != probe_label)).nonzero()[0]
                if len(candidates):
                    for label in set(
                        labels[candidates[is_linked(probe, candidates)]].tolist()
                    ):
                        labels[labels == label] = probe_label
                        links.add((probe_label, label))
        yield list(zip(*links))


def _compare_tiles(
    placed: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    member = F.struct("label", "is_probe", "payload")
    tiles = skew_safe_join(placed, payloads, ["node"], "inner").groupBy("group", "tile")
    tile_members = tiles.agg(
        F.sort_array(F.collect_list(member)).alias("members")
    ).select("members")
    return map_batches(
        tile_members, partial(_find_spanning_links, matcher=matcher), _LINK_SCHEMA
    )


def _hash_to_block(n_blocks: Column | str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(salt)), n_blocks)


def _all_block_ids(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(n_blocks_col) - 1)


def _assign_pivot_blocks(members: DataFrame) -> DataFrame:
    is_sampled = (
        _hash_to_block(
            F.greatest(F.expr(f"size div {NUM_PIVOTS}"), F.col("blocks")), salt=1
        )
        == 0
    )
    tiles = F.when(is_sampled | F.col("is_pivot"), _all_block_ids("blocks")).otherwise(
        F.array(_hash_to_block("blocks"))
    )
    assignments = members.select("group", "node", F.explode(tiles).alias("tile"))
    return assignments.withColumns({"label": F.col("node"), "is_probe": F.lit(True)})


def find_unresolved_groups(labelled_members: DataFrame, block_weight: int) -> DataFrame:
    """Return the groups with multiple labels, with the heaviest as ``largest`` and the rest's block count as ``probe_blocks``."""
    label_weights = labelled_members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    groups = label_weights.groupBy("group").agg(
        F.max_by("label", F.struct("weight", "label")).alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "probe_blocks"
        ),
    )
    return groups.filter("probe_blocks > 0")


def _assign_probe_tiles(unresolved: DataFrame) -> DataFrame:
    def build_assignment(probe_block: Column, block: Column, is_probe: bool) -> Column:
        tile = probe_block * F.col("blocks") + block
        return F.struct(tile.alias("tile"), F.lit(is_probe).alias("is_probe"))

    target_tiles = F.transform(
        _all_block_ids("probe_blocks"),
        lambda probe_block: build_assignment(
            probe_block, _hash_to_block("blocks"), False
        ),
    )
    probe_tiles = F.transform(
        _all_block_ids("blocks"),
        lambda block: build_assignment(_hash_to_block("probe_blocks"), block, True),
    )
    tiles = F.when(F.col("label") == F.col("largest"), target_tiles).otherwise(
        F.concat(target_tiles, probe_tiles)
    )
    return unresolved.select("group", "node", "label", F.inline(tiles))


class SkewedGroupStrategy(NamedTuple):
    """A fallback for groups whose members outside the largest component fill more than ``max_blocks`` blocks.

    ``settle`` receives the members of those groups. It returns the links it found and the members that
    still need block-by-block comparison.
    """

    max_blocks: int
    settle: Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_weight: int,
    skew_strategy: SkewedGroupStrategy | None = None,
) -> DataFrame:
    """Return the same ``connected_components`` as an all-pairs comparison within each group.

    ``members`` has ``group``, ``node``, ``weight`` and optionally ``is_pivot``; ``payloads`` has ``node``
    and ``payload``. Pairs are never materialized as rows: a task emits only the links that merge two components.

    Each group is split into blocks of about ``block_weight``, and a few pivots are replicated to all its blocks.
    This connects a group of near-duplicates in linear time. Members still outside the group's largest
    component are then compared with the whole group, block by block, so no link is missed.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    with_pivot_flag = (
        members
        if "is_pivot" in members.columns
        else members.withColumn("is_pivot", F.lit(False))
    )
    non_singletons = skew_safe_join(
        with_pivot_flag, group_sizes.filter("size > 1"), ["group"], "inner"
    )
    members, max_group_blocks = materialize_with_total(non_singletons, F.max("blocks"))

    # A tile emits fewer links than it has rows, so the row count is an upper bound.
    block_assignments = _assign_pivot_blocks(members)
    n_links = block_assignments.count()
    components = connected_components(
        _compare_tiles(block_assignments, payloads, matcher), n_links
    )
    if max_group_blocks <= 1:
        return components

    joined = lookup_join(members.filter("blocks > 1"), components, ["node"])
    labelled_members = joined.select(
        "group",
        "node",
        "weight",
        "blocks",
        F.coalesce("component", "node").alias("label"),
    )
    unresolved_members = lookup_join(
        labelled_members,
        find_unresolved_groups(labelled_members, block_weight),
        ["group"],
        "inner",
    )
    unresolved, max_probe_blocks = materialize_with_total(
        unresolved_members, F.max("probe_blocks")
    )
    if not max_probe_blocks:
        return components
    if skew_strategy and max_probe_blocks > skew_strategy.max_blocks:
        is_skewed = F.col("probe_blocks") > skew_strategy.max_blocks
        links, remaining = skew_strategy.settle(unresolved.filter(is_skewed))
        unresolved = unresolved.filter(~is_skewed).unionByName(remaining)
        components = components.union(links)
        n_links = n_links + links.count()
    tile_assignments = _assign_probe_tiles(unresolved)
    extra_links = _compare_tiles(tile_assignments, payloads, matcher)
    return connected_components(
        components.union(extra_links), n_links + tile_assignments.count()
    )
