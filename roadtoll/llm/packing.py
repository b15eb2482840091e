"""Bin packing of document pieces into training sequences, using an island-model genetic algorithm.

Pieces are hash-partitioned into pools of bounded size. Each pool is packed by several islands,
which Spark processes as separate rows (see ``bin_evolution``). After each epoch, a shuffle
migrates every island's best packings to the next island in the pool's ring topology.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.llm.batches import BatchColumns, to_list_array, map_batches
from roadtoll.llm.bin_evolution import Island
from roadtoll.llm.expressions import concat_bytes, unpack_row, pack_row
from roadtoll.llm.storage import store, materialize_with_total
from roadtoll.operators.joins import shuffle_join

_ISLAND_SCHEMA = "pool bigint, island int, sizes array<int>, packings array<int>, n_bins int, evenness double"

# Each successive individual in a pool's initial population adds this much more noise to the piece order.
_NOISE_STEP = 0.01

# With fewer islands per task, task startup costs more than running the epoch.
_ISLANDS_PER_TASK = 8


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each pool wastes about half a sequence, so larger pools pack more tightly."""

    pool_size: int = 8192
    islands: int = 4
    population: int = 6
    epochs: int = 3
    births_per_epoch: int = 30
    elites: int = 2
    seed: int = 0


def _run_epoch(
    batches: Iterator[pa.RecordBatch], capacity: int, plan: EvolutionConfig, epoch: int
) -> Iterator[BatchColumns]:
    for batch in batches:
        for row, (pool, island_id) in enumerate(
            zip(batch["pool"].to_pylist(), batch["island"].to_pylist())
        ):
            sizes = batch["sizes"][row].values.to_numpy()
            island = Island(
                sizes,
                capacity,
                np.random.default_rng([plan.seed, pool, island_id, epoch]),
            )
            if epoch:
                packings = (
                    batch["packings"][row].values.to_numpy().reshape(-1, len(sizes))
                )
            else:
                noise_levels = range(
                    island_id, plan.islands * plan.population, plan.islands
                )
                packings = island.founders(
                    _NOISE_STEP * level for level in noise_levels
                )
            survivors = island.evolve(packings, plan.population, plan.births_per_epoch)
            n_bins, evenness = island.cost(survivors[0])
            for target_island, individuals in (
                (island_id, survivors),
                ((island_id + 1) % plan.islands, survivors[: plan.elites]),
            ):
                list_columns = [
                    to_list_array(values, [0, len(values)])
                    for values in (sizes, np.concatenate(individuals))
                ]
                yield [[pool], [target_island], *list_columns, [n_bins], [evenness]]


def _find_best_packings(
    pools: DataFrame, n_pools: int, capacity: int, plan: EvolutionConfig
) -> DataFrame:
    # Islands are small but CPU-intensive, so set the partition count explicitly instead of sizing by bytes.
    max_partitions = int(pools.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(-(-n_pools * plan.islands // _ISLANDS_PER_TASK), max_partitions)
    island_ids = F.explode(F.sequence(F.lit(0), F.lit(plan.islands - 1))).alias(
        "island"
    )
    islands = pools.select(
        "pool", island_ids, "sizes", F.array().cast("array<int>").alias("packings")
    )
    for epoch in range(plan.epochs):
        by_island = islands.repartition(n_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        populations = by_island.agg(
            F.first("sizes").alias("sizes"),
            F.flatten(F.collect_list("packings")).alias("packings"),
        )
        islands = map_batches(
            populations,
            partial(_run_epoch, capacity=capacity, plan=plan, epoch=epoch),
            _ISLAND_SCHEMA,
        )
    island_best = F.struct(
        "n_bins", "evenness", F.slice("packings", 1, F.size("sizes")).alias("bins")
    )
    return islands.groupBy("pool").agg(F.min(island_best)["bins"].alias("bins"))


def pack_pieces(
    pieces: DataFrame, max_tokens: int, plan: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, replacing existing columns with those names.

    Each sequence holds at most ``max_tokens`` tokens, and its pieces are contiguous from offset 0. Every
    row is a separate piece, including duplicates. A null length is treated as 0, and a length above
    ``max_tokens`` raises an error. The packing is deterministic for the same rows in the same files,
    including ties, and empty input gives empty output.
    """
    length = F.coalesce("length", F.lit(0))
    size = F.when(length.between(0, max_tokens), length).otherwise(
        F.raise_error("A piece does not fit a sequence")
    )
    with_sizes = pieces.select(pack_row(pieces), size.cast("int").alias("size"))
    with_ids = with_sizes.withColumn("item", F.monotonically_increasing_id())
    needs_packing = F.col("size") < max_tokens
    items, n_to_pack = materialize_with_total(with_ids, F.count_if(needs_packing))

    n_pools = max(1, -(-n_to_pack // plan.pool_size))
    pool_items = F.sort_array(F.collect_list(F.struct("item", "size")))
    by_pool = items.filter(needs_packing).groupBy(
        F.pmod(F.xxhash64("item"), F.lit(n_pools)).alias("pool")
    )
    pools = store(
        by_pool.agg(
            pool_items["item"].alias("items"), pool_items["size"].alias("sizes")
        )
    )

    packed_pools = shuffle_join(
        pools, _find_best_packings(pools, n_pools, max_tokens, plan), ["pool"]
    )
    sequence_window = Window.partitionBy("pool", "bins").orderBy("items")
    assignments = packed_pools.select(
        "pool", F.inline(F.arrays_zip("items", "sizes", "bins"))
    ).select(
        F.col("items").alias("item"),
        F.first("items").over(sequence_window).alias("first_item"),
        (F.sum("sizes").over(sequence_window) - F.col("sizes")).alias("offset"),
    )
    return shuffle_join(items, store(assignments), ["item"], "left").select(
        *unpack_row(pieces, replaced=["sequence_id", "offset"]),
        F.coalesce("first_item", "item").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and each piece's document id and offset."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        concat_bytes(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
