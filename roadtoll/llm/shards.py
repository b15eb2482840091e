"""Sharded corpus storage, with resharding that moves as few bytes as possible.

A versioned manifest table lists the files in each shard. Resharding plans transfers from the shard
sizes (see ``transfers``), rewrites only the files that lose rows, and then writes the next manifest.
Readers see the old shards until that manifest is committed, and old files are never deleted. The data
collected to the driver does not grow with the number of files.
"""

import heapq
import json
import uuid
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.errors import UnsafeOverwriteError, MissingInputError
from roadtoll.llm.batches import BatchColumns, map_batches
from roadtoll.llm.expressions import or_empty, pack_row
from roadtoll.llm.storage import frugally, store
from roadtoll.llm.transfers import Transfer, plan_transfers
from roadtoll.operators.joins import lookup_join, shuffle_join
from roadtoll.session import create_small_df

MAX_ROWS_PER_FILE = 500_000

# Fraction of its capacity by which a shard may overshoot to keep together a duplicate group spanning two files.
OVERSHOOT_TOLERANCE = 0.02

_MANIFEST_SCHEMA = "path string, shard int, rows bigint, size bigint, first_hash bigint, last_hash bigint"
_TRANSFER_RANGES_SCHEMA = (
    "array<struct<target int, capacity bigint, start bigint, stop bigint>>"
)

Member = tuple[int, int, int]
"""A row's index within its file, its size and its text hash."""


def _relative_path() -> Column:
    return F.substring_index("_metadata.file_path", "/", -3)


def _folder_of(path: Column) -> Column:
    return F.substring_index(path, "/", 2)


def _write_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to new files, partitioned by shard and sorted by text hash, and return their manifest entries."""
    spark = rows.sparkSession
    output_path = folders.child(folder, f"data-{uuid.uuid4().hex}")
    writer = rows.sortWithinPartitions("shard", "text_hash").write.option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    )
    with frugally(spark):
        writer.parquet(output_path, partitionBy="shard")
    written_df = (
        spark.read.schema(rows.schema)
        .parquet(output_path)
        .withColumn("path", _relative_path())
    )
    agg_exprs = [
        "count(*) AS rows",
        "sum(size) AS size",
        "min(text_hash) AS first_hash",
        "max(text_hash) AS last_hash",
    ]
    return written_df.groupBy("path", "shard").agg(*map(F.expr, agg_exprs))


def plan_blocks(
    files_df: DataFrame,
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    transfers: Sequence[Transfer],
) -> DataFrame:
    """Return the manifest files that lose rows, each with its byte ``quotas`` per target shard.

    A shard's files are treated as one contiguous byte range. The leading bytes stay and the rest go to
    the target shards in order, so each transfer splits at most one file. ``joins_before`` and
    ``joins_after`` are the hashes of duplicate groups that continue in the previous or next file.
    """
    outgoing = defaultdict(dict)
    for source, target, size in transfers:
        outgoing[source][target] = size

    def iter_byte_ranges(shard: int) -> Iterator[dict[str, int]]:
        bytes_by_target = {
            shard: sizes[shard] - sum(outgoing[shard].values()),
            **outgoing[shard],
        }
        for (target, size), stop in zip(
            bytes_by_target.items(), accumulate(bytes_by_target.values())
        ):
            yield {
                "target": target,
                "capacity": capacities.get(target, 0),
                "start": stop - size,
                "stop": stop,
            }

    ranges_df = create_small_df(
        files_df.sparkSession,
        [(shard, list(iter_byte_ranges(shard))) for shard in outgoing],
        {"shard": "int", "legs": _TRANSFER_RANGES_SCHEMA},
    )
    window_sql = "OVER (PARTITION BY shard ORDER BY path)"
    overlap_sql = "least(leg.stop, stop) - greatest(leg.start, stop - size)"
    quotas_sql = f"transform(legs, leg -> named_struct('target', leg.target, 'capacity', leg.capacity, 'size', {overlap_sql}))"
    return (
        lookup_join(files_df, ranges_df, ["shard"], "inner")
        .selectExpr(
            "*",
            f"sum(size) {window_sql} AS stop",
            f"if(first_hash = lag(last_hash) {window_sql}, first_hash, NULL) AS joins_before",
            f"if(last_hash = lead(first_hash) {window_sql}, last_hash, NULL) AS joins_after",
        )
        .withColumn("quotas", F.expr(f"filter({quotas_sql}, quota -> quota.size > 0)"))
        .filter("quotas.target != array(shard)")
        .select("path", "quotas", "joins_before", "joins_after")
    )


def assign_rows_to_shards(
    members: Sequence[Member],
    quotas: Sequence[Mapping[str, int]],
    joins_before: int | None,
    joins_after: int | None,
) -> dict[int, int]:
    """Map each row index of a split file to a shard, given the file's row from ``plan_blocks``.

    Groups of duplicate texts are assigned, largest first, to the shard with the largest remaining quota.
    A group is split only if it exceeds that shard's total capacity. A group that continues in an adjacent
    file goes to the same shard as that file, unless the shard boundary falls well inside the group.
    """
    groups, assignments = defaultdict(list), {}
    for row_index, size, text_hash in members:
        groups[text_hash].append((size, row_index))
    remaining, capacities = (
        {quota["target"]: quota[field] for quota in quotas}
        for field in ("size", "capacity")
    )

    def sum_sizes(group: list[tuple[int, int]]) -> int:
        return sum(size for size, _ in group)

    def assign_group(group: list[tuple[int, int]], shard: int) -> None:
        remaining[shard] -= sum_sizes(group)
        assignments.update((row_index, shard) for _, row_index in group)

    singletons = []
    for text_hash, shard in (
        (joins_before, quotas[0]["target"]),
        (joins_after, quotas[-1]["target"]),
    ):
        group = groups.pop(text_hash, [])
        if (
            sum_sizes(group)
            <= remaining[shard] + OVERSHOOT_TOLERANCE * capacities[shard]
        ):
            assign_group(group, shard)
        else:
            singletons += [[row] for row in group]
    heap = sorted(
        (-sum_sizes(group), group) for group in [*groups.values(), *singletons]
    )
    while heap:
        group, shard = heapq.heappop(heap)[1], max(remaining, key=remaining.get)
        if len(group) == 1 or sum_sizes(group) <= capacities[shard]:
            assign_group(group, shard)
        else:
            for row in group:
                heapq.heappush(heap, (-row[0], [row]))
    return assignments


def _assign_file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
    for batch in batches:
        for plan, members in zip(
            batch.drop_columns("members").to_pylist(), batch["members"]
        ):
            path = plan.pop("path")
            assignments = assign_rows_to_shards(
                list(zip(*(column.to_pylist() for column in members.values.flatten()))),
                **plan,
            )
            yield [
                [path] * len(assignments),
                list(assignments),
                list(assignments.values()),
            ]


@dataclass(frozen=True)
class ShardedCorpus:
    """One version of a sharded corpus in a folder, identified by its manifest."""

    spark: SparkSession
    folder: str
    manifest: str

    @classmethod
    def create(cls, docs: DataFrame, folder: str, shard: Column) -> "ShardedCorpus":
        """Write every row of ``docs``, with all its columns, to the shard given by the ``shard`` expression.

        A row's size is the UTF-8 byte length of its text plus 1, so a null or empty text has size 1. A null
        shard maps to shard 0. Duplicate texts are stored adjacently, and a large shard or duplicate group
        is written by multiple tasks. The folder must not already exist.
        """
        spark = docs.sparkSession
        if folders.exists(spark, folder):
            raise UnsafeOverwriteError(f"{folder} exists already")
        rows = docs.select(
            pack_row(docs),
            (F.octet_length(or_empty("text")).cast("bigint") + 1).alias("size"),
            F.xxhash64(or_empty("text")).alias("text_hash"),
            F.coalesce(shard.cast("int"), F.lit(0)).alias("shard"),
        )
        rows.drop("shard").limit(0).write.parquet(folders.child(folder, "schema"))
        partitioned_df = rows.withColumn(
            "task", F.spark_partition_id()
        ).repartitionByRange("shard", "text_hash", "task")
        return cls(spark, folder, "manifest-0")._followed_by(
            _write_files(partitioned_df.drop("task"), folder)
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ShardedCorpus":
        """Open the latest version in a folder that has a committed manifest."""
        markers = folders.find(spark, folder, f"manifest-*/{folders.SUCCESS_MARKER}")
        if not markers:
            raise MissingInputError(f"There are no shards in {folder}")
        return cls(spark, folder, max(markers).split("/")[-2])

    def _followed_by(self, files_df: DataFrame) -> "ShardedCorpus":
        manifest = (
            f"manifest-{int(self.manifest.split('-')[1]) + 1:08d}-{uuid.uuid4().hex}"
        )
        files_df.write.parquet(folders.child(self.folder, manifest))
        return ShardedCorpus(self.spark, self.folder, manifest)

    @property
    def files(self) -> DataFrame:
        """The manifest table, with each file's relative ``path``, ``shard``, ``rows`` and ``size``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            folders.child(self.folder, self.manifest)
        )

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return dict(self.files.groupBy("shard").sum("size").collect())

    def _scan(self, files_df: DataFrame) -> DataFrame:
        """Read the given files, adding each row's index as ``place`` and its file's columns from ``files_df``.

        Resharding removes files from the end of a shard, so a min/max path filter per folder prunes the rest.
        """
        bounds_df = files_df.groupBy(_folder_of(F.col("path"))).agg(
            F.array(F.min("path"), F.max("path"))
        )
        path_ranges = dict(bounds_df.collect())
        schema_path = folders.child(self.folder, "schema")
        path = _relative_path()
        reader = self.spark.read.schema(
            self.spark.read.parquet(schema_path).schema
        ).option("recursiveFileLookup", True)
        stored_df = reader.parquet(
            *[folders.child(self.folder, name) for name in path_ranges] or [schema_path]
        )
        path_range = F.from_json(
            F.lit(json.dumps(path_ranges)), "map<string, array<string>>"
        )[_folder_of(path)]
        indexed_df = stored_df.filter(
            path.between(path_range[0], path_range[1])
        ).select("*", path.alias("path"), F.col("_metadata.row_index").alias("place"))
        return lookup_join(indexed_df, files_df, ["path"], "inner")

    def read(self) -> DataFrame:
        """Return each document as a ``row`` struct, with its ``size``, ``shard`` and 0-based ``slot`` in the shard."""
        row_offset = F.sum("rows").over(
            Window.partitionBy("shard").orderBy("size", "rows", "path")
        ) - F.col("rows")
        scanned_df = self._scan(
            self.files.select("path", "shard", row_offset.alias("before"))
        )
        return scanned_df.selectExpr("row", "size", "shard", "before + place AS slot")

    def _divided(self, plans_df: DataFrame) -> DataFrame:
        rows = self._scan(plans_df.select("path"))
        members = F.sort_array(
            F.collect_list(F.struct("place", "size", "text_hash"))
        ).alias("members")
        files_df = shuffle_join(rows.groupBy("path").agg(members), plans_df, ["path"])
        assignments_df = map_batches(
            files_df, _assign_file_rows, "path string, place bigint, shard int"
        )
        return shuffle_join(rows, assignments_df, ["path", "place"])

    def reshard(
        self, capacities: Mapping[int, int], zones: Mapping[int, Hashable] | None = None
    ) -> "ShardedCorpus":
        """Rebalance the shards to new capacities in bytes and return the new version.

        Rows are never split, even if larger than a shard, and duplicate texts stay together as described
        in ``assign_rows_to_shards``. A shard can therefore miss its capacity by part of a row or group for
        each split file it receives rows from. Duplicate rows are preserved, and an empty corpus stays empty.
        """
        sizes = self.sizes()
        if not (transfers := plan_transfers(sizes, capacities, zones)):
            return self
        plans_df = store(plan_blocks(self.files, sizes, capacities, transfers))
        unsplit_df = self._scan(
            plans_df.filter("size(quotas) = 1").selectExpr(
                "path", "quotas[0].target AS shard"
            )
        )
        moved_df = unsplit_df.unionByName(
            self._divided(plans_df.filter("size(quotas) > 1"))
        )
        new_files_df = _write_files(
            moved_df.select("row", "size", "text_hash", "shard"), self.folder
        )
        return self._followed_by(
            shuffle_join(self.files, plans_df, ["path"], "left_anti").unionByName(
                new_files_df
            )
        )
