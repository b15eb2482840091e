"""Versioned storage for the warehouse tables."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from copy import copy
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.errors import MissingInputError, RoadtollError
from roadtoll.functions.calendar import parse_date
from roadtoll.functions.text import try_cast_lossless, cast_or_fail
from roadtoll.operators.cleaning import normalize_column_names, conform_to_schema
from roadtoll.operators.joins import (
    JoinFunction,
    broadcast_if_bounded,
    shuffle_join,
    skew_safe_join,
)
from roadtoll.operators.lineage import MeasuredFrame
from roadtoll.operators.unions import union_all
from roadtoll.schemas import REPAIR_FLAGS, WAREHOUSE_TABLES, to_ddl
from roadtoll.session import map_concurrently, create_small_df
from roadtoll.sources.buckets import Buckets
from roadtoll.sources.layers import Manifest
from roadtoll.sources.tables import read_csv, write_csv, write_table
from roadtoll.warehouse.lease import Lease
from roadtoll.warehouse.star import VICTIM_GROUP, Star

FILE_FORMATS = ("parquet", "csv")

# Partition column per Parquet table, so that queries filtering on year can prune partitions.
PARTITION_COLUMNS = {"fact_monthly": "year"}

_EDITIONS_DIR = "editions"
_PUBLISHED_MARKER = "_PUBLISHED"

_STATUS_SCHEMA = {
    "edition": "int",
    "table_name": "string",
    "buckets": "int",
    "hot_ids": "int",
    "patches": "int",
    "folder": "string",
}

_held_leases: ContextVar[Mapping[str, Lease]] = ContextVar("held_leases")


class Warehouse(Star):
    """A star schema stored under one root directory, with a subdirectory per table.

    A job that updates several tables atomically writes them as a new *edition*, a snapshot that becomes visible
    once published. A ``Warehouse`` is pinned to the edition that was the latest when it was opened, or that it
    last published. An edition may reference the files of earlier editions, which are immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        edition: int | None = None,
    ) -> None:
        if file_format not in FILE_FORMATS:
            raise ValueError(f"A warehouse is stored as {' or '.join(FILE_FORMATS)}")
        self.spark = spark
        self.root = self._shared_root = folders.qualify_path(spark, root)
        self.file_format = file_format
        self.edition = self._latest_edition() if edition is None else edition

    def path(self, *names: str) -> str:
        """Return the path of a directory shared by all editions, such as the reports directory."""
        return folders.child(self.root, *names)

    def table_path(self, name: str) -> str:
        """Return a table's directory. The first edition is stored directly under the warehouse root."""
        return self.path(self._folder_of(name))

    def _folder_of(self, name: str) -> str:
        return (
            folders.child(_EDITIONS_DIR, str(self.edition), name)
            if self.edition
            else name
        )

    def shelf(self, *names: str) -> "Warehouse":
        """Return a warehouse rooted at a subdirectory. Tables moved there still resolve their shared files."""
        sub_warehouse = copy(self)
        sub_warehouse.root, sub_warehouse.edition = self.path(*names), 0
        return sub_warehouse

    def backups(self, run_id: str) -> "Warehouse":
        """Return the warehouse that holds a run's pre-repair table backups."""
        return self.shelf("backups", run_id)

    def editions(self) -> list[int]:
        """Return the initial edition number and all published edition numbers, in ascending order."""
        return sorted(
            [
                0,
                *folders.numbers(
                    self.spark, self.path(_EDITIONS_DIR), _PUBLISHED_MARKER
                ),
            ]
        )

    def _latest_edition(self) -> int:
        return self.editions()[-1]

    def as_of(self, edition: int) -> "Warehouse":
        """Open the warehouse as of the given edition. Raise if that edition was never published."""
        if edition not in self.editions():
            raise MissingInputError(f"{self.root} has no published edition {edition}")
        return Warehouse(self.spark, self.root, self.file_format, edition)

    def check_writable(self) -> None:
        """Raise if this job has lost its lease, or if a newer edition may depend on this edition's files."""
        if lease := _held_leases.get({}).get(self._shared_root):
            lease.check()
        if self.edition < self._latest_edition():
            raise RoadtollError(
                f"{self.root} has a newer edition than the one that was opened"
            )

    @contextmanager
    def writing(self, run_id: str | None = None) -> Iterator[None]:
        """Hold the exclusive write lease for the block, or fail fast. Reentrant: nested jobs share the lease."""
        held_leases = _held_leases.get({})
        if self._shared_root in held_leases:
            self.check_writable()
            yield
            return
        with Lease(
            self.spark, folders.child(self._shared_root, "leases"), run_id
        ).held() as lease:
            token = _held_leases.set({**held_leases, self._shared_root: lease})
            try:
                self.check_writable()
                yield
            finally:
                _held_leases.reset(token)

    @contextmanager
    def new_edition(self, keep: Iterable[str] = ()) -> Iterator["Warehouse"]:
        """Yield a warehouse for writing the next edition. Tables named in ``keep`` are carried over.

        If the block succeeds, the tables are published atomically and this ``Warehouse`` advances to the new edition.
        The directory of an abandoned edition is never reused, since its writer may still be running.
        """
        with self.writing():
            edition = copy(self)
            started_editions = folders.numbers(self.spark, self.path(_EDITIONS_DIR))
            if started_editions or folders.count_glob_matches(
                self.spark, self.root, f"{{{','.join(WAREHOUSE_TABLES)}}}"
            ):
                edition.edition = max(started_editions, default=0) + 1
                folders.write_bytes(self.spark, edition.table_path("_BEGUN"), b"")
            for name in filter(self.has, keep):
                edition._declare(name, self._sharing(name))
            yield edition
            edition.publish()
            self.edition = edition.edition

    def publish(self) -> None:
        """Commit this edition so that new readers open it."""
        self.check_writable()
        folders.touch(self.spark, self.table_path(_PUBLISHED_MARKER))

    def write(self, name: str, df: DataFrame, buckets: Buckets | None = None) -> None:
        """Overwrite a table. ``buckets`` applies only to Parquet tables."""
        self.check_writable()
        path = self.table_path(name)
        partition_column = PARTITION_COLUMNS.get(name)
        if self.file_format == "csv":
            write_csv(df, path)
        elif buckets:
            buckets.write(df, path)
            Manifest(columns=to_ddl(dict(df.dtypes)), buckets=buckets).save(
                self.spark, path
            )
        else:
            write_table(
                df,
                path,
                partition_by=(
                    [partition_column] if partition_column in df.columns else []
                ),
            )

    def exchange(
        self, name: str, previous: "Warehouse", keys: MeasuredFrame, rows: DataFrame
    ) -> None:
        """Write a previous edition's table to this edition, replacing all rows that match ``keys`` with ``rows``.

        A Parquet table references the existing files and writes only a patch, until its patches grow too
        numerous or too large. It is then compacted by a full rewrite; CSV tables are always fully rewritten.
        Stored columns missing from ``rows`` are filled with nulls.
        """
        previous_df = previous.stored(name)
        manifest = previous._sharing(name)
        rows = (
            previous_df.limit(0)
            .unionByName(rows, allowMissingColumns=True)
            .select(previous_df.columns)
        )
        is_typed_parquet = (
            self.file_format == "parquet"
            and previous.untyped(name).dtypes == previous_df.dtypes
        )
        if is_typed_parquet and manifest.has_room(previous_df, keys.rows):
            self._declare(
                name,
                manifest.patched(
                    self.root,
                    self._folder_of(folders.child("patches", name)),
                    keys,
                    rows,
                ),
            )
        else:
            unchanged_df = skew_safe_join(
                previous_df,
                broadcast_if_bounded(keys.frame, keys),
                keys.frame.columns,
                "left_anti",
            )
            self.write(name, rows.unionByName(unchanged_df), manifest.buckets)

    def _sharing(self, name: str) -> Manifest:
        """Return a manifest that lets another edition reference this edition's table."""
        manifest = self.manifest(name) or Manifest(write_id=self.write_id(name))
        return replace(manifest, base=manifest.base or self._folder_of(name))

    def _declare(self, name: str, manifest: Manifest) -> None:
        manifest.save(self.spark, self.table_path(name))
        folders.touch(
            self.spark, folders.child(self.table_path(name), folders.SUCCESS_MARKER)
        )

    def manifest(self, name: str) -> Manifest | None:
        """Return a table's manifest, or None if the table is just the files in its directory."""
        return Manifest.load(self.spark, self.table_path(name))

    def buckets(self, name: str) -> Buckets | None:
        """Return a table's bucket spec, or None if it is not bucketed."""
        manifest = self.manifest(name)
        return manifest and manifest.buckets

    def status(self) -> DataFrame:
        """Return bucket and patch counts for each stored table, with one row per directory it depends on.

        Unlisted tables and patches from earlier editions are needed only by readers that still have them open.
        """

        def build_status_rows(name: str) -> list[tuple]:
            manifest = self._sharing(name)
            bucket_stats = (
                (manifest.buckets.count, len(manifest.buckets.hot_keys))
                if manifest.buckets
                else (None, None)
            )
            required_dirs = dict.fromkeys(
                [manifest.base, *manifest.patches, self._folder_of(name)]
            )
            return [
                (self.edition, name, *bucket_stats, len(manifest.patches), folder)
                for folder in required_dirs
            ]

        rows = [
            row
            for name in filter(self.has, WAREHOUSE_TABLES)
            for row in build_status_rows(name)
        ]
        return create_small_df(self.spark, rows, _STATUS_SCHEMA)

    def has(self, name: str) -> bool:
        """Return whether the table exists and was fully written. Partial writes don't count."""
        return folders.is_complete(self.spark, self.table_path(name))

    def write_id(self, name: str) -> str:
        """Return an id that changes on every write to the table. Spark includes the job id in each file name."""
        if manifest := self.manifest(name):
            return manifest.write_id
        return (
            folders.find_first_file_name(
                self.spark, self.table_path(name), "{part-*,*=*/part-*}"
            )
            or "empty"
        )

    def _files(self, name: str, path: str, schema_ddl: str | None) -> DataFrame:
        if self.file_format == "csv":
            return read_csv(self.spark, path, keep_empty_text=True)

        # An empty partitioned table has no files to infer a schema from.
        if name in PARTITION_COLUMNS and not folders.count_glob_matches(
            self.spark, path, "{part-*,*=*}"
        ):
            schema_ddl = to_ddl(WAREHOUSE_TABLES[name])
        return (
            self.spark.read.schema(schema_ddl) if schema_ddl else self.spark.read
        ).parquet(path)

    def _parts(
        self, name: str, hot_keys: Iterable[int | None] | None = None
    ) -> list[DataFrame]:
        """Read a table as one DataFrame, or as two (non-hot keys, hot keys) if it is bucketed and has hot keys."""
        if not self.has(name):
            raise MissingInputError(f"{self.root} holds no complete table {name}")
        manifest = self.manifest(name) or Manifest()
        root = self._shared_root
        path = (
            folders.child(root, manifest.base)
            if manifest.base
            else self.table_path(name)
        )

        def read_unbucketed() -> DataFrame:
            return manifest.apply_patches(
                root, self._files(name, path, manifest.columns)
            )

        if not manifest.buckets:
            return [read_unbucketed()]
        buckets = (
            manifest.buckets
            if hot_keys is None
            else replace(manifest.buckets, hot_keys=tuple(hot_keys))
        )
        bucketed_df = manifest.apply_patches(
            root, buckets.read(self.spark, path, manifest.columns), buckets
        )
        if not buckets.hot_keys:
            return [bucketed_df]
        return [
            bucketed_df.filter(buckets.is_ordinary()),
            read_unbucketed().filter(buckets.is_hot()),
        ]

    def untyped(self, name: str) -> DataFrame:
        """Read a table as stored, without casting any columns."""
        return union_all(self._parts(name))

    def stored(self, name: str, strict: bool = True) -> DataFrame:
        """Read all stored columns of a table, casting declared columns to their declared types.

        An unparseable number fails the query that uses it, or becomes null if ``strict`` is false.
        An unparseable date becomes null; the audit and the time repair count these.
        """
        return _cast_columns(self.untyped(name), name, strict)

    def register_views(self) -> list[str]:
        """Register each stored table as a temporary view and return the view names."""
        tables = self.tables(name for name in WAREHOUSE_TABLES if self.has(name))
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return list(tables)

    def table(self, name: str) -> DataFrame:
        return _conform_to_schema(self.untyped(name), name)

    def aligned(self, *names: str) -> list[tuple[DataFrame, ...]]:
        bucket_specs = [self.buckets(name) for name in names]
        if not all(bucket_specs):
            return [tuple(self.tables(names).values())]
        hot_keys = {key for buckets in bucket_specs for key in buckets.hot_keys}

        def read_splits(name: str) -> list[DataFrame]:
            return [
                _conform_to_schema(split_df, name)
                for split_df in self._parts(name, hot_keys)
            ]

        return list(zip(*map_concurrently(self.spark, read_splits, names)))

    def joins(self, *names: str) -> list[JoinFunction]:
        """Return the join strategy per ``aligned`` split: bucketed rows aren't shuffled, hot keys join skew-safely."""
        return (
            [shuffle_join, skew_safe_join]
            if all(map(self.buckets, names))
            else [skew_safe_join]
        )

    def id_join(self, *names: str) -> JoinFunction:
        """Return a bucket-local join if all tables are bucketed and have no hot keys, otherwise a skew-safe join."""
        are_evenly_bucketed = all(
            buckets and not buckets.hot_keys for buckets in map(self.buckets, names)
        )
        return shuffle_join if are_evenly_bucketed else skew_safe_join

    def _patches_since(self, previous: "Warehouse", name: str) -> Manifest | None:
        return (
            self._sharing(name).since(previous._sharing(name))
            if self.root == previous.root
            else None
        )

    def shares_files(self, previous: "Warehouse", name: str) -> bool:
        """Return whether a table reuses a previous edition's files, with at most some patches added."""
        return self._patches_since(previous, name) is not None

    def unshared_rows(
        self, previous: "Warehouse", name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the previous and current versions of a table, excluding rows that both read from the same files."""
        previous_df = previous.table(name)
        delta = self._patches_since(previous, name)
        if delta is None:
            return previous_df, self.table(name)
        if not delta.patches:
            return previous_df.limit(0), previous_df.limit(0)
        changed_keys = delta.touched_keys(self.spark, self._shared_root)
        splits = zip(previous.joins(name), previous.aligned(name))
        prefilter = delta.may_be_touched(self.spark, self._shared_root)
        replaced_df = union_all(
            join(rows.filter(prefilter), changed_keys, [delta.key], "left_semi")
            for join, (rows,) in splits
        )
        return replaced_df, _conform_to_schema(
            delta.apply_patches(self._shared_root, self.untyped(name).limit(0)), name
        )

    def crashes(self, *columns: str) -> DataFrame:
        return self.table("crash_records").select(*columns)

    def people(self) -> DataFrame:
        return self.table("dim_driver").drop("driver_id")

    def lga_populations(self) -> DataFrame:
        return self.table("dim_lga").drop("lga_id")

    def victim_groups(self) -> DataFrame:
        return self.people().select("crash_id", *VICTIM_GROUP).distinct()


def _cast_columns(untyped_df: DataFrame, name: str, strict: bool = True) -> DataFrame:
    df = normalize_column_names(untyped_df)
    declared_types = WAREHOUSE_TABLES.get(name, {}) | REPAIR_FLAGS
    casts = {
        column: declared_types[column]
        for column, dtype in df.dtypes
        if declared_types.get(column, dtype) != dtype
    }

    def cast_column(column: str, data_type: str) -> Column:
        if data_type == "date":
            return parse_date(F.col(column))
        return (
            cast_or_fail(column, data_type)
            if strict
            else try_cast_lossless(F.col(column), data_type)
        )

    return df.withColumns(
        {column: cast_column(column, data_type) for column, data_type in casts.items()}
    )


def _conform_to_schema(untyped_df: DataFrame, name: str) -> DataFrame:
    return conform_to_schema(
        _cast_columns(untyped_df, name), WAREHOUSE_TABLES[name], name
    )
