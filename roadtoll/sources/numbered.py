"""Parquet tables updated through numbered writes, each stored in its own folder.

A write is committed once Spark adds the success marker to its folder. An interrupted write is invisible
to readers and is retried under the same number, so a restart neither loses nor duplicates rows.
A run only deletes superseded folders that it created itself, never those of earlier runs.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.schemas import Schema, to_ddl
from roadtoll.session import create_small_df
from roadtoll.sources.tables import write_table


def _name(*numbers: int) -> str:
    return "-".join(f"{number:010d}" for number in numbers)


class _NumberedBatchTable:
    def __init__(self, spark: SparkSession, root: str, schema: Schema) -> None:
        self.spark = spark
        self.root = str(root)
        self.schema = schema
        self._own: dict[str, folders.OwnFolder] = {}

    def _complete(self) -> list[str]:
        markers = folders.find(
            self.spark, self.root, f"[0-9]*/{folders.SUCCESS_MARKER}"
        )
        return sorted(marker.split("/")[-2] for marker in markers)

    def _write(self, name: str, rows: DataFrame) -> None:
        write_table(rows.selectExpr(*self.schema), folders.child(self.root, name))

    def _write_own(self, name: str, rows: DataFrame) -> None:
        if not folders.exists(self.spark, path := folders.child(self.root, name)):
            self._own[name] = folders.OwnFolder(self.spark, path)
        self._write(name, rows)

    def _remove_own_but(self, retained_names: Iterable[str]) -> None:
        for name in self._own.keys() - set(retained_names):
            self._own.pop(name).remove()

    def _scan(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return create_small_df(self.spark, [], self.schema).limit(0)
        paths = [folders.child(self.root, name) for name in names]
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *paths, recursiveFileLookup=True
        )


class AppendTable(_NumberedBatchTable):
    """An append-only table that is the union of its batches. Appending never reads earlier batches."""

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return [int(name) for name in self._complete()]

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the written rows."""
        self._write(_name(batch_id), rows)
        return self._scan([_name(batch_id)])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those numbered below ``before``."""
        return self._scan(
            [
                _name(batch_id)
                for batch_id in self.numbers()
                if before is None or batch_id < before
            ]
        )


class SnapshotTable(_NumberedBatchTable):
    """A small table where each write is a full snapshot. A run retains its latest ``KEPT_VERSIONS`` snapshots."""

    KEPT_VERSIONS = 8

    def numbers(self) -> list[int]:
        """Return the stored version numbers in ascending order."""
        return [int(name) for name in self._complete()]

    def write(self, version: int, rows: DataFrame) -> None:
        """Write a version, overwriting any previous attempt."""
        self._write_own(_name(version), rows)
        self._remove_own_but(sorted(self._own)[-self.KEPT_VERSIONS :])

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest version, or the latest at or before ``as_of``. The result is empty if there is none."""
        versions = [
            _name(version)
            for version in self.numbers()
            if as_of is None or version <= as_of
        ]
        return self._scan(versions[-1:])


class ChangeLog(_NumberedBatchTable):
    """An append-only table optimized for frequent reads. Each row carries its ``version``, starting at 1.

    Once ``fan_in`` folders each span the same number of versions, they are compacted into one. A log of n
    versions therefore occupies O(log n) folders, and each row is written O(log n) times.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: Schema, fan_in: int = 8
    ) -> None:
        super().__init__(spark, root, {**schema, "version": "bigint"})
        self._fan_in = fan_in

    def _spans(self) -> list[tuple[int, int]]:
        """Return the first and last version of each folder that has not been compacted into a larger one."""
        last_by_first = dict(map(int, name.split("-")) for name in self._complete())
        spans, first = [], 1
        while first in last_by_first:
            spans.append((first, last_by_first[first]))
            first = last_by_first[first] + 1
        return spans

    def version(self) -> int:
        """Return the latest version, or 0 if nothing has been written."""
        return max((last for _, last in self._spans()), default=0)

    def append(self, rows: DataFrame) -> None:
        """Append rows as the next version, compacting folders if needed."""
        version = self.version() + 1
        self._write_own(
            _name(version, version),
            rows.withColumn("version", F.lit(version).cast("bigint")),
        )
        previous_spans = spans = self._spans()
        while (
            len(spans) >= self._fan_in
            and len({last - first for first, last in spans[-self._fan_in :]}) == 1
        ):
            first = spans[-self._fan_in][0]
            self._write_own(
                _name(first, version), self.read(after=first - 1).hint("rebalance")
            )
            spans = self._spans()
        if spans != previous_spans:
            # Retain newly superseded folders until the next compaction, since in-flight readers may need them.
            self._remove_own_but(_name(*span) for span in [*previous_spans, *spans])

    def read(self, after: int = 0, as_of: int | None = None) -> DataFrame:
        """Read rows with ``after < version <= as_of``. Folders outside that range are not scanned."""
        spans = [
            (first, last)
            for first, last in self._spans()
            if last > after and (as_of is None or first <= as_of)
        ]
        rows = self._scan([_name(*span) for span in spans]).filter(
            F.col("version") > after
        )
        return rows if as_of is None else rows.filter(F.col("version") <= as_of)
