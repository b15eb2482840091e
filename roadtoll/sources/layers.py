"""Merge-on-read tables that share an earlier table's files and store their changes separately.

A table's *manifest* references a base folder and a list of *patches*. Each patch holds tombstones for
the keys it deletes or replaces, plus their new rows. A change therefore writes only the affected rows,
and the earlier table remains readable and unchanged.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.operators.joins import shuffle_join, skew_safe_join
from roadtoll.operators.lineage import MeasuredFrame, broadcast_limit
from roadtoll.sources.buckets import Buckets
from roadtoll.sources.tables import MANIFEST, write_table

# Every patch adds read overhead, so a table is fully rewritten once it exceeds these limits.
MAX_PATCHES = 16
MAX_PATCHED_SHARE = 0.25
ALWAYS_PATCHED_KEYS = 100_000

# Maximum number of keys to push down as an IN filter. More would hit most of a table's pages anyway.
MAX_LISTED_KEYS = 1000

_KEY_BYTES = 24


@dataclass(frozen=True)
class Manifest:
    """A table's file locations and layout. Paths are relative to a common root, so the root can be relocated."""

    base: str | None = None
    columns: str | None = None
    buckets: Buckets | None = None
    key: str | None = None
    patches: Sequence[str] = ()
    patched_keys: int = 0
    write_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest | None":
        """Load the manifest from a table's folder, or return None if it has no manifest."""
        path = folders.child(folder, MANIFEST)
        if not folders.exists(spark, path):
            return None
        payload = json.loads(folders.read_bytes(spark, path))
        return cls(
            **payload
            | {"buckets": payload["buckets"] and Buckets(**payload["buckets"])}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically write the manifest to a table's folder."""
        temp_path = folders.child(folder, f"{MANIFEST}.draft")
        folders.write_bytes(spark, temp_path, json.dumps(asdict(self)).encode())
        folders.rename(spark, temp_path, folders.child(folder, MANIFEST))

    def has_room(self, table: DataFrame, num_keys: int) -> bool:
        """Return whether another patch of ``num_keys`` keys would stay within the patch limits."""
        total_keys = self.patched_keys + num_keys
        within_key_limit = (
            total_keys <= ALWAYS_PATCHED_KEYS
            or total_keys <= MAX_PATCHED_SHARE * table.count()
        )
        return within_key_limit and len(self.patches) < MAX_PATCHES

    def patched(
        self, root: str, patch: str, keys: MeasuredFrame, rows: DataFrame
    ) -> "Manifest":
        """Write a patch under ``root`` that replaces all rows for ``keys`` with ``rows``. Return the new manifest."""
        (key,) = keys.frame.columns
        changes = rows.withColumn("_is_gone", F.lit(False)).unionByName(
            keys.frame.withColumn("_is_gone", F.lit(True)), allowMissingColumns=True
        )
        write_table(
            changes.withColumn("_patch", F.lit(len(self.patches))),
            folders.child(root, patch),
        )
        updated_fields = {
            "patches": (*self.patches, patch),
            "patched_keys": self.patched_keys + keys.rows,
        }
        return replace(self, key=key, write_id=uuid.uuid4().hex, **updated_fields)

    def since(self, ancestor: "Manifest") -> "Manifest | None":
        """Return a manifest of the patches added since ``ancestor``, or None if this one is not derived from it."""
        num_shared = len(ancestor.patches)
        if self.base != ancestor.base or list(self.patches[:num_shared]) != list(
            ancestor.patches
        ):
            return None
        return replace(
            self,
            patches=self.patches[num_shared:],
            patched_keys=self.patched_keys - ancestor.patched_keys,
        )

    def touched_keys(self, spark: SparkSession, root: str) -> DataFrame:
        """Return the patched keys, once per patch, with a broadcast hint if small. Requires at least one patch."""
        return self._gone(spark, root).hint(self._join_hint(spark))

    def may_be_touched(self, spark: SparkSession, root: str) -> Column:
        """Return a predicate matching at least the ``touched_keys``. With few keys, it prunes buckets and pages."""
        if self.patched_keys > MAX_LISTED_KEYS:
            return F.lit(True)
        return F.col(self.key).isin(
            [key for (key,) in self._gone(spark, root).collect()]
        )

    def _gone(self, spark: SparkSession, root: str) -> DataFrame:
        changes = spark.read.parquet(
            *[folders.child(root, patch) for patch in self.patches]
        )
        return changes.filter("_is_gone").select(self.key)

    def _join_hint(self, spark: SparkSession) -> str:
        return (
            "broadcast"
            if self.patched_keys * _KEY_BYTES <= broadcast_limit(spark)
            else "merge"
        )

    def apply_patches(
        self, root: str, base: DataFrame, buckets: Buckets | None = None
    ) -> DataFrame:
        """Merge the patches into ``base``, replacing each patched key's rows with those from its latest patch.

        If the base is read with ``buckets``, it is not shuffled and the patch rows are repartitioned to match it.
        """
        if not self.patches:
            return base
        spark = base.sparkSession
        schema = base.withColumns({"_is_gone": F.lit(True), "_patch": F.lit(0)}).schema
        changes = spark.read.schema(schema).parquet(
            *[folders.child(root, patch) for patch in self.patches]
        )
        tombstones = changes.filter("_is_gone")
        partitioned_tombstones = (
            tombstones.repartition(buckets.count, self.key) if buckets else tombstones
        )
        latest = partitioned_tombstones.groupBy(self.key).agg(
            F.max("_patch").alias("_patch")
        )
        latest = latest.hint(self._join_hint(spark))

        upserts = skew_safe_join(
            changes.filter("NOT _is_gone"), latest, [self.key, "_patch"], "left_semi"
        )
        if buckets:
            unchanged = shuffle_join(base, latest, [self.key], "left_anti")
            upserts = upserts.repartition(buckets.count, self.key)
        else:
            unchanged = skew_safe_join(base, latest, [self.key], "left_anti")
        return unchanged.to(base.schema).union(upserts.to(base.schema))
