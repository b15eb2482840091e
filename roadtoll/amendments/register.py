"""The stored crash table that amendment notices are merged into."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadtoll import folders
from roadtoll.amendments.notices import (
    DECODED_NOTICE_SCHEMA,
    decode_notices,
    filter_active_notices,
    filter_newer_notices,
    repartition_by_crash,
    get_latest_notices,
)
from roadtoll.operators.joins import broadcast_if_bounded, lookup_join, skew_safe_join
from roadtoll.operators.lineage import measure
from roadtoll.schemas import CLEAN_CRASHES
from roadtoll.sources.numbered import ChangeLog, SnapshotTable
from roadtoll.warehouse.lease import Lease
from roadtoll.warehouse.staging import clean_and_repartition


class OriginalCrashes:
    """A write-once snapshot of the cleaned, deduplicated crashes before any notices are applied."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._originals = SnapshotTable(
            spark, folders.child(root, "originals"), CLEAN_CRASHES
        )
        self._spark = spark
        self._leases = folders.child(root, "leases")
        self._lease: Lease | None = None

    @contextmanager
    def writing(self, run_id: str | None = None) -> Iterator[None]:
        """Hold an exclusive write lease for the block, or raise ``WarehouseLockedError`` immediately.

        Concurrent writers would use the same version number and overwrite each other's notices. The lease
        is reentrant: a nested block reuses it, and raises if it has since been lost.
        """
        if self._lease:
            self._lease.check()
            yield
            return
        try:
            with Lease(self._spark, self._leases, run_id).held() as self._lease:
                yield
        finally:
            self._lease = None

    def start(self, raw_crashes_df: DataFrame) -> None:
        """Write the initial crash snapshot if it does not already exist."""
        with self.writing():
            if not self._originals.numbers():
                self._originals.write(
                    0, clean_and_repartition(raw_crashes_df).distinct()
                )


class CrashRegister(OriginalCrashes):
    """A merge-on-read table holding the latest state of each crash.

    A merge only appends the latest notices to a change log, so it writes one row per amended crash
    regardless of table size. Reads replace a crash's original rows with its latest notice. Withdrawals
    stay in the log as tombstones, so a late-arriving older notice cannot restore a crash, and the
    result does not depend on how notices are ordered, batched or replayed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._log = ChangeLog(
            spark, folders.child(root, "notices"), DECODED_NOTICE_SCHEMA
        )

    def version(self) -> int:
        """Return the current version, which is the number of writes to the log."""
        return self._log.version()

    def amended(self) -> DataFrame:
        """Return the latest notice for each amended crash, including withdrawals."""
        return get_latest_notices(self._log.read().drop("version"))

    def amended_ids(self, after_version: int, as_of: int | None = None) -> DataFrame:
        """Return the distinct ``crash_id`` values with a notice in the given version range."""
        return self._log.read(after_version, as_of).select("crash_id").distinct()

    def crashes(
        self, as_of: int | None = None, ids_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the active crashes, optionally limited to ``ids_df``. ``update_id`` is null if never amended."""
        log_df = self._log.read(as_of=as_of)
        originals_df, notices_df = self._originals.read(), log_df.drop("version")
        if ids_df is not None:
            originals_df, notices_df = (
                skew_safe_join(df, ids_df, ["crash_id"], "left_semi")
                for df in (originals_df, notices_df)
            )
        unamended_df = lookup_join(
            originals_df,
            notices_df.select("crash_id").distinct(),
            ["crash_id"],
            "left_anti",
        )
        return unamended_df.unionByName(
            filter_active_notices(
                get_latest_notices(repartition_by_crash(notices_df, among=log_df))
            ),
            allowMissingColumns=True,
        )

    def record(self, raw_notices_df: DataFrame) -> None:
        """Append the latest notice per crash without reading stored data. Used for streaming micro-batches."""
        self._append(get_latest_notices(decode_notices(raw_notices_df)))

    def merge(self, raw_notices_df: DataFrame) -> bool:
        """Like ``record``, but append only notices newer than the stored ones. Return True if any were appended."""
        latest_notices = measure(
            get_latest_notices(repartition_by_crash(decode_notices(raw_notices_df)))
        )
        ids_df = broadcast_if_bounded(
            latest_notices.frame.select("crash_id"), latest_notices
        )
        with self.writing():
            new_notices = measure(
                filter_newer_notices(
                    latest_notices.frame,
                    skew_safe_join(self._log.read(), ids_df, ["crash_id"], "left_semi"),
                )
            )
            if new_notices.rows:
                self._append(new_notices.frame)
        return new_notices.rows > 0

    def _append(self, notices_df: DataFrame) -> None:
        with self.writing():
            self._log.append(notices_df)
