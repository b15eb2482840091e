"""Lease-based exclusive write lock for a warehouse or register.

Leases are numbered directories. A job acquires the next number by renaming its own temporary directory
to it, which only one job can do on a file system with atomic renames. The holder renews the lease while
it runs and marks it released on exit; the lease of a failed job expires. The number acts as a fencing
token: a job that finds a higher one has lost its lease and must not publish anything further. All
timestamps come from the file system, so clock skew between jobs doesn't matter.
"""

import json
import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from roadtoll import folders
from roadtoll.errors import RoadtollError, WarehouseLockedError

log = logging.getLogger(__name__)

LEASE_SECONDS_SETTING = "spark.roadtoll.leaseSeconds"
DEFAULT_LEASE_SECONDS = 300

_RENEWALS_PER_LEASE = 5
_CLAIM = "claim.json"
_RENEWED = "renewed"
_RELEASED = "released"


class Lease:
    """One job's claim on a lease directory. ``run_id`` lets a killed run reacquire its own lease immediately."""

    def __init__(
        self, spark: SparkSession, folder: str, run_id: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._number = 0
        self._claim = {
            "token": uuid.uuid4().hex,
            "application": spark.sparkContext.applicationId,
            "run_id": run_id,
            "seconds": float(
                spark.conf.get(LEASE_SECONDS_SETTING, str(DEFAULT_LEASE_SECONDS))
            ),
        }

    def _path(self, lease_number: int, *parts: str) -> str:
        return folders.child(self._folder, str(lease_number), *parts)

    def _latest(self) -> int:
        return max(folders.numbers(self._spark, self._folder), default=0)

    def _claim_of(self, lease_number: int) -> dict[str, object]:
        return json.loads(
            folders.read_bytes(self._spark, self._path(lease_number, _CLAIM))
        )

    def _refuse_if_held(self, lease_number: int, now: float) -> None:
        if not lease_number or folders.exists(
            self._spark, self._path(lease_number, _RELEASED)
        ):
            return
        holder = self._claim_of(lease_number)
        seconds_left = (
            folders.get_last_modified(self._spark, self._path(lease_number))
            + holder["seconds"]
            - now
        )
        is_same_run = (
            holder["run_id"] is not None and holder["run_id"] == self._claim["run_id"]
        )
        if seconds_left > 0 and not is_same_run:
            raise WarehouseLockedError(
                f"{holder['application']} holds {self._path(lease_number)}. If it has died, wait {seconds_left:.0f} seconds"
            )
        log.warning(
            "Taking over the lease that %s did not release", holder["application"]
        )

    def _take(self) -> None:
        temp_dir = folders.OwnFolder(
            self._spark, folders.child(self._folder, f"draft-{self._claim['token']}")
        )
        try:
            folders.write_bytes(
                self._spark,
                folders.child(temp_dir.path, _CLAIM),
                json.dumps(self._claim).encode(),
            )
            self._number = self._latest() + 1
            self._refuse_if_held(
                self._number - 1,
                now=folders.get_last_modified(self._spark, temp_dir.path),
            )
            # Renaming onto another job's directory moves ours inside it, so the claim file decides who won the race.
            with suppress(RoadtollError):
                folders.rename(self._spark, temp_dir.path, self._path(self._number))
        finally:
            temp_dir.remove()
        if self._claim_of(self._number) != self._claim:
            raise WarehouseLockedError(
                f"Another job has just taken {self._path(self._number)}"
            )

    def _renew_until(self, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._claim["seconds"] / _RENEWALS_PER_LEASE):
            try:
                folders.touch(self._spark, self._path(self._number, _RENEWED))
            except Py4JError:
                log.warning(
                    "The lease %s could not be renewed",
                    self._path(self._number),
                    exc_info=True,
                )

    def check(self) -> None:
        """Raise ``WarehouseLockedError`` if another job has taken over the lease."""
        if self._latest() != self._number:
            raise WarehouseLockedError(
                f"Another job has taken over from {self._path(self._number)}"
            )

    @contextmanager
    def held(self) -> Iterator["Lease"]:
        """Hold the lease for the duration of a ``with`` block, or fail fast with ``WarehouseLockedError``."""
        self._take()
        stop_event = threading.Event()
        heartbeat_thread = threading.Thread(
            target=self._renew_until, args=[stop_event], daemon=True
        )
        heartbeat_thread.start()
        try:
            yield self
        finally:
            stop_event.set()
            heartbeat_thread.join()
            folders.touch(self._spark, self._path(self._number, _RELEASED))
