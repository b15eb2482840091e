"""File system utilities and temporary directory management for any Hadoop-compatible storage."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from roadtoll.errors import UnsafeOverwriteError, RoadtollError
from roadtoll.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

_scratch_folders: ContextVar[list["OwnFolder"]] = ContextVar("scratch_folders")


def child(folder: str, *names: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def parent(path: str) -> str:
    """Return the parent folder of a path."""
    return path.rpartition("/")[0]


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a relative path so that a catalog table does not resolve it against its database location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        str(path)
        if hadoop_path.isAbsolute()
        else file_system.makeQualified(hadoop_path).toString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, child(folder, SUCCESS_MARKER))


def _matches(spark: SparkSession, folder: str, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, child(folder, pattern))
    return file_system.globStatus(hadoop_path) or []


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern, fetching them from the JVM in one call."""
    statuses = _matches(spark, folder, pattern)
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def numbers(spark: SparkSession, folder: str, marker: str | None = None) -> list[int]:
    """List numeric subfolder names as integers, optionally only for subfolders containing a marker file."""
    paths = (
        map(parent, find(spark, folder, f"[0-9]*/{marker}"))
        if marker
        else find(spark, folder, "[0-9]*")
    )
    return [
        int(name) for path in paths if (name := path.rpartition("/")[2]).isdecimal()
    ]


def get_last_modified(spark: SparkSession, folder: str) -> float:
    """Return the latest modification time in a small folder, in epoch seconds by the file system's clock."""
    return (
        max(status.getModificationTime() for status in _matches(spark, folder, "*"))
        / 1000
    )


def find_first_file_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the name of the first file under a folder that matches a glob pattern, or None."""
    statuses = _matches(spark, folder, pattern)
    return statuses[0].getPath().getName() if statuses else None


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under a folder that match a glob pattern."""
    return len(_matches(spark, folder, pattern))


def all_entries_match(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether the path is a folder whose entries all match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return len(file_system.listStatus(hadoop_path)) <= count_glob_matches(
        spark, path, pattern
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file without overwriting, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create or overwrite an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, True).close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise RoadtollError(f"{path} could not be renamed to {new_path}")


class OwnFolder:
    """A folder created by the current run. These are the only paths the library can delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise UnsafeOverwriteError(f"{path} exists already")
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which must be accessible to every executor.

    Uses the session's checkpoint directory. If none is configured, only a local session falls back
    to a temporary folder, because its driver and executors share one machine.
    """
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise RoadtollError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_folder = OwnFolder(
            spark, child(tempfile.gettempdir(), f"roadtoll-{uuid.uuid4().hex}")
        )
        temp_folder.remove_at_exit()
        folder = temp_folder.path
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique subfolder of the shared folder, deleted when the ``scratch`` block or application exits."""
    work_folder = OwnFolder(
        spark, child(get_shared_folder(spark), f"roadtoll-{purpose}-{uuid.uuid4().hex}")
    )
    work_folder.remove_at_exit()
    _scratch_folders.get([]).append(work_folder)
    return work_folder.path


@contextmanager
def scratch() -> Iterator[None]:
    """Delete work folders created inside the block on exit. Results must be persisted elsewhere."""
    created_folders: list[OwnFolder] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove()
