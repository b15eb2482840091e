"""Utilities for running vectorized code over a DataFrame's Arrow batches in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextvars import Context
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import roadtoll
from roadtoll import folders
from roadtoll.llm.expressions import or_empty

# Intermediate arrays are several times larger than a slice. At this size they fit in cache and their memory is reused.
SLICE_BYTES = 1024 * 1024

BatchColumns = Sequence[pa.Array | np.ndarray | Sequence[object]]


@lru_cache(maxsize=1)
def _distribute_library(context: SparkContext) -> None:
    """Zip the package and distribute it to the executors via the shared folder, once per application."""
    package_dir = Path(roadtoll.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source_file in package_dir.rglob("*.py"):
            zip_file.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark = SparkSession.active()
    # Executors added later also need the file, so use an empty context to keep the caller's scratch block from deleting it.
    folder = Context().run(folders.new_work_folder, spark, "code")
    path = folders.child(folder, f"{folder.rpartition('/')[2]}.zip")
    context.addPyFile(folders.write_bytes(spark, path, archive.getvalue()))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[BatchColumns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each output batch as a list of columns."""
    _distribute_library(df.sparkSession.sparkContext)
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nullable_schema = declared_schema.toNullable()
    arrow_schema = to_arrow_schema(nullable_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if columns and len(columns[0]):
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, nullable_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], BatchColumns], added_schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``func`` returns for each slice of texts."""
    passthrough_schema = df.drop("text").schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in slice_batches(batches, "text"):
            yield [*batch.drop_columns("text").columns, *func(batch["text"])]

    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_schema)])
    return map_batches(
        df.withColumn("text", or_empty("text")), process_partition, schema
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. The inverse of ``to_byte_buffer``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the item index and the offset within that item for each position in the concatenated items."""
    item_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_offsets(sizes)[item_indices],
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is below ``limit``."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of ``column`` data, to bound intermediate array sizes."""
    for batch in batches:
        for row_slice in chunk_by_size(
            np.diff(to_byte_buffer(batch[column])[1]), SLICE_BYTES
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values, with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
