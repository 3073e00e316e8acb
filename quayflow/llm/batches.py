"""Utilities for processing Arrow batches inside Spark tasks.

Large numeric arrays are passed through Spark as binary values, which the JVM copies in bulk
instead of element by element.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayflow.runtime import add_package_to_worker_path

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 4 * 1024 * 1024
# Ensures that a row's index within its chunk fits in 16 bits.
CHUNK_ROWS = 1 << 15


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices with a total weight of at most ``limit``.

    An element that exceeds the limit gets its own slice.
    """
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def rechunk_batches(
    batches: Batches, column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks of at most ``max_bytes`` of ``column`` to bound memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for row_slice in slice_by_weight(
            np.maximum(sizes, max_bytes // CHUNK_ROWS + 1), max_bytes
        ):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def assign_chunk_ids(chunks: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign each chunk an id that is unique across all tasks in the stage."""
    return enumerate(chunks, TaskContext.get().partitionId() << 20)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column changes value."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null binary or string column into a flat ``dtype`` array and row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, splitting them into rows at ``offsets``."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
