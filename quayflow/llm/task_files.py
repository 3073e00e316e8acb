"""Streaming file I/O between tasks and shared storage, for formats that Spark does not support.

Each task attempt writes to unique file names and emits them as rows. Those rows are written as a
manifest through Spark's commit protocol, so files from failed, lost or speculative attempts are
never part of a result.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayflow.sources.files import Folder, resolve_filesystem

MANIFEST = "_manifest"


def create_file(
    folder: str, sequence_number: int, suffix: str
) -> tuple[str, pa.NativeFile]:
    """Create a file whose name sorts by ``sequence_number``; return its name and output stream."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = f"{sequence_number:020}-{uuid.uuid4().hex}{suffix}"
    return name, filesystem.open_output_stream(
        f"{path}/{name}", None, buffer_size=1 << 20
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open an input stream of the file's raw bytes, without decompression."""
    filesystem, path = resolve_filesystem(folder)
    return filesystem.open_input_stream(f"{path}/{name}", None)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of ``folder``, which resolves identically in every task."""
    return Folder(spark, folder).location()


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing into as many partitions as there are files."""
    return files.repartition(max(files.count(), 1))
