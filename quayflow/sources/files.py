"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed; run the job again."""


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :meth:`Folder.location` to a PyArrow file system and path for use in a task."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def location(self) -> str:
        """Return the fully qualified path, so that a catalog resolves it to the same location."""
        return self._fs.makeQualified(self._child("")).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._fs.isDirectory(self._child(""))

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._child(""))
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any direct child matches the glob ``pattern``."""
        return len(self._fs.globStatus(self._child(pattern)) or ()) > 0

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a text file atomically. Return ``False`` if ``name`` already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.contains(name) and self._fs.rename(temp_path, self._child(name))


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary folder in ``parent`` and delete only that folder on exit."""
    folder = Folder(spark, f"{parent}/quayflow-{uuid.uuid4().hex}")
    folder._fs.mkdirs(folder._child(""))
    try:
        yield folder.path
    finally:
        folder._fs.delete(folder._child(""), True)


class CommitLog:
    """A versioned log of small JSON entries. A commit takes effect when its entry is written."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty.

        Streams add an entry per micro-batch, so this uses binary search instead of listing files.
        """
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._lacks
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the entry for ``version``. Version 0 returns an empty dict."""
        return (
            json.loads(self._folder.read_text(_entry_name(version))) if version else {}
        )

    def write(self, version: int, entry: dict[str, Any]) -> None:
        if not self._folder.publish_text(
            _entry_name(version), json.dumps(entry, indent=1)
        ):
            raise ConcurrentWriteError(
                f"Entry {version} of {self._folder.path} already exists."
            )

    def _lacks(self, version: int) -> bool:
        return not self._folder.contains(_entry_name(version))


def _entry_name(version: int) -> str:
    return f"{version:010}.json"
