"""Metadata operations on any Hadoop-compatible file system. File contents are not read or written here."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from posixpath import basename
from typing import Self, TypeVar
from uuid import uuid4

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_CALLS = 16


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, since remote file system calls are I/O-bound."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


class FileSystem:
    """Wrapper for a path's Hadoop file system, using the Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._path = self._gateway.jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # The checksummed local file system would move a hidden .crc sidecar file along with each report.
        if is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            self._fs = self._fs.getRawFileSystem()

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not make the folder {path}")

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return [
            basename(path)
            for path in self._paths(self._fs.listStatus(self._path(directory)))
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return self._paths(self._fs.globStatus(self._path(pattern)))

    def size(self, path: str) -> int:
        """Return the size of a file in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def folder_size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory, recursively."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target`` without overwriting. The target's parent directory must exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def can_concat(self, path: str) -> bool:
        """Return whether files can be concatenated without copying data, as on HDFS."""
        return self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def concat(self, parts: Sequence[str]) -> None:
        """Concatenate part files into a single file at the first part's path.

        The target starts as an empty file, since file systems differ in whether they preserve its
        existing contents. HDFS also requires all the files to be in the same directory.
        """
        sources = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            self.move(part, f"{parts[0]}.{index}")
            sources[index] = self._path(f"{parts[0]}.{index}")
        target = self._path(parts[0])
        self._fs.createNewFile(target)
        self._fs.concat(target, sources)

    def _paths(self, statuses: JavaObject | None) -> list[str]:
        """Fetch a listing's paths from the JVM in bulk, since one Py4J call per entry is slow for large listings."""
        if statuses is None or len(statuses) == 0:
            return []
        jvm = self._gateway.jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return sorted(
            jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )


class TemporaryFolder:
    """A uniquely named directory under ``parent``, deleted on exit when used as a context manager.

    This is the only thing that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.fs = FileSystem(spark, parent)
        self.name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:16]}"
        self.path = f"{self.fs.qualify(parent)}/{self.name}"
        self.fs.make_folder(self.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self.fs._fs.delete(self.fs._path(self.path), True)
