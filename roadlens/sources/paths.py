"""Paths on any file system Spark is configured for: HDFS, an object store or local disk."""

from __future__ import annotations

from copy import copy
from os import PathLike

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, location: str | PathLike[str]) -> None:
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(location))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._fs.makeQualified(raw_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> StoragePath:
        return self._on_same_system(f"{self._text.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return self._on_same_system(self._path.getParent().toString())

    @property
    def depth(self) -> int:
        """The number of path components, excluding the scheme and host."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def file_version(self) -> tuple[int, int] | None:
        """Return the file's size and modification time, or None for a directory."""
        status = self._fs.getFileStatus(self._path)
        return (
            (status.getLen(), status.getModificationTime()) if status.isFile() else None
        )

    def glob(self, pattern: str) -> list[StoragePath]:
        statuses = self._fs.globStatus((self / pattern)._path) or ()
        return [
            self._on_same_system(status.getPath().toString()) for status in statuses
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        self._fs.create(self._path, True).close()

    def move_to(self, target: StoragePath) -> None:
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete the path. Use only on paths the caller has just created."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits. The path must already exist."""
        self._fs.deleteOnExit(self._path)

    @property
    def _path(self) -> JavaObject:
        return self._hadoop_path(self._text)

    def _on_same_system(self, qualified_path: str) -> StoragePath:
        new_path = copy(self)
        new_path._text = qualified_path
        return new_path
