"""Minimal file operations for publishing outputs, using Spark's Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any Hadoop-compatible file system. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the path as a percent-encoded URI for non-Spark libraries."""
        return self._path.toUri().toASCIIString().replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries matching the glob `pattern`."""
        statuses = self._system.globStatus((self / pattern)._path) or ()
        return sorted(status.getPath().getName() for status in statuses)

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()
