"""Paths on the cluster's file system, whether local, HDFS or an object store."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed with the same Hadoop configuration as Spark's own reads and writes.

    Set ``is_uri`` for a percent-encoded path, such as those that Spark reports for input files.
    """

    def __init__(self, spark: SparkSession, path: str, is_uri: bool = False):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_uri = is_uri

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self._is_uri)

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        jvm = self.spark._jvm
        target = getattr(jvm, "java.net.URI")(self.path) if self._is_uri else self.path
        return getattr(jvm, "org.apache.hadoop.fs.Path")(target)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted child names that start with ``prefix``, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        child_names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in child_names if name.startswith(prefix))

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_file = Location(
            self.spark, f"{self.path}.{uuid4().hex}.draft", self._is_uri
        )
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"{self.path} was created by another writer")

    def delete(self) -> None:
        """Delete this folder recursively. Use only on folders that the caller created in the same run."""
        self._file_system.delete(self._hadoop_path, True)

    def delete_on_exit(self) -> None:
        """Like ``delete``, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)
