"""Access to small metadata files on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        """Return whether the named entry exists and is a regular file."""
        return self._files.isFile(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(
                f"{self._entry(name).toString()} was written by someone else"
            )

    def create_for_session(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted on application exit, and return its path."""
        temp_dir = self._entry(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def create_for_block(self, prefix: str) -> Iterator[str]:
        """Like :meth:`create_for_session`, but delete the subdirectory when the context exits."""
        temp_dir = self._new_path(self.create_for_session(prefix))
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)
            self._files.cancelDeleteOnExit(temp_dir)

    def _entry(self, name: str):
        return self._new_path(self._path, name)
