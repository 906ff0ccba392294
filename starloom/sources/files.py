"""Helpers for small metadata files and temporary folders on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._path, name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._path_of(self._path, name))

    def modified(self, name: str) -> int:
        return self._files.getFileStatus(
            self._path_of(self._path, name)
        ).getModificationTime()

    def names(self) -> list[str]:
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path_of(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path_of(self._path, name)
        ):
            raise FileExistsError(f"{self._path.toString()}/{name}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield a unique temporary path in this folder and delete it recursively on exit."""
        temp_path = self._path_of(self._path, f"temporary-{uuid.uuid4().hex}")
        try:
            yield temp_path.toString()
        finally:
            self._files.delete(temp_path, True)
