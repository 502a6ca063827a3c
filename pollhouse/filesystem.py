"""Read and write small metadata files on any Spark-supported storage through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, formatted like ``DataFrame.inputFiles`` but URL-decoded."""
        return unquote(self._files.makeQualified(self._path(path)).toUri().toString())

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Create ``path`` by renaming a temp file, so readers never see a partial write. Return False if it exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(path) and self._files.rename(temp_path, self._path(path))

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in ``parent``."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(folder))
        self._made.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a folder created by this instance's ``new_folder``. Raise ``PermissionError`` for any other path."""
        if folder not in self._made:
            raise PermissionError(f"{folder} was not made here")
        self._made.remove(folder)
        self._files.delete(self._path(folder), True)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent`` and delete only that folder on exit."""
        folder = self.new_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.discard(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    return FileSystem(spark, path).exists(path)
