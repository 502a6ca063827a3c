"""Versioned commit log that tracks which Parquet paths make up a table."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pollhouse.errors import ConcurrentWriteError
from pollhouse.filesystem import FileSystem


@dataclass(frozen=True)
class Commit:
    """A table snapshot. If ``schema`` is None, the table does not exist at this version."""

    version: int = 0
    schema: StructType | None = None
    paths: tuple[str, ...] = ()
    properties: dict[str, str] = field(default_factory=dict)


class CommitLog:
    """A log with one small JSON file per commit, under ``_commits`` in the table directory.

    Paths inside the table directory are stored relative to it, so a table can be moved or copied.
    """

    def __init__(self, spark: SparkSession, table_folder: str) -> None:
        self._files = FileSystem(spark, table_folder)
        self.folder = self._files.qualified(table_folder)
        self._newest_seen = Commit()

    def latest(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = self._newest_seen.version, 1
        while step:
            if self._files.exists(self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._newest_seen.version:
            self._newest_seen = self.at(version)
        return self._newest_seen

    def at(self, version: int) -> Commit:
        if not self._files.exists(self._path(version)):
            return Commit(version)
        metadata = json.loads(self._files.read_text(self._path(version)))
        schema = metadata["schema"] and StructType.fromJson(metadata["schema"])
        paths = tuple(
            path if ":/" in path else f"{self.folder}/{path}"
            for path in metadata["paths"]
        )
        return Commit(version, schema, paths, metadata["properties"])

    def add(self, commit: Commit) -> None:
        schema = commit.schema and commit.schema.jsonValue()
        paths = [path.removeprefix(f"{self.folder}/") for path in commit.paths]
        content = json.dumps(
            {"schema": schema, "paths": paths, "properties": commit.properties}
        )
        if not self._files.publish_text(self._path(commit.version), content):
            raise ConcurrentWriteError(
                f"{self._path(commit.version)} was committed by another writer"
            )
        self._newest_seen = commit

    def _path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version}.json"
