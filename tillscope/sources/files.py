"""Folder listing and small metadata file I/O on any file system that Spark supports."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = "") -> Any:
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._at(name))

    def names(self, hidden: bool = False) -> list[str]:
        """Return sorted entry names, by default excluding those that Spark treats as hidden."""
        if not self._system.exists(self._at()):
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._at())
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid4().hex}"
        stream = self._system.create(self._at(temp_name))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry within this folder, raising `FileExistsError` if `target` exists."""
        self._system.mkdirs(self._at(target).getParent())
        if self.has(target) or not self._system.rename(
            self._at(source), self._at(target)
        ):
            error_class = FileExistsError if self.has(target) else OSError
            raise error_class(f"cannot move {source} to {target} in {self.path}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`. This library deletes no other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/tillscope-{uuid4().hex}")
        self._system.mkdirs(self._at())

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole folder if `name` is omitted."""
        self._system.delete(self._at(name), True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._at())


class VersionedJsonLog:
    """An append-only log of small JSON documents, with versions numbered from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        stems = (name.removesuffix(".json") for name in self._folder.names())
        self._seen = max((int(stem) for stem in stems if stem.isdigit()), default=0)

    @staticmethod
    def _file(version: int) -> str:
        return f"{version:010d}.json"

    def version(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        # Use a local counter because several threads may refresh the cached version concurrently.
        latest_version = self._seen
        while self._folder.has(self._file(latest_version + 1)):
            latest_version += 1
        self._seen = latest_version
        return latest_version

    def load(self, version: int | None = None) -> dict[str, Any]:
        """Load the document at `version`, defaulting to the latest."""
        name = self._file(self.version() if version is None else version)
        if not self._folder.has(name):
            raise FileNotFoundError(
                f"no such version has been saved in {self._folder.path}"
            )
        return json.loads(self._folder.read_text(name))

    def save(self, document: dict[str, Any], after: int | None = None) -> int:
        """Append a document and return its version number.

        Pass `after` for optimistic concurrency: the save fails if version `after + 1` exists.
        """
        version = (self.version() if after is None else after) + 1
        self._folder.create_text(self._file(version), json.dumps(document))
        return version
