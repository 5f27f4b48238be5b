"""Parquet tables with atomic single-table and multi-table commits.

Spark's overwrite mode deletes before it writes, so a job that fails midway loses data. Here every
write goes to a new folder, and a small version file then lists the folders that make up each table.
Until that file exists readers see the previous snapshot, so a failed job can simply be rerun.

    <root>/<table>/<write id>/part=<partition>/*.parquet
    <root>/_versions/<number>.json

Jobs may share a store if its file system never renames onto an existing file, as HDFS guarantees.
If two jobs modify the same table concurrently, the later commit fails to prevent a lost update.
Files from earlier runs are never deleted; `Store.superseded` lists what a retention policy may remove.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from posixpath import dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillscope.functions.frames import create_small_dataframe
from tillscope.session import (
    MAX_FILE_WRITERS_KEY,
    run_concurrently,
    set_default_if_unset,
)
from tillscope.sources.files import Folder, VersionedJsonLog, TemporaryFolder

DEFAULT_PARTITION = "all"
# High enough that hash collisions are rare; Spark coalesces small buckets and splits large ones.
# Any higher, and a task would buffer and sort its rows instead of streaming them to the buckets.
REBALANCE_BUCKETS = 200


@dataclass(frozen=True)
class Table:
    """A table definition. `partition` is a SQL expression for a row's path-safe partition value.

    Set `rebalance` if a write typically touches many partitions. Rows are then shuffled so that
    a small partition gets one file and a large one is spread over many tasks.
    """

    name: str
    schema: StructType
    partition: str | None = None
    rebalance: bool = False

    @property
    def key(self) -> str:
        return self.schema.names[0]

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> Change:
        """Return a change that drops `partitions` (all by default) and adds `rows`."""
        return Change(self, rows, partitions)

    def append(self, rows: DataFrame) -> Change:
        """Return a change that appends `rows` without modifying existing files."""
        return Change(self, rows, ())

    def patch(
        self, rows: DataFrame, files: Collection[str], retained_rows: DataFrame
    ) -> Change:
        """Return a change that adds `rows` and rewrites `files` to keep only `retained_rows`."""
        return Change(self, rows, (), frozenset(files), retained_rows)


@dataclass(frozen=True)
class Change:
    """Rows to add to a table, and the partitions (None for all) or files that they replace."""

    table: Table
    rows: DataFrame
    drops: Collection[str] | None
    files: frozenset[str] = frozenset()
    survivors: DataFrame | None = None


@dataclass(frozen=True)
class StagedChange:
    """A change that has been written, one folder per partition, but not yet committed.

    `retires` maps each superseded folder or file to the files within it that remain live.
    """

    table: Table
    folders: dict[str, str]
    retires: dict[str, list[str]]

    def applied_to(self, layout: dict[str, list[str]]) -> dict[str, list[str]]:
        """Return the table's folders and files per partition after applying this change."""
        new_layout = {
            name: [
                retained
                for entry in entries
                for retained in self.retires.get(entry, [entry])
            ]
            for name, entries in layout.items()
        }
        for name, folder in self.folders.items():
            new_layout.setdefault(name, []).append(folder)
        return {name: entries for name, entries in new_layout.items() if entries}


class ConcurrentModificationError(RuntimeError):
    """Another job modified a table after this job read it. Nothing was committed; rerun the job."""


class Store:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self._versions = VersionedJsonLog(spark, f"{root}/_versions")
        self._read_as_of: dict[str, int] = {}
        self._own_writes: list[TemporaryFolder] = []

    def _current(self) -> tuple[int, dict[str, Any]]:
        version = self._versions.version()
        if not version:
            return 0, {"tables": {}, "changed_in": {}, "batches": {}}
        return version, self._versions.load(version)

    def layout(self, table: Table) -> dict[str, list[str]]:
        """Map each of the table's partitions to its folders or files, relative to the root."""
        _, state = self._current()
        self._read_as_of.setdefault(table.name, state["changed_in"].get(table.name, 0))
        return state["tables"].get(table.name, {})

    def changed_in(self, table: Table) -> int:
        """Return the version of the last commit that modified the table, or 0 if none did."""
        return self._current()[1]["changed_in"].get(table.name, 0)

    def last_batch(self, job: str) -> int:
        """Return the ID of the last micro-batch committed by a streaming job, or -1 if none."""
        return self._current()[1]["batches"].get(job, -1)

    def _folders(self, table: Table, partitions: Collection[str] | None) -> list[str]:
        layout = self.layout(table)
        selected = [name for name in layout if partitions is None or name in partitions]
        return [folder for name in selected for folder in layout[name]]

    def read_files(self, table: Table, entries: Collection[str]) -> DataFrame:
        """Read the given files or folders of the table."""
        if not entries:
            return create_small_dataframe(self.spark, [], table.schema)
        paths = [f"{self.root}/{entry}" for entry in entries]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        return self.read_files(table, self._folders(table, partitions))

    def require(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read`, but raise `FileNotFoundError` if the table has never been written."""
        if not self.changed_in(table):
            raise FileNotFoundError(f"there is no table {table.name} in {self.root}")
        return self.read(table, partitions)

    def read_located(self, table: Table) -> DataFrame:
        """Read the table with a `stored_in` column holding each row's relative file path."""
        rows = self.read(table)
        path_expr = (
            "substring_index(_metadata.file_path, '/', -4)"
            if self.layout(table)
            else "''"
        )
        return rows.withColumn("stored_in", expr(path_expr))

    def _inside(self, folder: str) -> set[str]:
        return {
            f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.root}/{folder}").names()
        }

    def _retired(self, change: Change) -> dict[str, list[str]]:
        removed_entries = [*self._folders(change.table, change.drops), *change.files]
        replacements = {entry: [] for entry in removed_entries}
        for folder in set(map(dirname, change.files)):
            replacements[folder] = sorted(self._inside(folder) - change.files)
        return replacements

    def _write(self, change: Change | StagedChange) -> StagedChange:
        if isinstance(change, StagedChange):
            return change
        table = change.table
        replacements = self._retired(change)

        def conform_to_table(rows: DataFrame) -> DataFrame:
            typed = rows.select(table.schema.names).to(table.schema)
            return (
                typed.withColumn("part", expr(table.partition))
                if table.partition
                else typed
            )

        rows = conform_to_table(change.rows)
        if table.rebalance:
            rows = rows.hint("rebalance", REBALANCE_BUCKETS, "part")
        if change.files:
            # Retained rows are already clustered by partition, so they bypass the shuffle.
            rows = rows.union(conform_to_table(change.survivors))
        target = TemporaryFolder(self.spark, f"{self.root}/{table.name}")
        self._own_writes.append(target)
        if table.partition:
            # Concurrent file writers let a task skip the sort if it writes only a few partitions.
            set_default_if_unset(rows.sparkSession, MAX_FILE_WRITERS_KEY)
            rows.write.mode("append").partitionBy("part").parquet(target.path)
        else:
            rows.write.parquet(f"{target.path}/part={DEFAULT_PARTITION}")
        folder = target.path.removeprefix(f"{self.root}/")
        folders = {
            name.removeprefix("part="): f"{folder}/{name}" for name in target.names()
        }
        return StagedChange(table, folders, replacements)

    def stage(self, *changes: Change | StagedChange) -> list[StagedChange]:
        """Write the changes' data files concurrently, without committing them."""
        return run_concurrently(
            self.spark, [partial(self._write, change) for change in changes]
        )

    def preview(self, change: StagedChange) -> DataFrame:
        """Read the rows that a staged change would add, for auditing or downstream processing."""
        return self.read_files(change.table, change.folders.values())

    def publish(
        self, staged: Sequence[StagedChange], batch: tuple[str, int] | None = None
    ) -> None:
        """Atomically commit staged changes, recording their source (job, micro-batch ID) if given."""
        read_versions = {
            c.table.name: self._read_as_of.pop(c.table.name, None) for c in staged
        }
        while True:
            version, state = self._current()
            for change in staged:
                name = change.table.name
                if state["changed_in"].get(name, 0) != read_versions[name]:
                    raise ConcurrentModificationError(
                        f"table {name} in {self.root} was changed meanwhile"
                    )
                state["changed_in"][name] = version + 1
                state["tables"][name] = change.applied_to(state["tables"].get(name, {}))
            state["batches"].update([batch] if batch else [])
            # If another job committed this version first, retry on top of its commit.
            with suppress(FileExistsError):
                self._versions.save(state, after=version)
                return

    def commit(
        self, *changes: Change | StagedChange, batch: tuple[str, int] | None = None
    ) -> None:
        """Stage the changes and publish them atomically."""
        self.publish(self.stage(*changes), batch)

    def superseded(self) -> list[str]:
        """List unreferenced folders and files, which are safe to remove while no job is running."""
        unused = []
        for name, layout in self._current()[1]["tables"].items():
            live = {entry for entries in layout.values() for entry in entries}
            live_parents = set(map(dirname, live))
            for write_folder in self._inside(name):
                for folder in self._inside(write_folder) - live:
                    unused += (
                        self._inside(folder) - live
                        if folder in live_parents
                        else [folder]
                    )
        return sorted(f"{self.root}/{entry}" for entry in unused)

    def unfinished(self, table: Table) -> list[str]:
        """List the temporary folders of failed or in-progress writes to the table."""
        root = Folder(self.spark, self.root)
        suffixes = ("_temporary", f"part={DEFAULT_PARTITION}/_temporary")
        paths = (
            f"{folder}/{suffix}"
            for folder in self._inside(table.name)
            for suffix in suffixes
        )
        return sorted(filter(root.has, paths))

    def purge(self) -> list[str]:
        """Delete superseded data written by this instance and return the other superseded paths."""
        remaining = self.superseded()
        for write_folder in self._own_writes:
            for path in [
                path for path in remaining if path.startswith(f"{write_folder.path}/")
            ]:
                write_folder.remove(path.removeprefix(f"{write_folder.path}/"))
                remaining.remove(path)
        return remaining
