"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there instead of being held by executors, so losing an executor
costs only its running tasks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.files import TemporaryFolder

_folders_by_application: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> TemporaryFolder:
    """Return the scratch folder that lasts for the lifetime of the application."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _folders_by_application:
        folder = TemporaryFolder(spark, get_shared_root(spark))
        folder.remove_on_exit()
        _folders_by_application[app_id] = folder
    return _folders_by_application[app_id]


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up with the enclosing `scope` or on application exit."""
    parent = _scoped_folder.get() or get_application_folder(spark)
    return f"{parent.path}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it doesn't accumulate in long-lived sessions."""
    folder = TemporaryFolder(spark, get_shared_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage by writing to Parquet and reading it back.

    Unlike a row-based checkpoint, Parquet supports column pruning in later scans and gives the
    optimizer an accurate size for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = new_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
