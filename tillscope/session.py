"""Helpers for building a Spark session and running independent actions concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Recording the Python call site of every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# These defaults apply unless overridden by the cluster configuration or the caller.
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TIME_ZONE_KEY = "spark.sql.session.timeZone"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
SQL_DEFAULTS = {
    TIME_ZONE_KEY: "UTC",
    FORCE_SKEW_JOIN_KEY: "true",
    ARROW_BATCH_BYTES_KEY: str(2**22),
    MAX_FILE_WRITERS_KEY: "16",
}


def set_default_if_unset(spark: SparkSession, key: str) -> None:
    """Set `key` to its value in `SQL_DEFAULTS` unless the session already configures it.

    The setting is not restored, because a lazily evaluated DataFrame reads it at execution time.
    """
    spark.conf.set(key, spark.conf.get(key, SQL_DEFAULTS[key]))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for tillscope jobs. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("tillscope")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_default_if_unset(spark, TIME_ZONE_KEY)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Results are returned in input order. All actions finish before the first failure is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
