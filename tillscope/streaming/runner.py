"""Read a directory as a stream and commit each micro-batch to the store exactly once.

The jobs do not use watermarks: a message may arrive weeks late and must still be counted in its
event-time period. Job state is stored in tables and updated in the same commit as the job's output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillscope.operators.joins import semi_join
from tillscope.sources import scratch
from tillscope.sources.files import Folder
from tillscope.sources.store import Change, StagedChange, Store, Table

Changes = Sequence[Change | StagedChange]

# Approximate size limit for each micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read Parquet files from `inbox_path` and its subdirectories as a stream."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(inbox_path)


def filter_new_rows(
    store: Store, table: Table, rows: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows that are not already in the partitioned `table`.

    A duplicate always belongs to the same partition as its original, so only the partitions present
    in the batch are read, and only the stored rows matching the batch's keys are shuffled.
    """
    if not store.layout(table):
        return rows.distinct()
    affected_partitions = [
        name for (name,) in rows.selectExpr(table.partition).distinct().collect()
    ]
    candidate_rows = semi_join(store.read(table, affected_partitions), rows, table.key)
    existing_keys = candidate_rows.select(struct(*key_columns).alias("known"))
    return rows.distinct().join(
        existing_keys, struct(*key_columns) == col("known"), "left_anti"
    )


def build_idempotent_writer(
    stream: DataFrame,
    store: Store,
    job_name: str,
    build_changes: Callable[[DataFrame], Changes],
) -> DataStreamWriter:
    """Build a writer that commits `build_changes(batch)`; the caller sets a trigger and starts it.

    The batch id is committed with the changes, so a batch that Spark replays after a failure is
    detected and skipped. Batch ids are only valid with their checkpoint, so the checkpoint is kept
    under the store root.
    """
    checkpoints = Folder(store.spark, f"{store.root}/_streams")
    if store.last_batch(job_name) >= 0 and not checkpoints.has(job_name):
        raise FileNotFoundError(
            f"{job_name} has run on {store.root}, but its checkpoint is gone"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch(job_name):
            return
        batch.persist()
        try:
            with scratch.scope(store.spark):
                store.commit(*build_changes(batch), batch=(job_name, batch_id))
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{checkpoints.path}/{job_name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop; the next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
