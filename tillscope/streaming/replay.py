"""Replay a recorded table through a streaming job to test the job against a separate store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter

from tillscope.sources import scratch
from tillscope.sources.files import Folder
from tillscope.streaming.runner import run_available_now, read_inbox


def replay(
    records: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Randomly split `records` into batches and run `job` on each, restarting it between batches.

    The split ignores row order to simulate a worst-case feed: duplicates can land in different
    batches and corrections can arrive before the messages they correct.
    """
    spark = records.sparkSession
    folder = Folder(spark, scratch.new_path(spark, "replay"))
    batched_records = records.withColumn("delivery", floor(rand(seed=0) * num_batches))
    batched_records.write.partitionBy("delivery").parquet(f"{folder.path}/pending")
    for batch_index, partition_dir in enumerate(
        Folder(spark, f"{folder.path}/pending").names()
    ):
        folder.move(f"pending/{partition_dir}", f"inbox/{batch_index}")
        run_available_now(
            job(read_inbox(spark, f"{folder.path}/inbox", records.schema))
        )
