"""Find duplicate keys in large datasets where most keys are unique."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillscope.llm.batches import Columns, map_batches
from tillscope.operators.joins import StagedTable


def _filter_adjacent_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        adjacent_equal = np.concatenate([[True], keys[1:] == keys[:-1], [True]])
        yield batch.filter(adjacent_equal[1:] | adjacent_equal[:-1]).columns


def find_key_collisions(entries: DataFrame) -> DataFrame:
    """Return all integer `key, id` pairs with a duplicate key, plus a few false positives.

    This takes one shuffle, whereas counting keys and joining back would take two. Range
    partitioning on `(key, id)` avoids skew from hot keys. The first and last row of each batch are
    always kept, since their neighbours are in other batches. `entries` is read twice, so it should
    be materialized.
    """
    partitioned = entries.select("key", "id").repartitionByRange("key", "id")
    sorted_entries = partitioned.sortWithinPartitions("key")
    return map_batches(sorted_entries, _filter_adjacent_duplicates, "key long, id long")


def find_exact_duplicates(rows: DataFrame) -> StagedTable:
    """Map each duplicate `id` in materialized `rows` to `root`, the smallest id with its `digest`."""
    digest_groups = rows.groupBy("digest").agg(
        expr("min(id) AS root"), expr("count(*) AS n")
    )
    duplicate_groups = StagedTable(digest_groups.filter("n > 1")).for_join(
        "digest", "root"
    )
    return StagedTable(
        rows.join(duplicate_groups, "digest").filter("id != root").select("id", "root")
    )
