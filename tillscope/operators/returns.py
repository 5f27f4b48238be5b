"""Match returned units to their original sales in last-in, first-out (LIFO) order.

Lines are matched per (customer, product) key, stored in the `pile` column. They are
range-partitioned evenly regardless of key skew, and LIFO matching runs in three passes:

1. Within each partition. A key's unmatched lines are then some returns followed by some sales.
2. Over the unmatched totals, to find how many units each partition takes from each earlier one.
   The number of these transfers is less than twice the number of partitions.
3. Within each transfer, over only the units allocated to it.

Each pass emits at most one row per input row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    expr,
    length,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillscope.functions.lines import is_blank, has_transaction_date, is_return
from tillscope.operators.joins import StagedTable, join_dimension
from tillscope.operators.ranking import with_preceding_aggregates_in_window
from tillscope.session import get_shuffle_partitions
from tillscope.sources.schemas import LONG, STRING, build_schema
from tillscope.sources.scratch import materialize
from tillscope.sources.shipping import ship_library

# Target maximum lines per partition, since each task loads its whole partition into memory.
SLICE_LINES = 2**20


def _match_lifo_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """LIFO-match sorted entries per key. Also emit unmatched units for the first and last keys."""
    if not (non_empty_batches := [batch for batch in batches if len(batch)]):
        return
    keys, entries, quantities = pa.concat_batches(non_empty_batches).columns
    group_starts = {
        0,
        *(np.flatnonzero(np.asarray(pc.not_equal(keys[1:], keys[:-1]))) + 1).tolist(),
    }
    remaining = quantities.to_numpy().tolist()
    stack = []
    matches = []
    for idx in range(len(remaining)):
        if idx in group_starts:
            stack = []
        if remaining[idx] > 0:
            stack.append(idx)
        while remaining[idx] < 0 and stack:
            sale_idx = stack[-1]
            units = min(remaining[sale_idx], -remaining[idx])
            matches.append((sale_idx, idx, units))
            remaining[sale_idx], remaining[idx] = (
                remaining[sale_idx] - units,
                remaining[idx] + units,
            )
            if not remaining[sale_idx]:
                stack.pop()
    second_start = min(group_starts - {0}, default=0)
    last_start = max(group_starts)
    for idx in (*range(second_start), *range(last_start, len(remaining))):
        if remaining[idx]:
            matches.append(
                (idx, -1, remaining[idx])
                if remaining[idx] > 0
                else (-1, idx, -remaining[idx])
            )

    sale_indices, return_indices, units = (
        np.array(matches, np.int64).reshape(-1, 3).T.copy()
    )
    entry_columns = [
        entries.take(pa.array(indices, mask=indices < 0))
        for indices in (sale_indices, return_indices)
    ]
    columns = [
        keys.take(np.maximum(sale_indices, return_indices)),
        *entry_columns,
        units,
    ]
    yield pa.record_batch(columns, ["pile", "sold", "returned", "units"])


def _match_within_partitions(entries: DataFrame, *order: Column | str) -> DataFrame:
    """Return the `units` matched between `sold` and `returned` entries, per partition and key.

    For keys that may span partitions, unmatched units are emitted with a null `sold` or `returned`.
    """
    ship_library(entries.sparkSession)
    entry_type = entries.schema["entry"].dataType
    sorted_entries = entries.sortWithinPartitions("pile", *order).select(
        "pile", "entry", "quantity"
    )
    return sorted_entries.mapInArrow(
        _match_lifo_batches,
        build_schema(pile=STRING, sold=entry_type, returned=entry_type, units=LONG),
    )


def _stage_lines_to_match(lines: DataFrame, customers: DataFrame) -> StagedTable:
    """Stage the dated lines of each (registered customer, product) key that has a return."""
    keyed_lines = lines.filter(
        has_transaction_date() & ~is_blank("product_id") & (col("quantity") != 0)
    ).select(
        struct("transaction_date", "transaction_id").alias("entry"),
        col("quantity").cast("long"),
        concat(length("customer_id"), lit(":"), "customer_id", "product_id").alias(
            "pile"
        ),
        "customer_id",
    )
    return_keys = (
        keyed_lines.filter(is_return()).select("pile", "customer_id").distinct()
    )
    registered_keys = return_keys.join(customers, "customer_id", "left_semi").select(
        "pile"
    )
    return StagedTable(
        join_dimension(
            keyed_lines.drop("customer_id"), materialize(registered_keys), "pile"
        )
    )


def _build_transfer_ranges(unmatched: DataFrame) -> DataFrame:
    """Return each transfer's unit range, `low` to `high`, in its sale and return partitions."""
    totals = unmatched.groupBy("pile", col("slice").alias("entry"), "sign").agg(
        F.sum(col("sign") * col("units")).alias("quantity")
    )
    transfers = _match_within_partitions(
        totals.repartition("pile"), "entry", "sign"
    ).dropna()
    endpoints = transfers.selectExpr(
        "concat(sold, '>', returned) AS transfer",
        "pile",
        "units",
        "returned - sold AS distance",
        "stack(2, sold, 1, returned, -1) AS (slice, sign)",
    )
    group_keys = ["pile", "slice", "sign"]
    with_offsets = with_preceding_aggregates_in_window(
        endpoints, group_keys, ["distance"], {"low": col("units")}
    )
    return with_offsets.selectExpr(
        "transfer", *group_keys, "low", "low + units AS high"
    )


def _match_across_partitions(local_matches: DataFrame) -> DataFrame:
    """Match the remaining sales and returns across partition boundaries."""
    unmatched = local_matches.filter("sold IS NULL OR returned IS NULL").selectExpr(
        "pile",
        "slice",
        "units",
        "coalesce(sold, returned) AS entry",
        "nvl2(sold, 1, -1) AS sign",
    )
    # Match returns oldest first and consume sales newest first.
    match_order = [when(col("sign") < 0, col("entry")), desc("entry")]
    group_keys = ["pile", "slice", "sign"]
    with_offsets = with_preceding_aggregates_in_window(
        unmatched, group_keys, match_order, {"before": col("units")}
    )
    allocations = with_offsets.join(
        broadcast(_build_transfer_ranges(unmatched)), group_keys
    ).withColumn("share", expr("least(before + units, high) - greatest(before, low)"))
    transfer_entries = allocations.filter("share > 0").selectExpr(
        "transfer pile", "entry", "sign * share quantity"
    )
    return _match_within_partitions(
        transfer_entries.repartition("pile"), is_return(), "entry"
    )


def match_returns(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Match returns to sales, with the matched `units` and `days_to_return` for each pair.

    A return matches the latest prior sales of the same customer and product with units remaining.
    Sales sort before returns on the same day. Unmatched units, including those of undated returns
    and unknown customers, get one row with a null `sale_id`, so each return's units sum to its
    quantity.
    """
    staged = _stage_lines_to_match(lines, customers)
    num_partitions = max(
        get_shuffle_partitions(lines.sparkSession), staged.count // SLICE_LINES + 1
    )
    order = "entry.transaction_date", is_return(), "entry.transaction_id"
    first_pass = _match_within_partitions(
        staged.rows.repartitionByRange(num_partitions, "pile", *order), *order
    )
    # Range boundaries are resampled on every run, so materialize the partitions before reuse.
    local_matches = materialize(first_pass.withColumn("slice", spark_partition_id()))
    matches = (
        local_matches.dropna()
        .drop("slice")
        .union(materialize(_match_across_partitions(local_matches)))
        .selectExpr(
            "returned.transaction_id AS return_id",
            "sold.transaction_id AS sale_id",
            "units",
            "datediff(returned.transaction_date, sold.transaction_date) AS days_to_return",
        )
    )
    returned_units = lines.filter(is_return()).selectExpr(
        "transaction_id", "-bigint(quantity)"
    )
    balances = matches.selectExpr("return_id", "-units AS units").union(returned_units)
    unmatched = (
        balances.groupBy("return_id")
        .agg(F.sum("units").alias("units"))
        .filter("units > 0")
    )
    return matches.unionByName(unmatched, allowMissingColumns=True)
