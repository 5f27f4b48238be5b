"""Fact table joins that mitigate data skew and minimize shuffling."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillscope.session import get_shuffle_partitions
from tillscope.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
# Salts are hash-partitioned, so several per task are needed to even out collisions.
SALTS_PER_TASK = 8

# Broadcast size limit for a table with a known row count, and the broadcast size of a narrow row.
BROADCAST_BYTES = 32 * 2**20
NARROW_ROW_BYTES = 96

# Bloom filter sizing: 64-bit words per row and keys per word, for about 0.5% false positives.
FILTER_WORDS = 16
KEYS_PER_WORD = 4

# Number of rows one task can group and sort in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000


def estimate_num_partitions(spark: SparkSession, count: int) -> int:
    """Return a partition count for `count` rows that keeps the rows per task bounded."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(count / ROWS_PER_TASK))


def is_within_broadcast_limit(count: int, extra_bytes: int = 0) -> bool:
    """Check if `count` narrow rows plus `extra_bytes` of strings or arrays fit `BROADCAST_BYTES`."""
    return count * NARROW_ROW_BYTES + extra_bytes <= BROADCAST_BYTES


def _is_broadcast_enabled(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def broadcast_if_small(rows: DataFrame, count: int, extra_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint if `count` narrow rows plus `extra_bytes` of strings or arrays fit.

    Above `BROADCAST_BYTES`, or with broadcasting disabled, a join shuffles both sides.
    """
    can_broadcast = _is_broadcast_enabled(
        rows.sparkSession
    ) and is_within_broadcast_limit(count, extra_bytes)
    return broadcast(rows) if can_broadcast else rows


class StagedTable:
    """A table materialized to shared storage, with its row `count` and the `total` of `measure`."""

    def __init__(self, rows: DataFrame, measure: str = "0") -> None:
        self.rows = materialize(rows)
        # An Observation would avoid this job, but in Spark 4.1 it leaves the session unserializable,
        # which breaks every pyspark.ml model fitted afterwards.
        stats = self.rows.selectExpr("count(*)", f"coalesce(sum(bigint({measure})), 0)")
        self.count, self.total = stats.first()

    def for_join(self, *columns: str, extra_bytes: int = 0) -> DataFrame:
        """Select narrow `columns` (all by default) for use as the small side of a join.

        If the table is too large to broadcast, Spark can still split the other side's hot keys,
        because a materialized table, unlike a fresh aggregate, has no output partitioning.
        """
        selected = self.rows.selectExpr(*columns) if columns else self.rows
        # The optimizer eliminates a join when it knows that one side is empty.
        selected = selected if self.count else selected.limit(0)
        return broadcast_if_small(selected, self.count, extra_bytes)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimated_bytes)) <= threshold


def _is_size_underestimated(rows: DataFrame, key: str) -> bool:
    """Check if Spark might auto-broadcast `rows` even though they exceed the broadcast limit.

    Spark's estimate is based on file size, and an id can take one byte on disk but a hundred in a
    broadcast.
    """
    return fits_broadcast(rows.select(key)) and not is_within_broadcast_limit(
        rows.count()
    )


def prevent_oversized_broadcast(rows: DataFrame, key: str) -> DataFrame:
    """Add a sort-merge hint if joining `rows` on `key` could trigger an oversized broadcast."""
    return rows.hint("merge") if _is_size_underestimated(rows, key) else rows


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `keys` on `key`.

    A Bloom filter sized for `count` keys is broadcast, so neither output is shuffled. It is capped
    at `BROADCAST_BYTES`, so the false positive rate rises beyond roughly ten million keys.
    """
    if not _is_broadcast_enabled(rows.sparkSession):
        return rows, rows.limit(0)
    max_blocks = BROADCAST_BYTES // (NARROW_ROW_BYTES + 8 * FILTER_WORDS)
    num_blocks = max(
        1, min(max_blocks, math.ceil(count / (FILTER_WORDS * KEYS_PER_WORD)))
    )
    key_hash = (
        f"xxhash64(try_cast(`{key}` AS {rows.schema[key].dataType.simpleString()}))"
    )
    block_index = expr(f"pmod(shiftright({key_hash}, 32), {num_blocks})")
    word_index = f"int(pmod(shiftright({key_hash}, 24), {FILTER_WORDS}))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (0, 6, 12, 18)
    )

    key_masks = keys.select(block_index, expr(word_index), expr(bitmask)).toDF(
        "filter_block", "word", "bits"
    )
    words_sql = ", ".join(
        f"bit_or(if(word = {index}, bits, 0L))" for index in range(FILTER_WORDS)
    )
    bloom_filter = key_masks.groupBy("filter_block").agg(
        expr(f"array({words_sql}) AS filter_words")
    )
    might_contain = (block_index == col("filter_block")) & expr(
        f"(~filter_words[{word_index}] & ({bitmask})) = 0"
    )
    broadcast_filter = broadcast(bloom_filter)
    return rows.join(broadcast_filter, might_contain, "left_semi"), rows.join(
        broadcast_filter, might_contain, "left_anti"
    )


def salt_bucket_count(rows: DataFrame, key: str) -> Column:
    """Return the number of tasks to distribute each `key` across: 1 unless the key is hot.

    A key is hot if it would fill more than half an average shuffle partition, so there are fewer
    hot keys than twice the partition count. They are detected by sampling, which can only affect
    load balancing, never the result.
    """
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    sample = (
        rows.select(key)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(xxhash64(key).alias("hash"))
    )
    counts = sample.groupBy("hash").agg(F.count("*").alias("rows"))
    load_factor = max_hot_keys * col("rows") / counts.agg(F.sum("rows")).scalar()
    # Round up to powers of two so each row needs only a few set lookups, however many keys are hot.
    hashes_by_task_count = defaultdict(list)
    for key_hash, num_tasks in (
        counts.filter(load_factor > 1).select("hash", load_factor).collect()
    ):
        hashes_by_task_count[2 ** math.ceil(math.log2(num_tasks))].append(key_hash)
    tiers = [
        when(xxhash64(key).isin(hashes), num_tasks)
        for num_tasks, hashes in hashes_by_task_count.items()
    ]
    return coalesce(*tiers, lit(1))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Inner or left join `facts` to a `dimension` that has few rows per `key`.

    The dimension is broadcast if its size and row count are small. Otherwise both sides are
    shuffled, with hot keys salted across several tasks and their dimension rows replicated to each.
    The salt is a hash of `spread_by`, columns that distinguish fact rows (by default the first).
    Set `sparse` if few facts have a match; a Bloom filter then keeps most others out of the shuffle.
    """
    columns = [*facts.columns, *(name for name in dimension.columns if name != key)]
    is_underestimated = _is_size_underestimated(dimension, key)
    if fits_broadcast(dimension) and not is_underestimated:
        return facts.join(broadcast(dimension), key, how).select(columns)
    if sparse:
        facts, unmatched = split_by_bloom_filter(
            facts, dimension, key, dimension.count()
        )
    num_tasks = salt_bucket_count(facts, key)
    num_salts = when(num_tasks > 1, num_tasks * SALTS_PER_TASK).otherwise(1)
    salted = facts.withColumn(
        "salt", pmod(xxhash64(*(spread_by or columns[:1])), num_salts)
    )
    replicated = dimension.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    replicated = replicated.hint("merge") if is_underestimated else replicated
    joined = salted.join(replicated, [key, "salt"], how).select(columns)
    if sparse and how != "inner":
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


class _JoinKeys(NamedTuple):
    """Distinct join keys, with an upper bound on their count (`number`) and a range predicate."""

    rows: DataFrame
    number: int
    few: bool
    in_range: Column


def _profile_join_keys(rows: DataFrame, key: str) -> _JoinKeys:
    size_expr = F.sum(octet_length(col(key).cast("string")))
    min_key, max_key, count, key_bytes = rows.agg(
        F.min(key), F.max(key), F.count(key), size_expr
    ).first()
    keys = rows.select(key).dropna().distinct()
    within_limit = is_within_broadcast_limit(count, key_bytes or 0)
    hinted_keys = (
        broadcast_if_small(keys, count) if within_limit else keys.hint("merge")
    )
    return _JoinKeys(
        hinted_keys, count, within_limit, col(key).between(lit(min_key), lit(max_key))
    )


def semi_join(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose `key` occurs in the smaller `wanted` table.

    The scan is limited to the key range of `wanted`, which skips most files when ids increase over
    time. If the keys are too large to broadcast, only rows that pass a Bloom filter are shuffled.
    """
    keys = _profile_join_keys(wanted, key)
    candidates = rows.filter(keys.in_range)
    if not keys.few:
        candidates, _ = split_by_bloom_filter(candidates, wanted, key, keys.number)
    return candidates.join(keys.rows, key, "left_semi")


def anti_join(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `excluded`, shuffling few or none of them."""
    keys = _profile_join_keys(excluded, key)
    if keys.few:
        return rows.join(keys.rows, key, "left_anti")
    candidates, unmatched = split_by_bloom_filter(rows, excluded, key, keys.number)
    return candidates.join(keys.rows, key, "left_anti").unionByName(unmatched)
