"""Exact candidate filtering for hot buckets, whose texts mostly share a template and little else.

With shingles sorted by ascending frequency, two sets can overlap only from their first common
shingle onwards, so a similar pair must share a shingle in a short prefix of each. The later that
shingle appears in a set, the smaller a matching set has to be. These are the prefix and positional
filters of Xiao, Wang, Lin and Yu (2008); they have no false negatives. Template shingles sort last,
so texts with too little else in common are never compared.

Sets are counted and sorted in packs of bounded size. Each pack shuffles only its distinct shingles
with pre-aggregated counts, in one array per bucket. Global counts are joined back only for shingles
that occur more than once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from tillscope.llm.batches import (
    Columns,
    to_list_array,
    from_lists,
    map_batches,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    align_batches_to_groups,
)
from tillscope.llm.minhash import MinHash
from tillscope.operators.joins import StagedTable
from tillscope.session import get_shuffle_partitions
from tillscope.sources.scratch import materialize

SHINGLES_PER_PACK = 2**16
KEYS_PER_BUCKET = 2**20

# `places` holds the flattened sets as indices into the pack's distinct `keys`.
_KEY_COUNTS_SCHEMA = "places array<int>, keys array<long>, counts array<int>"


def _pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in slice_batches(batches, "shingles", SHINGLES_PER_PACK):
        bounds, shingles = from_lists(chunk["shingles"])
        keys, key_idx, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        key_count_cols = key_idx.astype(np.int32), keys, counts.astype(np.int32)
        yield [
            [values]
            for values in (chunk["id"].to_numpy(), np.diff(bounds), *key_count_cols)
        ]


def _split_by_bucket(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[Columns]:
    for pack_id, *lists in (
        row for batch in batches for row in zip(*batch.columns, strict=True)
    ):
        keys, counts = (values.values.to_numpy() for values in lists)
        key_idx = np.argsort(keys % buckets).astype(np.int32)
        bounds = find_run_offsets(keys[key_idx] % buckets)
        key_count_cols = (
            to_list_array(bounds, values)
            for values in (key_idx, keys[key_idx], counts[key_idx])
        )
        yield keys[key_idx[bounds[:-1]]] % buckets, np.full(
            len(bounds) - 1, pack_id.as_py()
        ), *key_count_cols


def _find_repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in align_batches_to_groups(batches, "bucket"):
        (bounds, key_idx), (_, keys), (_, counts) = map(from_lists, batch.columns[2:])
        inverse = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(inverse, counts).astype(np.int64)[inverse]
        pack_ids = np.repeat(batch["pack"].to_numpy(), np.diff(bounds))
        yield [values[totals > 1] for values in (pack_ids, key_idx, keys, totals)]


def _prefixes(batches: Iterator[pa.RecordBatch], scheme: MinHash) -> Iterator[Columns]:
    """Yield each set's prefix keys with its `size` and `reach`, the maximum size of a match there."""
    numerator, denominator = scheme.ratio
    for pack in (row for batch in batches for row in zip(*batch.columns, strict=True)):
        ids, sizes, key_idx, idx_by_frequency, keys = (
            values.values.to_numpy() for values in pack
        )
        ranks = np.full(key_idx.max() + 1, len(keys))
        ranks[idx_by_frequency] = np.arange(len(keys))
        set_idx = np.repeat(np.arange(len(ids)), sizes)
        sorted_ranks = np.sort(set_idx * (len(keys) + 1) + ranks[key_idx]) % (
            len(keys) + 1
        )
        # The suffix starts at the current shingle. Shingles unique to the set all sort before it.
        suffix_len = concat_ranges(np.ones_like(sizes), sizes)
        set_size = sizes[set_idx]
        in_prefix = (sorted_ranks < len(keys)) & scheme.reaches(suffix_len, set_size)
        max_match_size = suffix_len * (numerator + denominator) // numerator - set_size
        yield keys[sorted_ranks[in_prefix]], ids[set_idx[in_prefix]], set_size[
            in_prefix
        ], max_match_size[in_prefix]


def build_prefix_index(shingle_sets: DataFrame, scheme: MinHash) -> DataFrame:
    """Build a `key, id` index in which any two similar, non-empty sets of `shingles` share a key.

    `anchor` is the minimum id for each key.
    """
    schema = f"ids array<long>, sizes array<long>, {_KEY_COUNTS_SCHEMA}"
    packed = map_batches(shingle_sets.select("id", "shingles"), _pack_shingles, schema)
    packs = StagedTable(
        packed.withColumn("pack", monotonically_increasing_id()), "size(keys)"
    )
    buckets = max(
        get_shuffle_partitions(shingle_sets.sparkSession),
        packs.total // KEYS_PER_BUCKET + 1,
    )
    split_fn = partial(_split_by_bucket, buckets=buckets)
    schema = f"bucket long, pack long, {_KEY_COUNTS_SCHEMA}"
    bucketed = map_batches(
        packs.rows.select("pack", "keys", "counts"), split_fn, schema
    )
    partitioned = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    repeated_keys = map_batches(
        partitioned, _find_repeated_keys, "pack long, place int, key long, total long"
    )

    frequency_order = expr(
        "sort_array(collect_list(struct(total, key, place)), false) AS order"
    )
    ranked_packs = packs.rows.join(
        repeated_keys.groupBy("pack").agg(frequency_order), "pack"
    )
    prefix_input = ranked_packs.select(
        "ids", "sizes", "places", "order.place", "order.key"
    )
    schema = "key long, id long, size long, reach long"
    prefixes = materialize(
        map_batches(prefix_input, partial(_prefixes, scheme=scheme), schema)
    )

    agg_exprs = "count(*) AS members", "min(size) AS smallest", "max(reach) AS farthest"
    key_stats = prefixes.groupBy("key").agg(
        F.min("id").alias("anchor"), *map(expr, agg_exprs)
    )
    candidate_keys = StagedTable(
        key_stats.filter("members > 1 AND smallest <= farthest")
    ).for_join()
    candidates = prefixes.join(candidate_keys, "key").filter(
        "smallest <= reach AND size <= farthest"
    )
    return candidates.select("key", "id", "anchor")
