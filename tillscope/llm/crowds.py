"""Count similarity links in dense vector groups exactly, without materializing all pairs.

Each dense group (`crowd`) is bucketed into rings around its mean direction, each half the threshold
angle wide. By the triangle inequality, the innermost ring (the core) is a clique and only needs
counting, and distant rings share no links. The remaining pairs are compared in bounded-size tiles,
which return only link counts and a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    acos,
    expr,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
)

from tillscope.llm.batches import (
    Columns,
    list_array_to_matrix,
    map_batches,
    find_run_offsets,
    align_batches_to_groups,
)
from tillscope.llm.components import find_local_roots
from tillscope.operators.joins import StagedTable
from tillscope.sources.scratch import materialize

# Rings are just under half the threshold angle to allow for rounding, so links span up to three.
RING_WIDTH = 0.4999
RING_REACH = 3


def inner_product(left: str, right: str) -> Column:
    """Return the inner product of two array columns, or null if their lengths differ."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (s, xy) -> s + xy)"
    )


def _assign_rings(members: DataFrame, threshold: float) -> DataFrame:
    sums = (
        members.selectExpr("crowd", "posexplode(unit)")
        .groupBy("crowd", "pos")
        .sum("col")
    )
    axis = expr("sort_array(collect_list(struct(pos, total))).total AS axis")
    axes = StagedTable(
        sums.toDF("crowd", "pos", "total").groupBy("crowd").agg(axis), "8 * size(axis)"
    )
    cosine = try_divide(
        inner_product("unit", "axis"), sqrt(inner_product("axis", "axis"))
    )
    angle = acos(least(greatest(cosine, lit(-1)), lit(1)))
    ring = floor(angle / (RING_WIDTH * math.acos(threshold)))
    with_axes = members.join(axes.for_join(extra_bytes=axes.total), "crowd")
    return materialize(with_axes.withColumn("ring", ring).drop("axis"))


def _compute_tile_links(tile: pa.RecordBatch, threshold: float) -> Columns:
    """Return the id, tile-local root and link count of each linked vector in a tile."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = list_array_to_matrix(tile["unit"])
    left, right = (np.flatnonzero(np.asarray(tile[side])) for side in ("left", "right"))
    is_similar = vectors[left] @ vectors[right].T >= threshold
    a, b = np.nonzero(
        np.triu(is_similar, 1) if len(left) == len(right) == len(ids) else is_similar
    )
    a, b = left[a], right[b]
    degrees = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    is_linked = degrees > 0
    return (
        ids[is_linked],
        ids[find_local_roots(len(ids), a, b)[is_linked]],
        degrees[is_linked].astype(np.int64),
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[Columns]:
    for batch in align_batches_to_groups(batches, "tile"):
        for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy())):
            yield _compute_tile_links(batch.slice(start, end - start), threshold)


def _seats(members: DataFrame, rings: StagedTable) -> DataFrame:
    """Replicate each member into one tile per block it must be compared against."""
    nearby_rings = (
        f"explode(sequence(ring - {RING_REACH}, ring + {RING_REACH})) AS other"
    )
    probes = members.selectExpr("*", nearby_rings).filter("ring > 0 OR other > 0")
    candidates = probes.join(
        rings.for_join("crowd", "ring AS other", "blocks AS n"), ["crowd", "other"]
    )
    replicated = candidates.selectExpr("*", "explode(sequence(0, n - 1)) AS visited")
    source_block = "array(ring, pmod(xxhash64(id), blocks))"
    target_block = "array(other, visited)"
    return replicated.selectExpr(
        f"xxhash64(crowd, least({source_block}, {target_block}), greatest({source_block}, {target_block})) AS tile",
        f"{source_block} <= {target_block} AS left",
        f"{source_block} >= {target_block} AS right",
        *["id", "copies", "unit"],
    )


def find_dense_group_links(
    vectors: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Return `id, other, links` edges spanning the components; `links` sums to each id's degree.

    `vectors` holds the members of each `crowd`, with their `unit` vector and number of `copies`.
    """
    with_rings = _assign_rings(vectors, threshold)
    agg_exprs = (
        "min(id) AS first",
        "sum(copies) AS size",
        f"ceil(count(*) / {tile_side}) AS blocks",
    )
    rings = StagedTable(with_rings.groupBy("crowd", "ring").agg(*map(expr, agg_exprs)))
    members = with_rings.join(rings.for_join(), ["crowd", "ring"])
    core_links = members.filter("ring = 0").selectExpr(
        "id", "first AS other", "size - copies AS links"
    )
    tiles = _seats(members, rings).repartition("tile").sortWithinPartitions("tile")
    kernel = partial(_link_tiles, threshold=threshold)
    return core_links.union(
        map_batches(tiles, kernel, "id long, other long, links long")
    )
