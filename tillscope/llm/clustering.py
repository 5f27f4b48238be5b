"""Lloyd's k-means on embeddings, with dimensions sharded across tasks.

Vectors are split into tiles: a block of rows by a shard of columns. Each task holds tiles from one
shard and needs only that shard's slice of the centroids. In each iteration:

1. Each tile computes partial squared distances over its columns.
2. `reduceByKey` sums them per block, and each vector is assigned to its nearest centroid.
3. Assignments are joined back to the tiles, and each shard recomputes its centroid slice.

Tiles are shuffled once and persisted. Integer arithmetic makes the result independent of
partitioning, and tiles on a lost executor are recomputed from a materialized table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
)
from pyspark.sql.types import StructType

from tillscope.functions.frames import create_small_dataframe
from tillscope.llm.batches import Columns, map_batches
from tillscope.llm.integer_vectors import (
    exact_inner_products,
    is_quantisable,
    quantise_embeddings,
)
from tillscope.llm.tables import deduplicate_by_id
from tillscope.operators.joins import StagedTable
from tillscope.session import get_shuffle_partitions
from tillscope.sources.scratch import materialize

# Per-block limit on both the number of vector components and the number of centroid distances.
BLOCK_VALUES = 2**18

ASSIGNMENTS = "vec_id long, cluster int, distance long"
CENTROIDS = "cluster int, centroid array<long>"

# Tiles are keyed by block_id * shards + shard.
Tile = tuple[int, np.ndarray]


def _build_blocks(
    batches: Iterator[pa.RecordBatch],
    rows: int,
    dimensions: int,
    shards: int,
    scale: int,
) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            block = batch.slice(start, rows)
            values = quantise_embeddings(block["embedding"], scale, dimensions).astype(
                "<i4"
            )
            tiles = [tile.tobytes() for tile in np.array_split(values, shards, axis=1)]
            yield [block["id"].to_numpy()], [tiles]


def _partial_distances(tile: Tile, slices: list[Broadcast]) -> tuple[int, np.ndarray]:
    block_id, shard = divmod(tile[0], len(slices))
    values = tile[1].astype(np.int64)
    centroids = slices[shard].value
    squared_norms = (values**2).sum(axis=1, keepdims=True) + (centroids**2).sum(axis=1)
    distances = squared_norms - 2 * exact_inner_products(values, centroids)
    return block_id, distances.astype(np.min_scalar_type(-1 - distances.max()))


def _assign_clusters(tiles: RDD, slices: list[Broadcast]) -> RDD:
    """Return nearest clusters and squared distances per block; ties go to the lowest cluster id."""
    partial_distances = tiles.map(partial(_partial_distances, slices=slices))
    sums = partial_distances.reduceByKey(
        partial(np.add, dtype=np.int64), tiles.getNumPartitions()
    )
    return sums.mapValues(
        lambda distances: (distances.argmin(axis=1), distances.min(axis=1))
    )


def _partial_cluster_sums(
    tile: Tile, clusters: np.ndarray, shards: int
) -> Iterator[tuple]:
    """Yield the tile's vector sum per `(shard, cluster)`, with the member count appended."""
    order = np.argsort(clusters)
    cluster_ids, starts, counts = np.unique(
        clusters[order], return_index=True, return_counts=True
    )
    sums = np.add.reduceat(tile[1][order], starts, dtype=np.int64)
    for cluster, totals in zip(
        cluster_ids.tolist(), np.column_stack([sums, counts]), strict=True
    ):
        yield (tile[0] % shards, cluster), totals


def _update_centroids(tiles: RDD, slices: list[Broadcast]) -> list[np.ndarray]:
    """Return the centroid slices after one iteration. Empty clusters keep their centroids."""
    shards = len(slices)
    num_partitions = tiles.getNumPartitions()
    assignments = _assign_clusters(tiles, slices).flatMap(
        lambda block: [
            (block[0] * shards + shard, block[1][0]) for shard in range(shards)
        ]
    )
    assigned_tiles = tiles.join(assignments.partitionBy(num_partitions), num_partitions)
    totals = assigned_tiles.flatMap(
        lambda kv: _partial_cluster_sums((kv[0], kv[1][0]), kv[1][1], shards)
    )
    means = totals.reduceByKey(np.add, num_partitions).mapValues(
        lambda sums: sums[:-1] // sums[-1]
    )
    updated_slices = [broadcast.value.copy() for broadcast in slices]
    for (shard, cluster), mean in means.collect():
        updated_slices[shard][cluster] = mean
    means.cleanShuffleDependencies()
    return updated_slices


def _partition_tiles(blocks: StagedTable, shards: int) -> RDD:
    rows = blocks.rows.selectExpr("block", "size(ids) AS n", "posexplode(tiles)").rdd
    tiles = rows.map(
        lambda row: (
            row.block * shards + row.pos,
            np.frombuffer(row.col, "<i4").reshape(row.n, -1),
        )
    )
    # Block ids differ by powers of two, so the group count must be odd to avoid partition skew.
    num_groups = (
        min(blocks.count, get_shuffle_partitions(blocks.rows.sparkSession) // shards)
        | 1
    )
    return tiles.partitionBy(num_groups * shards).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass(frozen=True)
class ClusteringResult:
    """Fitted `CENTROIDS` and materialized `ASSIGNMENTS` with squared distances."""

    centroids: DataFrame
    assignments: DataFrame

    def summary(self) -> DataFrame:
        """Return each centroid with its cluster `size`, `cluster_inertia` and the total `inertia`.

        Inertia is the sum of squared distances, or null if that overflows 64 bits.
        """
        inertia = F.sum(col("distance").cast("decimal(28)")).alias("spread")
        cluster_stats = self.assignments.groupBy("cluster").agg(
            count("*").alias("size"), inertia
        )
        return (
            self.centroids.join(cluster_stats, "cluster", "left")
            .fillna(0)
            .selectExpr(
                "* EXCEPT (spread)",
                "try_cast(spread AS long) AS cluster_inertia",
                "try_cast(sum(spread) OVER () AS long) AS inertia",
            )
        )


def fit_centroids(
    embeddings: DataFrame,
    k: int,
    dimensions: int,
    iterations: int = 5,
    shards: int = 2,
    scale: int = 256,
    seed: int = 0,
) -> ClusteringResult:
    """Cluster `embedding` vectors of length `dimensions`, quantised as `floor(scale * x)`.

    The initial centroids are the `k` vectors with the smallest SHA-256 of `<seed>:<vec_id>`, or all
    vectors if there are fewer. Each iteration updates them to the floor of the cluster mean, and a
    final pass reassigns the vectors. Increase `shards` as `k * dimensions` grows; each shard adds
    `k` values per vector to every iteration's shuffle.

    A vector is excluded if it is null, has the wrong length, has a null or non-finite component, or
    has a norm too large for 64-bit distances. Rows are deduplicated by `vec_id`, null ids are
    dropped, and other columns are ignored. Both tables are empty if there are no valid vectors.
    """
    if k < 1 or iterations < 0 or not 1 <= shards <= dimensions:
        raise ValueError(
            "need at least one cluster, and from one shard to one per dimension"
        )
    spark = embeddings.sparkSession
    deduplicated = deduplicate_by_id(
        embeddings.selectExpr("bigint(vec_id) AS id", "embedding"), "id"
    )
    vectors = deduplicated.filter(
        (array_size("embedding") == dimensions) & is_quantisable(scale)
    )
    seed_rows = (
        vectors.orderBy(sha2(concat(lit(f"{seed}:"), "id"), 256)).limit(k).collect()
    )
    if not seed_rows:
        schemas = map(StructType.fromDDL, (CENTROIDS, ASSIGNMENTS))
        return ClusteringResult(
            *(create_small_dataframe(spark, [], schema) for schema in schemas)
        )
    initial_centroids = quantise_embeddings(
        pa.array([row.embedding for row in seed_rows]), scale, dimensions
    )
    slices = np.array_split(initial_centroids.astype(np.int64), shards, axis=1)

    block_rows = max(BLOCK_VALUES // max(dimensions, k), 1)
    kernel = partial(
        _build_blocks,
        rows=block_rows,
        dimensions=dimensions,
        shards=shards,
        scale=scale,
    )
    packed = map_batches(vectors, kernel, "ids array<long>, tiles array<binary>")
    blocks = StagedTable(packed.withColumn("block", monotonically_increasing_id()))
    tiles = _partition_tiles(blocks, shards)
    broadcast = spark.sparkContext.broadcast
    try:
        for _ in range(iterations):
            slices = _update_centroids(tiles, list(map(broadcast, slices)))
        nearest = _assign_clusters(tiles, list(map(broadcast, slices)))
        assignment_rows = nearest.map(
            lambda block: (block[0], *(values.tolist() for values in block[1]))
        )
        block_assignments = assignment_rows.toDF(
            "block long, cluster array<int>, distance array<long>"
        )
        joined = blocks.rows.selectExpr("block", "ids AS vec_id").join(
            block_assignments, "block"
        )
        assignments = materialize(
            joined.selectExpr("inline(arrays_zip(vec_id, cluster, distance))")
        )
    finally:
        tiles.unpersist()
    centroids = enumerate(np.hstack(slices).tolist())
    return ClusteringResult(
        create_small_dataframe(spark, centroids, StructType.fromDDL(CENTROIDS)),
        assignments,
    )
