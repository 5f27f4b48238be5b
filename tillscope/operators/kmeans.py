"""Lloyd's k-means with explicit initial centroids, running multiple fits in the same passes.

`pyspark.ml` does not accept initial centroids and fits one model at a time. Here customer features
are packed once into a cached table of NumPy blocks. Each iteration is then a single pass with no
shuffle: tasks compute partial sums for every active fit, and only those small results are combined.
Column expressions would have to be planned and compiled again for each new set of centroids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BinaryType

from tillscope.functions.centroids import FIXED_POINT_SCALE, KMeansState
from tillscope.sources.schemas import LONG, build_schema

_PARTIAL_SUMS = build_schema(fit=LONG, sums=BinaryType())


@dataclass(frozen=True)
class FeatureBlocks:
    """Packed customer features: `rows` of a group id (`number`) and a `block` of `width` features."""

    rows: DataFrame
    width: int


def to_hundredths(features: Sequence[str]) -> list[Column]:
    """Convert features to the blocks' fixed-point format. All have at most two decimal places."""
    return [
        expr(f"rint(double({name}) * {FIXED_POINT_SCALE}) AS {name}")
        for name in features
    ]


def compute_cluster_totals(
    assignments: DataFrame, features: Sequence[str], k: int, weight: Column | int = 1
) -> np.ndarray:
    """Compute `KMeansState.totals` for rows that already have a `cluster_id`, weighted by `weight`."""
    weighted = assignments.select(
        "cluster_id", lit(weight).alias("weight"), *to_hundredths(features)
    )
    sums = [F.sum(col("weight") * col(name)) for name in features]
    totals = np.zeros((k, 1 + len(features)))
    for cluster, *values in (
        weighted.groupBy("cluster_id").agg(F.sum("weight"), *sums).collect()
    ):
        if cluster is not None:
            totals[cluster] = values
    return totals


@contextmanager
def cached_blocks(
    customers: DataFrame, features: Sequence[str], group: str | None = None
) -> Iterator[FeatureBlocks]:
    """Pack features into blocks by the optional integer column `group` and cache them until exit.

    Blocks on a lost executor are recomputed from `customers`, so it should be materialized.
    """
    group_id = col(group) if group else lit(0)
    encoded = customers.select(
        group_id.cast("long").alias("number"), *to_hundredths(features)
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids, *columns = (column.to_numpy() for column in batch.columns)
            unique_ids, offsets = np.unique(group_ids, return_index=True)
            blocks = np.split(np.stack(columns), offsets[1:], axis=1)
            yield pa.record_batch(
                {"number": unique_ids, "block": [block.tobytes() for block in blocks]}
            )

    grouped = encoded.sortWithinPartitions("number") if group else encoded
    packed = grouped.mapInArrow(pack_blocks, "number long, block binary").persist()
    try:
        yield FeatureBlocks(packed, len(features))
    finally:
        packed.unpersist()


def _sum_over_blocks(
    blocks: FeatureBlocks,
    fits: Mapping[int, KMeansState],
    measure: Callable[[KMeansState, np.ndarray], Any],
) -> dict[int, np.ndarray]:
    """Sum `measure` over all blocks for each fit, collecting one small row per task and fit."""
    num_features = blocks.width

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = {}
        for batch in batches:
            for packed in batch["block"]:
                block = np.frombuffer(packed.as_buffer()).reshape(num_features, -1)
                for index, fit in fits.items():
                    partial_sums[index] = partial_sums.get(index, 0.0) + np.ravel(
                        measure(fit, block)
                    )
        for index, values in partial_sums.items():
            yield pa.record_batch({"fit": [index], "sums": [values.tobytes()]})

    totals = {}
    for index, partial_sums in blocks.rows.mapInArrow(
        sum_partition, _PARTIAL_SUMS
    ).collect():
        totals[index] = totals.get(index, 0.0) + np.frombuffer(partial_sums)
    if len(totals) < len(fits):
        raise ValueError("there are no customers to cluster")
    return {index: totals[index] for index in fits}


def iterate(
    blocks: FeatureBlocks, fits: Sequence[KMeansState], iterations: int
) -> list[KMeansState]:
    """Iterate each fit until it converges or its total iteration count reaches `iterations`."""
    if iterations < 1:
        raise ValueError("k-means needs at least one iteration")
    states = list(fits)
    while active := {
        index: fit for index, fit in enumerate(states) if not fit.done(iterations)
    }:
        for index, totals in _sum_over_blocks(
            blocks, active, KMeansState.totals
        ).items():
            states[index] = states[index].moved(totals.reshape(-1, 1 + blocks.width))
    return states


def compute_inertias(blocks: FeatureBlocks, fits: Sequence[KMeansState]) -> list[float]:
    """Return each finished fit's sum of squared distances from customers to their centroids."""
    inertias = _sum_over_blocks(blocks, dict(enumerate(fits)), KMeansState.inertia)
    return [inertia.item() for inertia in inertias.values()]


def compute_reassignment_rate(blocks: FeatureBlocks, fit: KMeansState) -> float:
    """Return the fraction of customers that one more iteration would assign to another cluster."""
    return (
        _sum_over_blocks(blocks, {0: fit}, KMeansState.restless)[0].item()
        / fit.sizes.sum()
    )
