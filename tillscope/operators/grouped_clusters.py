"""Fit a separate set of value clusters for each customer group, such as each country.

All groups are fitted in the same passes, regardless of group count or skew. Centroids are stored in
a table with one row per group. Each iteration joins it to the cached feature blocks, computes
partial sums per block and aggregates them by group. Converged groups skip later iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from tillscope.functions.centroids import FIXED_POINT_SCALE, KMeansState, FeatureScaler
from tillscope.operators import kmeans
from tillscope.operators.clusters import CENTROIDS_SCHEMA, ITERATIONS, VALUE_LABELS
from tillscope.operators.joins import StagedTable, broadcast_if_small, join_dimension
from tillscope.operators.ranking import (
    descending_order,
    customer_value_order,
    with_position,
)
from tillscope.operators.rfm import MEASURES
from tillscope.sources.scratch import materialize

_NUM_FEATURES = len(MEASURES)


def _scaled(hundredths: str, axis: int) -> str:
    """Build the SQL for one coordinate of `FeatureScaler.points` from `origins` and `spans`."""
    return f"({hundredths} / {FIXED_POINT_SCALE} - origins[{axis}]) / spans[{axis}]"


def _compute_group_stats(customers: DataFrame, k: int) -> DataFrame:
    """Return an id (`number`), size and min-max scaling per group with at least `k` customers."""
    min_exprs, max_exprs = (
        [f"{agg_func}(double({name}))" for name in MEASURES]
        for agg_func in ("min", "max")
    )
    spans = [
        f"if({high} > {low}, {high} - {low}, 1)"
        for low, high in zip(min_exprs, max_exprs)
    ]
    group_stats = customers.groupBy("peers").agg(
        count("*").alias("size"),
        expr(f"array({', '.join(min_exprs)}) AS origins"),
        expr(f"array({', '.join(spans)}) AS spans"),
    )
    eligible_groups = group_stats.filter(col("size") >= k)
    return materialize(
        eligible_groups.withColumn("number", monotonically_increasing_id())
    )


def _starts(ranked: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """Initialize each group's centroids from customers evenly spaced in its value ranking."""
    seeds = ranked.filter(f"pos % (size div {k}) = 0 AND pos < {k} * (size div {k})")
    sorted_seeds = sort_array(
        collect_list(struct("pos", *kmeans.to_hundredths(MEASURES)))
    )
    point_sql = ", ".join(
        _scaled(f"seed.{name}", axis) for axis, name in enumerate(MEASURES)
    )
    centroids_sql = f"flatten(transform(seeds, seed -> array({point_sql}))) AS centres"
    seeded = (
        seeds.groupBy("number").agg(sorted_seeds.alias("seeds")).join(groups, "number")
    )
    return seeded.selectExpr(
        "number", "origins", "spans", centroids_sql, "true AS moving"
    )


def _compute_block_totals(blocks: DataFrame, fits: DataFrame) -> DataFrame:
    """Compute `KMeansState.totals` for each block using its group's centroids."""

    def compute_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = []
            for row in batch.to_pylist():
                scaler = FeatureScaler(
                    MEASURES, np.array(row["origins"]), np.array(row["spans"])
                )
                fit = KMeansState(
                    scaler, np.reshape(row["centres"], (-1, _NUM_FEATURES))
                )
                totals.append(
                    fit.totals(
                        np.frombuffer(row["block"]).reshape(_NUM_FEATURES, -1)
                    ).ravel()
                )
            totals_array = pa.array(totals, pa.list_(pa.float64()))
            yield batch.drop_columns("block").append_column("totals", totals_array)

    output_schema = fits.withColumn("totals", col("centres")).schema
    return blocks.join(fits, "number").mapInArrow(compute_totals, output_schema)


def _update_centroids(block_totals: DataFrame, k: int) -> DataFrame:
    """Update each group's centroids as in `KMeansState.moved`. Empty clusters are unchanged."""
    sums_sql = ", ".join(
        f"sum(totals[{index}])" for index in range(k * (1 + _NUM_FEATURES))
    )
    group_totals = block_totals.groupBy(
        "number", "origins", "spans", col("centres").alias("before")
    ).agg(expr(f"array({sums_sql}) AS totals"))
    sizes, coordinates = [], []
    for cluster in range(k):
        size, *feature_sums = (
            f"totals[{cluster * (1 + _NUM_FEATURES) + index}]"
            for index in range(1 + _NUM_FEATURES)
        )
        sizes.append(f"bigint({size})")
        for axis, feature_sum in enumerate(feature_sums):
            mean = _scaled(f"{feature_sum} / {size}", axis)
            coordinates.append(
                f"if({size} > 0, {mean}, before[{cluster * _NUM_FEATURES + axis}])"
            )
    centroids_sql, sizes_sql = (
        f"array({', '.join(exprs)})" for exprs in (coordinates, sizes)
    )
    updated = group_totals.selectExpr(
        "*", f"{centroids_sql} AS centres", f"{sizes_sql} AS sizes"
    )
    return updated.withColumn("moving", expr("centres != before")).drop(
        "before", "totals"
    )


def fit_clusters_by_group(
    customers: DataFrame,
    group_col: str,
    labels: Sequence[str] = VALUE_LABELS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return centroids, sizes and labels per `group_col` value, scaling and seeding each separately.

    Null is treated as its own group. Groups with fewer customers than labels are omitted.
    """
    if iterations < 1:
        raise ValueError("k-means needs at least one iteration")
    k = len(labels)
    keyed = customers.select("customer_id", struct(group_col).alias("peers"), *MEASURES)
    groups = _compute_group_stats(keyed, k)
    members = join_dimension(
        keyed, groups.select("peers", "number", "size"), "peers"
    ).drop("peers")
    ranked = with_position(members, customer_value_order(), by=["number"])

    fits = StagedTable(_starts(ranked, groups, k), measure="moving")
    converged_fits = []
    with kmeans.cached_blocks(ranked, MEASURES, group="number") as blocks:
        for remaining in reversed(range(iterations)):
            active_fits = fits.rows.filter("moving").select(
                "number", "origins", "spans", "centres"
            )
            hinted_fits = broadcast_if_small(
                active_fits, fits.total, fits.total * 8 * (k + 2) * _NUM_FEATURES
            )
            fits = StagedTable(
                _update_centroids(_compute_block_totals(blocks.rows, hinted_fits), k),
                measure="moving",
            )
            if not (remaining and fits.total):
                break
            if fits.total < fits.count:
                converged_fits.append(fits.rows.filter("NOT moving"))

    final_fits = reduce(DataFrame.union, converged_fits, fits.rows).select(
        "number", "centres", "sizes"
    )
    exploded = final_fits.join(groups, "number").selectExpr(
        "*", "posexplode(sizes) AS (cluster, members)"
    )
    centroid_exprs = [
        f"centres[cluster * {_NUM_FEATURES} + {axis}]" for axis in range(_NUM_FEATURES)
    ]
    centroids = exploded.selectExpr("peers.*", "cluster", *centroid_exprs, "members")
    value_window = Window.partitionBy(group_col).orderBy(
        descending_order("m_center", "cluster_id")
    )
    label = element_at(lit(list(labels)), row_number().over(value_window))
    return centroids.toDF(group_col, *CENTROIDS_SCHEMA.names[:-1]).withColumn(
        "cluster_label", label
    )
