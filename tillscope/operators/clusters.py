"""Customer value clusters: deterministic k-means on recency, frequency and monetary value.

Initial centroids are customers at evenly spaced positions in the value ranking, so the same input
always gives the same clusters. Fitting makes several passes over the data, so pass customers from
`rfm.materialize_scorable`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillscope.functions.centroids import KMeansState, FeatureScaler
from tillscope.functions.frames import create_small_dataframe
from tillscope.functions.numbers import double_sql, share
from tillscope.operators import kmeans
from tillscope.operators.features import scaled_feature_columns, fit_min_max_scaling
from tillscope.operators.ranking import (
    descending_order,
    customer_value_order,
    with_position,
)
from tillscope.operators.rfm import MEASURES
from tillscope.session import run_concurrently
from tillscope.sources.schemas import DOUBLE, INT, LONG, STRING, build_schema
from tillscope.sources.scratch import materialize

ITERATIONS = 50

# One label per cluster, in descending order of the centroid's monetary value.
VALUE_LABELS = (
    "High Value",
    "Mid-High Value",
    "Mid Value",
    "Low-Mid Value",
    "Low Value",
)

CENTROIDS_SCHEMA = build_schema(
    cluster_id=INT,
    r_center=DOUBLE,
    f_center=DOUBLE,
    m_center=DOUBLE,
    customers=LONG,
    cluster_label=STRING,
)
K_SWEEP_SCHEMA = build_schema(
    k=INT, inertia=DOUBLE, smallest_cluster=LONG, largest_cluster=LONG
)


def _scaled_column_names(scaler: FeatureScaler) -> list[str]:
    return [f"{feature}_scaled" for feature in scaler.features]


def _squared_distance(feature_cols: Sequence[str], centroid: Sequence[float]) -> Column:
    diffs = [
        f"({name} - {double_sql(value)})"
        for name, value in zip(feature_cols, centroid, strict=True)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def assign_labels_by_value(
    state: KMeansState, labels: Sequence[str] = VALUE_LABELS
) -> tuple[str, ...]:
    """Return each cluster id's label, ranking centroids by monetary value descending, then id."""
    monetary = state.centroids[:, state.scaling.features.index("monetary")]
    ranked = zip(np.argsort(-monetary, kind="stable"), labels, strict=True)
    return tuple(label for _, label in sorted(ranked))


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """The feature scaler, centroids and labels needed to assign customers to clusters."""

    scaling: FeatureScaler
    centroids: np.ndarray
    labels: tuple[str, ...]

    @classmethod
    def final(
        cls, state: KMeansState, labels: Sequence[str] = VALUE_LABELS
    ) -> ClusterModel:
        """Build a model for future scoring from the centroids after the last update step."""
        return cls(
            state.scaling, state.centroids, assign_labels_by_value(state, labels)
        )

    @classmethod
    def as_assigned(
        cls, state: KMeansState, labels: Sequence[str] = VALUE_LABELS
    ) -> ClusterModel:
        """Build a model that reproduces the assignment used to compute the final centroids."""
        return cls(
            state.scaling, state.assigned_by, assign_labels_by_value(state, labels)
        )

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> ClusterModel:
        """Deserialise a model from the output of `to_document`."""
        origins = np.array(document["origins"])
        spans = np.array(document["spans"])
        scaler = FeatureScaler(tuple(document["features"]), origins, spans)
        return cls(scaler, np.array(document["centroids"]), tuple(document["labels"]))

    def to_document(self) -> dict[str, Any]:
        """Serialise the model to a dict that round-trips losslessly through JSON."""
        return {
            "features": list(self.scaling.features),
            "origins": self.scaling.origins.tolist(),
            "spans": self.scaling.spans.tolist(),
            "centroids": self.centroids.tolist(),
            "labels": list(self.labels),
        }

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the nearest `cluster_id`, its `cluster_label` and the `squared_distance` to it."""
        feature_cols = _scaled_column_names(self.scaling)
        distances = array(
            *[_squared_distance(feature_cols, centroid) for centroid in self.centroids]
        )
        scaled = customers.select(
            "*", *scaled_feature_columns(self.scaling, feature_cols)
        )
        min_distance = array_min("distances")
        cluster_id = (array_position("distances", min_distance) - 1).cast("int")
        return scaled.withColumn("distances", distances).select(
            *customers.columns,
            cluster_id.alias("cluster_id"),
            get(lit(list(self.labels)), cluster_id).alias("cluster_label"),
            min_distance.alias("squared_distance"),
        )


@dataclass(frozen=True)
class KMeansInit:
    """The initial k-means state and the ids of the customers that seed its centroids."""

    fit: KMeansState
    customer_ids: tuple[str, ...]


def init_evenly_spaced_per_k(
    customers: DataFrame, cluster_counts: Iterable[int]
) -> dict[int, KMeansInit]:
    """Seed centroids at ranks 0, n // k, 2 * (n // k), ... for each k up to the row count n."""
    measures = customers.select("customer_id", *kmeans.to_hundredths(MEASURES))
    ranked, scaler, row_count = run_concurrently(
        customers.sparkSession,
        [
            lambda: with_position(measures, customer_value_order()),
            lambda: fit_min_max_scaling(customers),
            customers.count,
        ],
    )
    ranks_by_k = {
        k: [j * (row_count // k) for j in range(k)]
        for k in cluster_counts
        if 1 <= k <= row_count
    }
    seed_ranks = sorted({rank for ranks in ranks_by_k.values() for rank in ranks})
    seeds_by_rank = {
        row.pos: row for row in ranked.filter(col("pos").isin(seed_ranks)).collect()
    }

    def init_from_seeds(seeds: Sequence[Row]) -> KMeansInit:
        block = np.array([[seed[name] for seed in seeds] for name in MEASURES])
        customer_ids = tuple(seed.customer_id for seed in seeds)
        return KMeansInit(KMeansState(scaler, scaler.points(block).T), customer_ids)

    return {
        k: init_from_seeds([seeds_by_rank[rank] for rank in ranks])
        for k, ranks in ranks_by_k.items()
    }


def init_evenly_spaced(customers: DataFrame, k: int = len(VALUE_LABELS)) -> KMeansInit:
    """Initialise `k` centroids, raising `ValueError` if there are fewer than `k` customers."""
    inits = init_evenly_spaced_per_k(customers, [k])
    if k not in inits:
        raise ValueError(f"{k} clusters need at least {k} customers")
    return inits[k]


def fit_from_init(
    customers: DataFrame, start: KMeansState, iterations: int = ITERATIONS
) -> KMeansState:
    """Run k-means on the customers using the scaler and initial centroids in `start`."""
    with kmeans.cached_blocks(customers, start.scaling.features) as blocks:
        return kmeans.iterate(blocks, [start], iterations)[0]


def fit_value_clusters(
    customers: DataFrame, k: int = len(VALUE_LABELS), iterations: int = ITERATIONS
) -> KMeansState:
    """Min-max scale the RFM measures and fit `k` clusters seeded from evenly spaced customers."""
    return fit_from_init(customers, init_evenly_spaced(customers, k).fit, iterations)


def fit_value_model(
    customers: DataFrame,
    labels: Sequence[str] = VALUE_LABELS,
    iterations: int = ITERATIONS,
) -> ClusterModel:
    """Fit one cluster per label and return a model that reproduces the training assignments."""
    return ClusterModel.as_assigned(
        fit_value_clusters(customers, len(labels), iterations), labels
    )


def build_centroid_rows(
    state: KMeansState, labels: Sequence[str] = VALUE_LABELS
) -> list[tuple[Any, ...]]:
    """Convert a fitted k-means state to rows matching `CENTROIDS_SCHEMA`."""
    cluster_labels = assign_labels_by_value(state, labels)
    return [
        (
            cluster_id,
            *centroid,
            int(state.sizes[cluster_id]),
            cluster_labels[cluster_id],
        )
        for cluster_id, centroid in enumerate(state.centroids.tolist())
    ]


def sweep_cluster_counts(
    customers: DataFrame,
    cluster_counts: Iterable[int] = range(2, 9),
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute inertia and min/max cluster size for each feasible k. All fits share data passes."""
    inits = init_evenly_spaced_per_k(customers, cluster_counts)
    with kmeans.cached_blocks(customers, MEASURES) as blocks:
        states = kmeans.iterate(
            blocks, [init.fit for init in inits.values()], iterations
        )
        inertias = kmeans.compute_inertias(blocks, states)
    rows = [
        (k, inertia, int(state.sizes.min()), int(state.sizes.max()))
        for k, inertia, state in zip(inits, inertias, states, strict=True)
    ]
    return create_small_dataframe(customers.sparkSession, rows, K_SWEEP_SCHEMA)


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Aggregate customer count and revenue per cluster label, sorted by revenue descending."""
    return (
        clustered.groupBy(col("cluster_label").alias("cluster"))
        .agg(count("*").alias("count"), F.sum("monetary").alias("revenue"))
        .orderBy(descending_order("revenue", "cluster"))
    )


def segment_crosstab(clustered: DataFrame) -> DataFrame:
    """Aggregate customers and revenue by segment and cluster, with the customer share of each."""
    crosstab = clustered.groupBy("segment", "cluster_label").agg(
        count("*").alias("customers"), F.sum("monetary").alias("revenue")
    )

    def share_of(column: str) -> Column:
        return share("customers", F.sum("customers").over(Window.partitionBy(column)))

    return crosstab.withColumns(
        {
            "share_of_segment": share_of("segment"),
            "share_of_cluster": share_of("cluster_label"),
        }
    )


def compute_silhouette_scores(clustered: DataFrame, scaler: FeatureScaler) -> DataFrame:
    """Compute each cluster's exact mean silhouette score using squared Euclidean distance.

    A point's mean squared distance to a cluster equals its squared distance to the centroid plus
    the cluster's variance, so two passes are enough and no pairwise comparison is needed.
    """
    feature_cols = _scaled_column_names(scaler)
    scaled = clustered.select(
        "cluster_id", "cluster_label", *scaled_feature_columns(scaler, feature_cols)
    )
    points = materialize(scaled)
    cluster_stats = points.groupBy("cluster_id").agg(
        count("*").alias("size"),
        array(*map(avg, feature_cols)).alias("centre"),
        array(*map(var_pop, feature_cols)).alias("variances"),
    )
    intra_distance = nearest_distance = lit(None).cast("double")
    for stats in cluster_stats.collect():
        is_member = col("cluster_id") == stats.cluster_id
        distance = _squared_distance(feature_cols, stats.centre) + sum(stats.variances)
        nearest_distance = least(nearest_distance, when(~is_member, distance))
        if stats.size > 1:
            intra_distance = when(
                is_member, distance * stats.size / (stats.size - 1)
            ).otherwise(intra_distance)
    # Null for a singleton cluster, a single cluster overall, or all-zero distances. Nulls score 0.
    silhouette = try_divide(col("others") - col("own"), greatest("own", "others"))
    return (
        points.withColumns({"own": intra_distance, "others": nearest_distance})
        .groupBy("cluster_id", "cluster_label")
        .agg(
            count("*").alias("customers"),
            avg(zeroifnull(silhouette)).alias("mean_silhouette"),
        )
    )
