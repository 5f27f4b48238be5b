"""Incrementally update customer value clusters from the transaction feed without refitting.

This is MacQueen's sequential k-means, extended to handle updates to existing customers. Each
customer affected by a batch is removed from their cluster, has their metrics recomputed and is
assigned to the nearest cluster; all other assignments are unchanged. Each centroid is always the
exact mean of its members, so it shifts slightly with every batch.

The initial fit uses the lines and registered customers stored at fit time. After that, the latest
version of every line is counted regardless of its date, and a correction retracts the previous
version. The job keeps its own copy of the required line columns, so it is independent of merges
into the fact table. Recency stays relative to the original as-of date, which offsets all customers
equally and does not affect distances.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    datediff,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from tillscope.functions.centroids import KMeansState
from tillscope.functions.frames import create_small_dataframe
from tillscope.operators import clusters, kmeans, rfm
from tillscope.operators.changes import compute_changed_totals
from tillscope.operators.clusters import ClusterModel
from tillscope.operators.joins import semi_join
from tillscope.plans.merging import get_replaced_rows, upsert, select_winning_messages
from tillscope.sources import tables
from tillscope.sources.files import VersionedJsonLog
from tillscope.sources.schemas import (
    CUSTOMER_TOTALS,
    DOUBLE,
    INT,
    LONG,
    MESSAGE,
    STRING,
    build_schema,
)
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Change, Store, Table
from tillscope.streaming.runner import Changes, build_idempotent_writer

LINES = tables.define_line_versions_table("cluster_lines", rfm.LINE_COLUMNS)
# One row per registered customer. Only buyers have a cluster.
MEMBERS = Table(
    "cluster_members", build_schema(CUSTOMER_TOTALS, recency_days=INT, cluster_id=INT)
)
# One row per cluster, holding its running totals and its centroid.
CENTRES = Table(
    "cluster_centres",
    build_schema(cluster_id=INT, totals=ArrayType(DOUBLE), centroid=ArrayType(DOUBLE)),
)

DRIFT = build_schema(
    clusters.CENTROIDS_SCHEMA, fitted_label=STRING, fitted_customers=LONG, drift=DOUBLE
)


def _get_model_log(store: Store) -> VersionedJsonLog:
    return VersionedJsonLog(store.spark, f"{store.root}/_tracked_clusters")


def _read_centroids(store: Store) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(store.read(CENTRES).collect())
    return np.array([row.totals for row in rows]), np.array(
        [row.centroid for row in rows]
    )


def _build_centroids_change(
    store: Store, totals: np.ndarray, centroids: np.ndarray
) -> Change:
    rows = zip(range(len(totals)), totals.tolist(), centroids.tolist(), strict=True)
    return CENTRES.replace(create_small_dataframe(store.spark, rows, CENTRES.schema))


def _is_buyer() -> Column:
    return (col("frequency") > 0) & col("recency_days").isNotNull()


def _with_recency(totals: DataFrame, as_of: date) -> DataFrame:
    return totals.withColumn("recency_days", datediff(lit(as_of), "last_purchase_date"))


def _assign_buyer_clusters(members: DataFrame, model: ClusterModel) -> DataFrame:
    return model.assign(members).withColumn(
        "cluster_id", when(_is_buyer(), col("cluster_id"))
    )


def start_tracking(
    store: Store, lines: DataFrame, customers: DataFrame, as_of: date
) -> None:
    """Fit the value clusters on the stored lines and initialise the state for `track_clusters`."""
    totals = customers.select("customer_id").join(
        rfm.customer_totals(lines), "customer_id", "left"
    )
    members = materialize(_with_recency(totals.fillna(0, rfm.ADDITIVE_COLUMNS), as_of))
    fit = clusters.fit_value_clusters(members.filter(_is_buyer()))
    assigned_members = _assign_buyer_clusters(members, ClusterModel.as_assigned(fit))
    cluster_totals = kmeans.compute_cluster_totals(
        assigned_members, rfm.MEASURES, len(fit.centroids)
    )
    null_message_columns = {
        field.name: lit(None).cast(field.dataType) for field in MESSAGE
    }
    staged = store.stage(
        MEMBERS.replace(assigned_members),
        LINES.replace(lines.withColumns(null_message_columns)),
        _build_centroids_change(store, cluster_totals, fit.centroids),
    )
    metadata = {"as_of": as_of.isoformat(), "sizes": fit.sizes.tolist()}
    _get_model_log(store).save(ClusterModel.final(fit).to_document() | metadata)
    store.publish(staged)


def track_clusters(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Update the clusters fitted by `start_tracking` with each batch of the transaction feed."""
    document = _get_model_log(store).load()
    fitted_model = ClusterModel.from_document(document)
    as_of = date.fromisoformat(document["as_of"])
    membership = struct(*rfm.MEASURES, "cluster_id")

    def build_changes(batch: DataFrame) -> Changes:
        latest_messages = select_winning_messages(
            store, LINES, batch, recall=rfm.LINE_COLUMNS
        )
        customer_ids = explode(array("customer_id", "replaced.customer_id"))
        affected_customers = latest_messages.select(customer_ids.alias("customer_id"))
        members = materialize(
            semi_join(store.read_located(MEMBERS), affected_customers, "customer_id")
        )
        updated_totals = compute_changed_totals(
            members,
            store.read(LINES),
            get_replaced_rows(latest_messages),
            latest_messages,
        )
        previous_members = members.select(
            "customer_id", "stored_in", membership.alias("before")
        )
        cluster_totals, centroids = _read_centroids(store)
        current_model = ClusterModel(
            fitted_model.scaling, centroids, fitted_model.labels
        )
        updated_members = materialize(
            _assign_buyer_clusters(
                _with_recency(
                    updated_totals.join(previous_members, "customer_id"), as_of
                ),
                current_model,
            )
        )

        membership_by_sign = create_map(lit(-1), "before", lit(1), membership)
        deltas = updated_members.select(explode(membership_by_sign)).select(
            "key", "value.*"
        )
        cluster_totals += kmeans.compute_cluster_totals(
            deltas, rfm.MEASURES, len(centroids), weight=col("key")
        )
        return [
            upsert(store, LINES, latest_messages),
            upsert(store, MEMBERS, updated_members),
            _build_centroids_change(
                store,
                cluster_totals,
                KMeansState(fitted_model.scaling, centroids)
                .moved(cluster_totals)
                .centroids,
            ),
        ]

    return build_idempotent_writer(
        feed.select(LINES.schema.names), store, "track_clusters", build_changes
    )


def remove_customers_from_centroids(store: Store, customers: DataFrame) -> Change:
    """Return a change that updates each centroid to its members' mean, excluding `customers`."""
    totals, centroids = _read_centroids(store)
    removed_members = semi_join(store.read(MEMBERS), customers, "customer_id")
    totals -= kmeans.compute_cluster_totals(
        removed_members, rfm.MEASURES, len(centroids)
    )
    scaling = ClusterModel.from_document(_get_model_log(store).load()).scaling
    return _build_centroids_change(
        store, totals, KMeansState(scaling, centroids).moved(totals).centroids
    )


def cluster_drift(store: Store) -> DataFrame:
    """Return the current clusters with each centroid's distance from its fitted position."""
    document = _get_model_log(store).load()
    fitted_model = ClusterModel.from_document(document)
    totals, centroids = _read_centroids(store)
    current_rows = clusters.build_centroid_rows(
        KMeansState(fitted_model.scaling, centroids).moved(totals)
    )
    drifts = np.linalg.norm(centroids - fitted_model.centroids, axis=1).tolist()
    drift_rows = zip(
        current_rows, fitted_model.labels, document["sizes"], drifts, strict=True
    )
    return create_small_dataframe(
        store.spark, [(*row, *rest) for row, *rest in drift_rows], DRIFT
    )
