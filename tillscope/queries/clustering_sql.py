"""DuckDB reference queries for `clustering`, with k-means implemented as a recursive CTE."""

from __future__ import annotations

from tillscope.queries.cycle_sql import (
    BUYERS,
    REFRESHED_BUYERS,
    SEGMENTED_BUYERS,
    exact_sum,
)
from tillscope.queries.segmentation_sql import RFM_SCORES

# Cluster labels in descending order of the centroid's monetary value.
_CLUSTER_LABELS = [
    "High Value",
    "Mid-High Value",
    "Mid Value",
    "Low-Mid Value",
    "Low Value",
]

_AXIS_FEATURES = {"x": "recency_days", "y": "frequency", "z": "monetary"}
_SQUARED_DISTANCE = " + ".join(
    f"(p.{axis} - c.{axis}) * (p.{axis} - c.{axis})" for axis in _AXIS_FEATURES
)


def _scaled_points_sql(customers_sql: str, fit: str = "0") -> str:
    """Build SQL that min-max scales the RFM features to `x`, `y`, `z`, partitioned by `fit`."""
    scaled_columns = ", ".join(
        f"coalesce(({name} - min({name}) OVER peers)"
        f" / nullif(max({name}) OVER peers - min({name}) OVER peers, 0), 0)::DOUBLE AS {axis}"
        for axis, name in _AXIS_FEATURES.items()
    )
    return f"""
        SELECT {fit} AS fit, customer_id, monetary, {scaled_columns}
        FROM ({customers_sql}) WINDOW peers AS (PARTITION BY {fit})
    """


def _initial_centroids_sql(k: str = "5") -> str:
    return f"""
        SELECT fit, (pos // stride)::INTEGER AS cluster_id, x, y, z, customer_id
        FROM (SELECT *, nullif(count(*) OVER (PARTITION BY fit) // {k}, 0) AS stride,
                     row_number() OVER (PARTITION BY fit ORDER BY monetary DESC, customer_id) - 1
                         AS pos
              FROM points)
        WHERE pos % stride = 0 AND pos // stride < {k}
    """


def _kmeans_sql(points_sql: str, seeds_sql: str, result_sql: str) -> str:
    """Build a k-means query that ends with `result_sql`.

    `result_sql` can use the CTEs `points`, `seeds`, `members` (last assignments) and `centroids`
    (final centroids).
    """
    return f"""
        WITH RECURSIVE points AS MATERIALIZED ({points_sql}), seeds AS ({seeds_sql}),
        moves AS (
            SELECT fit, 0 AS step, cluster_id, x, y, z FROM seeds
            UNION ALL
            SELECT c.fit, c.step + 1, c.cluster_id,
                   coalesce(avg(p.x), c.x), coalesce(avg(p.y), c.y), coalesce(avg(p.z), c.z)
            FROM moves c LEFT JOIN (
                SELECT p.*, c.cluster_id FROM points p JOIN moves c ON p.fit = c.fit
                QUALIFY row_number() OVER (
                    PARTITION BY p.fit, customer_id ORDER BY {_SQUARED_DISTANCE}, c.cluster_id) = 1
            ) p ON p.fit = c.fit AND p.cluster_id = c.cluster_id
            WHERE c.step < 50 GROUP BY c.fit, c.step, c.cluster_id, c.x, c.y, c.z
        ), members AS (
            SELECT p.*, c.cluster_id FROM points p JOIN moves c ON p.fit = c.fit AND step = 49
            QUALIFY row_number() OVER (
                PARTITION BY p.fit, customer_id ORDER BY {_SQUARED_DISTANCE}, c.cluster_id) = 1
        ), centroids AS (
            SELECT c.*, coalesce(size, 0) AS customers,
                   {_CLUSTER_LABELS}[
                       row_number() OVER (PARTITION BY fit ORDER BY z DESC, cluster_id)
                   ] AS cluster_label
            FROM moves c
            LEFT JOIN (SELECT fit, cluster_id, count(*) AS size FROM members GROUP BY 1, 2)
                USING (fit, cluster_id)
            WHERE step = 50
        )
        {result_sql}
    """


def _value_clusters_sql(result_sql: str) -> str:
    return _kmeans_sql(_scaled_points_sql(BUYERS), _initial_centroids_sql(), result_sql)


_CENTROID_COLUMNS = (
    "c.x AS r_center, c.y AS f_center, c.z AS m_center, customers, c.cluster_label"
)
_MEMBER_CENTROID_JOIN = "members p JOIN centroids c USING (fit, cluster_id)"

RFM_POINTS = f"SELECT customer_id, x AS r_norm, y AS f_norm, z AS m_norm FROM ({_scaled_points_sql(BUYERS)})"

KMEANS_CENTROIDS = _value_clusters_sql(f"""
    SELECT cluster_id, customer_id AS seed_customer_id, {_CENTROID_COLUMNS}
    FROM centroids c JOIN seeds USING (cluster_id)
""")

CUSTOMER_CLUSTERS = _value_clusters_sql(
    f"SELECT customer_id, cluster_id, cluster_label FROM {_MEMBER_CENTROID_JOIN}"
)

SCORED_CUSTOMERS = f"""
    SELECT * FROM ({BUYERS}) JOIN ({RFM_SCORES}) USING (customer_id)
    JOIN (SELECT customer_id, segment FROM ({SEGMENTED_BUYERS})) USING (customer_id)
    JOIN ({CUSTOMER_CLUSTERS}) USING (customer_id)
"""

CLUSTER_SUMMARY = _value_clusters_sql(f"""
    SELECT cluster_label AS cluster, count(*) AS count, {exact_sum("monetary")}::DOUBLE AS revenue
    FROM {_MEMBER_CENTROID_JOIN} GROUP BY 1 ORDER BY 3 DESC, 1
""")

SEGMENT_CLUSTER_CROSSTAB = f"""
    SELECT segment, cluster_label, count(*) AS customers,
           {exact_sum("monetary")}::DOUBLE AS revenue,
           count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share_of_segment,
           count(*) / sum(count(*)) OVER (PARTITION BY cluster_label) AS share_of_cluster
    FROM ({SEGMENTED_BUYERS}) JOIN ({CUSTOMER_CLUSTERS}) USING (customer_id) GROUP BY 1, 2
"""

CLUSTER_SILHOUETTE = _value_clusters_sql(f"""
    SELECT cluster_id, cluster_label, customers,
           avg(if(a IS NULL OR b IS NULL OR greatest(a, b) = 0, 0, (b - a) / greatest(a, b)))
               AS mean_silhouette
    FROM (SELECT cluster_id, min(distance) FILTER (other = cluster_id) AS a,
                 min(distance) FILTER (other <> cluster_id) AS b
          FROM (SELECT p.customer_id, p.cluster_id, c.cluster_id AS other,
                       avg({_SQUARED_DISTANCE}) FILTER (p.customer_id <> c.customer_id) AS distance
                FROM members p JOIN members c USING (fit) GROUP BY 1, 2, 3)
          GROUP BY customer_id, cluster_id)
    JOIN centroids USING (cluster_id) GROUP BY 1, 2, 3
""")

KMEANS_K_SWEEP = _kmeans_sql(
    _scaled_points_sql(
        f"SELECT *, unnest(range(2, 9))::INTEGER AS k FROM ({BUYERS})", fit="k"
    ),
    _initial_centroids_sql(k="fit"),
    f"""
    SELECT fit AS k, sum({_SQUARED_DISTANCE}) AS inertia, smallest_cluster, largest_cluster
    FROM {_MEMBER_CENTROID_JOIN}
    JOIN (SELECT fit, min(customers) AS smallest_cluster, max(customers) AS largest_cluster
          FROM centroids GROUP BY fit) USING (fit)
    GROUP BY 1, 3, 4
    """,
)

COUNTRY_CLUSTERS = _kmeans_sql(
    _scaled_points_sql(BUYERS, fit="coalesce('=' || country, '')"),
    _initial_centroids_sql(),
    f"SELECT nullif(fit, '')[2:] AS country, cluster_id, {_CENTROID_COLUMNS} FROM centroids c",
)

_SAVED_MODEL = _value_clusters_sql(
    "SELECT fit, cluster_id, x, y, z, cluster_label FROM centroids"
)

_SAVED_SCALING_COLUMNS = ", ".join(
    f"({name} - (SELECT min({name}) FROM frozen))"
    f" / (SELECT coalesce(nullif(max({name}) - min({name}), 0), 1) FROM frozen) AS {axis}"
    for axis, name in _AXIS_FEATURES.items()
)

_REFRESHED_POINTS = f"""
    WITH frozen AS ({BUYERS})
    SELECT 0 AS fit, customer_id, monetary, {_SAVED_SCALING_COLUMNS} FROM ({REFRESHED_BUYERS})
"""

ASSIGN_WITH_SAVED_MODEL = f"""
    SELECT customer_id, cluster_id, cluster_label, {_SQUARED_DISTANCE} AS squared_distance
    FROM ({_REFRESHED_POINTS}) p JOIN ({_SAVED_MODEL}) c USING (fit)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY squared_distance, cluster_id) = 1
"""

KMEANS_WARM_START = _kmeans_sql(
    _REFRESHED_POINTS,
    f"SELECT * FROM ({_SAVED_MODEL})",
    f"""
    SELECT cluster_id, {_CENTROID_COLUMNS}, seeds.cluster_label AS previous_label
    FROM centroids c JOIN seeds USING (cluster_id)
    """,
)
