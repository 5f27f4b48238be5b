"""Compute the connected components of a graph from an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillscope.operators.joins import StagedTable
from tillscope.sources.scratch import materialize

# Above this many unconverged edge endpoints per node, deduplicating edges is worth the shuffle.
DENSE_DEGREE = 4


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )


def components(edges: DataFrame) -> StagedTable:
    """Map each non-root node `id` in the edges `a, b` to `root`, the smallest id in its component.

    In each iteration, every node takes its smallest neighbour as its parent. Parent edges are then
    redirected to grandparents (pointer jumping) and all other edges to their endpoints' parents,
    until every component is a star. The edge count never grows, and a path of n nodes converges in
    about log n iterations. Dense graphs produce duplicate edges, which are removed; a forest
    produces none and skips that shuffle.
    """
    edges = materialize(_orient_edges(edges))
    while True:
        adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (id, other)")
        unconverged_degree = expr(
            "if(max(other) > min(other), count(*), 0) AS unsettled"
        )
        nodes = adjacency.groupBy("id").agg(
            expr("min(other) AS root"), unconverged_degree
        )
        parents = StagedTable(nodes.filter("root < id"), measure="unsettled")
        if not parents.total:
            return parents
        for endpoint in ("high", "low"):
            parent_lookup = parents.for_join(
                f"id AS {endpoint}", f"root AS above_{endpoint}"
            )
            edges = edges.join(parent_lookup, endpoint, "left")
        new_endpoints = (
            "if(low = above_high, high, above_high) AS a",
            "coalesce(above_low, low) AS b",
        )
        edges = _orient_edges(edges.selectExpr(*new_endpoints))
        is_dense = parents.total > DENSE_DEGREE * parents.count
        edges = materialize(edges.distinct() if is_dense else edges)


def find_local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of `0..count-1`; edges must fit in one task."""
    roots = np.arange(count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots
