from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.corpus import table
from tests.rows import collect_by_key
from tillscope.llm import components as graphs

NODES = np.random.default_rng(0).permutation(24).tolist()


@pytest.fixture
def edge_counts(monkeypatch):
    """Record the number of edges materialized at each step."""
    counts = []

    def materialize_spy(edges, original=graphs.materialize):
        materialized_df = original(edges)
        counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return counts


def get_component_roots(spark, edges):
    return collect_by_key(
        graphs.components(table(spark, edges, "a long, b long")).rows, "root"
    )


def test_chain_with_duplicate_edges_and_self_loops_converges_without_edge_growth(
    spark, edge_counts
):
    edges = [*pairwise(NODES), *pairwise(NODES[5::-1]), (3, 3), (99, 99)]
    assert get_component_roots(spark, edges) == dict.fromkeys(range(1, len(NODES)), 0)
    assert edge_counts == sorted(edge_counts, reverse=True)


def test_clique_reduces_to_star_in_one_step(spark, edge_counts):
    assert get_component_roots(spark, combinations(NODES, 2)) == dict.fromkeys(
        range(1, len(NODES)), 0
    )
    assert edge_counts[1:] == [len(NODES) - 1]
