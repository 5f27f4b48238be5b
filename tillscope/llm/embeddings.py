"""Detect near-duplicate vectors using sorted projection passes.

Exact duplicates are removed first. `projections` finds candidate pairs among the rest, which are
verified in double precision and unioned across passes; `crowds` counts links in dense groups.
The search shuffles only keys and sketches, regardless of dimensionality, and full vectors are
fetched only for candidates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillscope.llm.batches import Columns, map_batches, matrix_to_list_array
from tillscope.llm.collisions import find_exact_duplicates
from tillscope.llm.components import components
from tillscope.llm.crowds import inner_product, find_dense_group_links
from tillscope.llm.projections import (
    NeighbourSearchResult,
    ProjectionScheme,
    search,
    iter_unit_vectors,
)
from tillscope.llm.tables import deduplicate_by_id
from tillscope.operators.joins import StagedTable
from tillscope.sources.scratch import materialize

TILE_SIZE = 1024


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for indices, unit_vectors in iter_unit_vectors(batch["embedding"]):
            digests = [
                hashlib.blake2b(vector, digest_size=16).digest()
                for vector in unit_vectors
            ]
            yield batch["id"].take(indices), digests


def _with_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for indices, unit_vectors in iter_unit_vectors(batch["embedding"]):
            yield *batch.drop_columns("embedding").take(
                indices
            ).columns, matrix_to_list_array(unit_vectors)


def _get_candidate_vectors(
    rows: DataFrame, candidate_ids: DataFrame, duplicates: StagedTable
) -> DataFrame:
    """Fetch each candidate's `unit` vector, number of `copies` and dense group (`crowd`), if any."""
    duplicate_roots = duplicates.rows.selectExpr("root AS id", "true AS copied")
    agg_exprs = (
        "count(copied) + 1 AS copies",
        "max(root) AS root",
        "count(*) > count(copied) wanted",
    )
    id_stats = (
        candidate_ids.unionByName(duplicate_roots, True)
        .groupBy("id")
        .agg(*map(expr, agg_exprs))
    )
    candidates = (
        StagedTable(id_stats.filter("wanted").drop("wanted"))
        .for_join()
        .join(rows, "id")
    )
    unit_vectors = map_batches(
        candidates,
        _with_unit_vectors,
        "id long, copies long, root long, unit array<double>",
    )
    group_id_expr = "nvl2(root, xxhash64(root, size(unit)), NULL) AS crowd"
    return materialize(unit_vectors.selectExpr("id", "copies", "unit", group_id_expr))


def _verify_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that meet `threshold`, in both directions, except those within one dense group."""
    for side in ("a", "b"):
        pairs = pairs.join(
            vectors.selectExpr(f"id AS {side}", f"struct(*) AS at_{side}"), side
        )
    cross_group_pairs = pairs.filter("(at_a.crowd = at_b.crowd) IS NOT TRUE")
    verified = cross_group_pairs.filter(
        inner_product("at_a.unit", "at_b.unit") >= threshold
    )
    return verified.selectExpr(
        "stack(2, a, b, at_b.copies, b, a, at_a.copies) AS (id, other, links)"
    )


def _links(
    rows: DataFrame,
    neighbours: NeighbourSearchResult,
    duplicates: StagedTable,
    threshold: float,
    tile_side: int,
) -> DataFrame:
    candidate_ids = neighbours.pairs.selectExpr(
        "explode(array(a, b)) AS id", "bigint(NULL) AS root"
    )
    if neighbours.ties.isEmpty():
        return _verify_pairs(
            neighbours.pairs,
            _get_candidate_vectors(rows, candidate_ids, duplicates),
            threshold,
        )
    group_members = components(neighbours.ties).rows.selectExpr(
        "explode(array(id, root))", "root"
    )
    vectors = _get_candidate_vectors(
        rows, candidate_ids.union(group_members), duplicates
    )
    group_links = find_dense_group_links(
        vectors.dropna(subset="crowd"), threshold, tile_side
    )
    return _verify_pairs(neighbours.pairs, vectors, threshold).union(group_links)


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 128,
    miss: float = 1e-4,
    seed: int = 0,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for each `vec_id`.

    Vectors are linked if their cosine similarity is at least `threshold`. Each component is
    identified by its smallest id, which is the one kept. The false negative rate is about `miss`
    at the threshold and much lower for closer pairs. An `embedding` that is null, empty or zero,
    or has a null or non-finite value, has no links, and vectors of different lengths are never
    linked. Rows are deduplicated by `vec_id`, null ids are dropped, and other columns are ignored.
    Empty input produces an empty result.
    """
    if not (0 < threshold < 1 and 0 < miss < 1 and window >= 1):
        raise ValueError(
            "need a threshold and a miss rate between 0 and 1, and a window"
        )
    rows = deduplicate_by_id(
        embeddings.selectExpr("bigint(vec_id) AS id", "embedding"), "id"
    )
    digests = StagedTable(map_batches(rows, _compute_digests, "id long, digest binary"))
    duplicates = find_exact_duplicates(digests.rows)
    links = duplicates.rows.selectExpr("root AS id", "root AS other", "1L AS links")
    if digests.count:
        is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
        distinct = rows.join(duplicates.for_join("id"), "id", "left_anti").filter(
            is_valid
        )
        neighbours = search(
            distinct,
            digests.count - duplicates.count,
            ProjectionScheme(threshold, window, miss, seed),
        )
        links = materialize(
            links.union(_links(rows, neighbours, duplicates, threshold, tile_side))
        )

    roots = components(links.selectExpr("id AS a", "other AS b")).for_join("id", "root")
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    node_stats = StagedTable(degrees.join(roots, "id", "left")).for_join(
        "id AS first", "links", "root"
    )
    id_mapping = rows.select("id").join(duplicates.for_join(), "id", "left")
    with_stats = id_mapping.selectExpr("id", "coalesce(root, id) AS first").join(
        node_stats, "first", "left"
    )
    return with_stats.selectExpr(
        "id AS vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root, first) AS component_id",
        "coalesce(root, first) = id AS kept",
    )
