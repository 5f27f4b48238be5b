"""Hard negative mining using a secondary sort.

A pair's anchor, descending score and id are packed into one binary key. One shuffle partitions the
keys by anchor and sorts them, and an iterator scans each anchor's scores in descending order: a
positive opens a score window, and a negative is emitted for every open window that it falls in.
Only the windows are held in memory.

Scores are computed on a grid, where each cell crosses a bounded block of anchors with a bounded
block of rows. A cell emits only its local top-k pairs per window, so the sort gets a few dozen keys
per anchor and cell, however many rows tie. A first pass over the grid finds the positives.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, row_number, size

from tillscope.llm.batches import (
    Columns,
    to_binary_array,
    from_lists,
    map_batches,
    find_run_offsets,
    align_batches_to_groups,
)
from tillscope.llm.integer_vectors import (
    exact_inner_products,
    is_quantisable,
    quantise_embeddings,
)
from tillscope.llm.tables import deduplicate_by_id
from tillscope.session import get_shuffle_partitions
from tillscope.sources.scratch import materialize

# Approximate number of vector components per side of a cell, and of scores in memory at a time.
BLOCK_VALUES = 2**22
SCORES_AT_ONCE = 2**20

MINED = """anchor_id long, positive_id long, rank int, negative_id long, positive_score long,
    negative_score long"""

# Unsigned and big-endian, so that byte order matches numeric order. Positives sort first on ties.
_KEY = np.dtype(
    [("anchor", ">u8"), ("falling_score", ">u8"), ("negative", "u1"), ("id", ">u8")]
)
_KEY_FIELDS = struct.Struct(">QQBQ")
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def _pack_sort_keys(
    anchor_ids: np.ndarray,
    scores: np.ndarray,
    is_negative: bool,
    candidate_ids: np.ndarray,
) -> pa.Array:
    keys = np.empty(len(candidate_ids), _KEY)
    keys["negative"] = is_negative
    for name, values in (
        ("anchor", anchor_ids),
        ("falling_score", ~scores),
        ("id", candidate_ids),
    ):
        keys[name] = (values ^ _LOWEST).view(np.uint64)
    return to_binary_array(
        _KEY.itemsize * np.arange(len(candidate_ids) + 1), keys.view(np.uint8)
    )


def _unpack_sort_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor_id, inverted_score, is_negative, candidate_id = _KEY_FIELDS.unpack(key)
    return (
        anchor_id + _LOWEST,
        _HIGHEST - inverted_score,
        bool(is_negative),
        candidate_id + _LOWEST,
    )


def _anchor_hash(key: bytes) -> int:
    return zlib.crc32(key[:8])


def _top_k_below_ceilings(
    scores: np.ndarray, eligible: np.ndarray, ceilings: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each anchor's top `count` eligible scores at or below each ceiling."""
    min_ceilings = ceilings.min(axis=1, keepdims=True)
    max_ceilings = ceilings.max(axis=1, keepdims=True)
    masked_scores = np.where(eligible & (scores <= min_ceilings), scores, _LOWEST)
    kth = max(scores.shape[1] - count, 0)
    floors = np.partition(masked_scores, kth, axis=1)[:, [kth]]
    anchors, rows = np.nonzero(eligible & (scores >= floors) & (scores <= max_ceilings))

    rows = rows[np.lexsort((~scores[anchors, rows], anchors))]
    within_ceiling = scores[anchors, rows, None] <= ceilings[anchors]
    preceding_counts = np.cumsum(within_ceiling, axis=0) - within_ceiling
    is_top_k = (
        within_ceiling
        & (preceding_counts - preceding_counts[anchors.searchsorted(anchors)] < count)
    ).any(axis=1)
    return anchors[is_top_k], rows[is_top_k]


@dataclass(frozen=True)
class _BlockGrid:
    """A blocked cross join with `anchor_blocks` by `row_blocks` cells."""

    anchor_blocks: int
    row_blocks: int
    width: int
    scale: int

    def _in_cell(
        self, cell: pa.RecordBatch, is_negative: bool, count: int
    ) -> Iterator[Columns]:
        ids = cell["id"].to_numpy()
        num_candidates = cell["ceilings"].null_count
        labels = cell["label"].dictionary_encode().indices.to_numpy()
        vectors = quantise_embeddings(cell["embedding"], self.scale, self.width)
        bounds, ceiling_values = from_lists(cell["ceilings"])
        window_indices = np.arange(np.diff(bounds).max())
        chunk_size = SCORES_AT_ONCE // max(num_candidates, 1) + 1
        for start in range(
            num_candidates, len(cell) if num_candidates else 0, chunk_size
        ):
            anchor_chunk = np.arange(start, min(start + chunk_size, len(cell)))
            ceilings = ceiling_values[
                np.minimum(
                    bounds[anchor_chunk, None] + window_indices,
                    bounds[anchor_chunk + 1, None] - 1,
                )
            ]
            scores = exact_inner_products(
                vectors[anchor_chunk], vectors[:num_candidates]
            )
            same_label = labels[anchor_chunk, None] == labels[:num_candidates]
            eligible = (
                ~same_label
                if is_negative
                else same_label & (ids[anchor_chunk, None] != ids[:num_candidates])
            )
            anchors, rows = _top_k_below_ceilings(scores, eligible, ceilings, count)
            pairs = ids[anchor_chunk[anchors]], scores[anchors, rows]
            yield *pairs, _pack_sort_keys(*pairs, is_negative, ids[rows])

    def leading(
        self, anchors: DataFrame, rows: DataFrame, is_negative: bool, count: int
    ) -> DataFrame:
        """Return the anchor `id`, `score` and sort `key` of the top-scoring pairs in each cell."""

        def score_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in align_batches_to_groups(batches, "cell"):
                for start, end in pairwise(find_run_offsets(batch["cell"].to_numpy())):
                    yield from self._in_cell(
                        batch.slice(start, end - start), is_negative, count
                    )

        def replicate_to_cells(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            replica_col: str,
            num_replicas: int,
        ) -> DataFrame:
            replica_expr = f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}"
            return df.selectExpr(
                "*", f"pmod(xxhash64(id), {num_blocks}) AS {block_col}", replica_expr
            )

        anchor_axis = ("down", self.anchor_blocks)
        row_axis = ("across", self.row_blocks)
        replicated = replicate_to_cells(anchors, *anchor_axis, *row_axis).unionByName(
            replicate_to_cells(rows, *row_axis, *anchor_axis), True
        )
        cell_assignments = replicated.withColumn(
            "cell", col("down") * self.row_blocks + col("across")
        )
        num_partitions = min(
            self.anchor_blocks * self.row_blocks,
            get_shuffle_partitions(rows.sparkSession),
        )
        cells = cell_assignments.repartitionById(
            num_partitions, (col("cell") % num_partitions).cast("int")
        )
        sorted_cells = cells.sortWithinPartitions("cell", isnotnull("ceilings"), "id")
        return map_batches(sorted_cells, score_cells, "id long, score long, key binary")


@dataclass
class _ScoreWindow:
    positive: int
    score: int
    filled: int = 0


def _select_negatives(
    entries: Iterable[tuple], count: int, lower: int, upper: int
) -> Iterator[tuple]:
    for anchor_id, pairs in groupby(
        (_unpack_sort_key(key) for key, _ in entries), key=itemgetter(0)
    ):
        windows: list[_ScoreWindow] = []
        for _, score, is_negative, candidate_id in pairs:
            if not is_negative:
                windows.append(_ScoreWindow(candidate_id, score))
                continue
            windows = [
                w
                for w in windows
                if w.filled < count and lower * w.score <= 100 * score
            ]
            for window in windows:
                if 100 * score <= upper * window.score:
                    window.filled += 1
                    yield anchor_id, window.positive, window.filled, candidate_id, window.score, score


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Return the top `num_negatives` hard negatives per anchor and positive, as `MINED` rows.

    A score is the exact inner product of two `embedding`s quantised as `floor(scale * x)`; higher
    scores rank first, with ties broken by the smaller `vec_id`. An anchor's positives are the top
    `num_positives` other rows with its `label`. Negatives have a different label and score within
    `percent_range` of the positive's score. A positive that scores below zero has no negatives.

    A row is dropped if its id, label or vector is null, a component is null or not finite, or the
    vector is too large for its scores to fit in 64 bits. Vectors with fewer dimensions are padded
    with zeros. Rows are deduplicated by id, and an empty table gives an empty result. Other columns
    are read only by `is_anchor`.
    """
    lower, upper = percent_range
    if not 0 <= lower < upper <= 100 or min(num_positives, num_negatives) < 1:
        raise ValueError(
            "need rising percentages up to 100, and a positive and a negative each"
        )
    spark = embeddings.sparkSession
    required_cols = col("vec_id").cast("long").alias("id"), "label", "embedding"
    deduplicated = deduplicate_by_id(
        embeddings.select(*required_cols, is_anchor.alias("anchor")), "id"
    )
    valid_rows = deduplicated.filter(isnotnull("label") & is_quantisable(scale))
    agg_exprs = F.count("*"), count_if("anchor"), F.max(size("embedding"))
    num_rows, num_anchors, embedding_dim = (
        max(stat or 0, 1) for stat in valid_rows.agg(*agg_exprs).first()
    )
    block_size = max(BLOCK_VALUES // embedding_dim, 1)
    anchor_blocks = math.ceil(num_anchors / block_size)
    parallelism = spark.sparkContext.defaultParallelism
    grid = _BlockGrid(
        anchor_blocks,
        math.ceil(max(num_rows / block_size, parallelism / anchor_blocks)),
        embedding_dim,
        scale,
    )
    rows = valid_rows.drop("anchor")
    anchors = valid_rows.filter("anchor").drop("anchor")

    positive_candidates = grid.leading(
        anchors.withColumn("ceilings", lit([_HIGHEST])), rows, False, num_positives
    )
    rank = row_number().over(Window.partitionBy("id").orderBy("key"))
    top_positives = materialize(
        positive_candidates.withColumn("place", rank).filter(
            col("place") <= num_positives
        )
    )
    ceilings = expr(f"collect_list(score::decimal(20) * {upper} div 100) AS ceilings")
    anchors_with_ceilings = anchors.join(
        top_positives.filter("score >= 0").groupBy("id").agg(ceilings), "id"
    )
    keys = top_positives.select("key").union(
        grid.leading(anchors_with_ceilings, rows, True, num_negatives).select("key")
    )

    entries = keys.rdd.map(lambda row: (bytes(row[0]), None))
    sorted_entries = entries.repartitionAndSortWithinPartitions(
        get_shuffle_partitions(spark), _anchor_hash
    )
    scan_partition = partial(
        _select_negatives, count=num_negatives, lower=lower, upper=upper
    )
    return spark.createDataFrame(
        sorted_entries.mapPartitions(scan_partition), MINED, verifySchema=False
    )
