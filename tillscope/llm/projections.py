"""Generate candidate vector pairs by multi-pass sorted-neighbourhood search on random projections.

In each pass, vectors are sorted by a key of random-hyperplane sign bits, and each vector's bit
sketch is compared with a bounded window of neighbours. The hyperplanes pass through the mean
vector, so a direction common to all vectors does not make their keys similar.

A window contains every vector that shares some prefix of the key. The prefix is short in sparse
regions and long in dense ones, so dense runs are subdivided by as many bits as needed. Its length
gives the probability that a match at the threshold fell inside the window. This recall estimate
accumulates across passes, and a vector drops out once it reaches the target. Later passes compare
only the remaining vectors.

In windows dense with similar vectors, pairs are not enumerated. The vectors are linked into a
connected component instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, xxhash64

from tillscope.llm.batches import (
    Columns,
    to_binary_array,
    from_lists,
    iter_group_chunks,
    map_batches,
    get_text_buffers,
)
from tillscope.llm.components import find_local_roots
from tillscope.llm.words import mix64
from tillscope.operators.joins import broadcast_if_small
from tillscope.session import get_shuffle_partitions
from tillscope.sources.scratch import materialize

KEY_BITS = 48
# Salt keys with bits of the id's hash, so any run of equal signs can be split across sections.
TIEBREAK_BITS = 15
SKETCH_BITS = 512
# Size of the sorted chunk that a task scans at a time, in windows.
WINDOWS_PER_CHUNK = 128
PASSES_PER_SHUFFLE = 128
# The mean and section boundaries are estimated from a sample, which affects only performance.
SAMPLE_SIZE = 1024
SAMPLE_PER_SECTION = 16


def iter_unit_vectors(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and an L2-normalised matrix of finite, non-zero vectors, per dimension."""
    bounds, values = from_lists(embeddings)
    for dim in set(np.diff(bounds).tolist()) - {0}:
        rows = np.flatnonzero(np.diff(bounds) == dim)
        vectors = values[bounds[rows, None] + np.arange(dim)].astype(np.float64)
        max_abs = np.abs(vectors).max(axis=1)
        if (is_valid := np.isfinite(max_abs) & (max_abs > 0)).any():
            scaled = vectors[is_valid] / max_abs[is_valid, None]
            yield rows[is_valid], scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class ProjectionScheme:
    """Settings for finding pairs with a cosine similarity of at least `threshold`.

    Each vector is compared with `window` neighbours on either side. The windows and the sketches
    are each tuned to a false negative rate of `miss` for pairs exactly at the threshold. `centres`
    maps each vector dimension to the point that the hyperplanes pass through.
    """

    threshold: float
    window: int
    miss: float
    seed: int
    centres: dict[int, np.ndarray] = field(default_factory=dict)

    def centred(self, sample: pa.RecordBatch) -> ProjectionScheme:
        """Return a copy centred on the sample mean, clipped so no match subtends an obtuse angle."""
        half_angle = math.acos(self.threshold) / 2
        max_norm = math.cos(half_angle) - math.sin(half_angle)
        means = [
            unit_vectors.mean(axis=0)
            for _, unit_vectors in iter_unit_vectors(sample["embedding"])
        ]
        centres = {
            len(mean): mean / max(np.linalg.norm(mean) / max_norm, 1) for mean in means
        }
        return replace(self, centres=centres)

    def offsets(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids of valid vectors and their offsets from the centre, per dimension."""
        for rows, unit_vectors in iter_unit_vectors(batch["embedding"]):
            offsets = unit_vectors - self.centres.get(unit_vectors.shape[1], 0)
            yield batch["id"].to_numpy()[rows], offsets.astype(np.float32)

    def flips(self, offsets: np.ndarray) -> np.ndarray:
        """Return the maximum probability that a hyperplane separates each vector from a match."""
        max_distance = math.sqrt(2 - 2 * self.threshold)
        return (
            np.arcsin(np.minimum(max_distance / np.linalg.norm(offsets, axis=1), 1))
            / math.pi
        )

    def signs(
        self, offsets: np.ndarray, num_bits: int, pass_idx: int = 0
    ) -> np.ndarray:
        """Return the vectors' packed sign bits for `num_bits` random hyperplanes."""
        shape = offsets.shape[1], num_bits
        planes = np.random.default_rng([self.seed, pass_idx, *shape]).standard_normal(
            shape, "f4"
        )
        return np.packbits(offsets @ planes > 0, axis=1)

    def keys(self, ids: np.ndarray, offsets: np.ndarray, pass_idx: int) -> np.ndarray:
        """Return the vectors' sort keys for one pass."""
        signs = self.signs(offsets, KEY_BITS, pass_idx) @ 256 ** np.arange(
            KEY_BITS // 8
        )
        return signs << TIEBREAK_BITS | (
            mix64(ids.view(np.uint64)) >> 64 - TIEBREAK_BITS
        ).view(np.int64)

    def needed(
        self, sample: pa.RecordBatch, population: int, score_deficit: float
    ) -> int:
        """Estimate the passes needed to close a recall `score_deficit`, assuming uniform density."""
        flip_probs = np.concatenate(
            [self.flips(offsets) for _, offsets in self.offsets(sample)]
        )
        prefix_len = max(math.log2(2 * population / self.window), 0)
        return math.ceil(score_deficit / np.mean((1 - flip_probs) ** prefix_len))


def _entries(
    batches: Iterator[pa.RecordBatch],
    passes: ProjectionScheme,
    borders: dict[int, np.ndarray],
) -> Iterator[Columns]:
    for ids, offsets in (group for batch in batches for group in passes.offsets(batch)):
        bounds = SKETCH_BITS // 8 * np.arange(len(ids) + 1)
        flip_probs = passes.flips(offsets)
        sketches = to_binary_array(bounds, passes.signs(offsets, SKETCH_BITS).ravel())
        for pass_idx, split_keys in borders.items():
            keys = passes.keys(ids, offsets, pass_idx)
            yield pass_idx * (len(split_keys) + 1) + split_keys.searchsorted(
                keys
            ), keys, ids, flip_probs, sketches


def _find_candidate_pairs(
    chunk: pa.RecordBatch, passes: ProjectionScheme
) -> np.ndarray:
    """Return index pairs of neighbours whose sketches are within the Hamming distance limit."""
    sketches = (
        get_text_buffers(chunk["sketch"])[1]
        .view(np.uint64)
        .reshape(len(chunk), -1)
        .T.copy()
    )
    flip_probs = chunk["flip"].to_numpy()
    z_score = -NormalDist().inv_cdf(passes.miss)
    expected = SKETCH_BITS * flip_probs
    limits = np.ceil(
        expected + z_score * np.sqrt(expected * (1 - flip_probs)) + z_score**2 / 6
    ).astype(np.int16)
    pairs = []
    for step in range(1, min(passes.window, len(chunk)) + 1):
        distances = np.bitwise_count(sketches[:, :-step] ^ sketches[:, step:]).sum(
            0, np.int16
        )
        match_idx = np.flatnonzero(
            distances <= np.minimum(limits[:-step], limits[step:])
        )
        pairs.append([match_idx, match_idx + step])
    return np.concatenate(pairs, axis=1)


def _compute_recall_scores(
    chunk: pa.RecordBatch, passes: ProjectionScheme, has_all_vectors: bool
) -> np.ndarray:
    """Return the negative log probability that each vector's window misses a match."""
    signs = chunk["key"].to_numpy() >> TIEBREAK_BITS
    prefix_lens = 0
    for step in (-passes.window, passes.window):
        boundary_idx = np.arange(len(signs)) + step
        shared_bits = (
            KEY_BITS - np.frexp(signs ^ signs.take(boundary_idx, mode="clip"))[1]
        )
        reaches_end = has_all_vectors & (
            (boundary_idx <= 0) | (boundary_idx >= len(signs) - 1)
        )
        prefix_lens = np.maximum(prefix_lens, np.where(reaches_end, 0, shared_bits + 1))
    recall = (1 - chunk["flip"].to_numpy()) ** prefix_lens * (prefix_lens <= KEY_BITS)
    return -np.log(np.maximum(1 - recall, passes.miss / 2))


def _scan_sorted_windows(
    batches: Iterator[pa.RecordBatch], passes: ProjectionScheme, population: int
) -> Iterator[Columns]:
    """Yield recall scores (rows with `a = b`), candidate pairs and dense-component spanning edges."""
    for chunk in iter_group_chunks(
        batches, "section", WINDOWS_PER_CHUNK * passes.window
    ):
        ids = chunk["id"].to_numpy()
        pairs = _find_candidate_pairs(chunk, passes)
        is_high_degree = (
            4 * np.bincount(pairs.ravel(), minlength=len(ids)) >= passes.window
        )
        is_dense_pair = is_high_degree[pairs].all(axis=0)
        roots = find_local_roots(len(ids), *pairs[:, is_dense_pair])
        in_dense_component = np.bincount(roots)[roots] > 1
        yield ids, ids, _compute_recall_scores(
            chunk, passes, len(ids) == population
        ), in_dense_component
        spanning_edges = np.stack([np.arange(len(ids)), roots])[:, ids != ids[roots]]
        for pair_idx, is_spanning in (
            (pairs[:, ~is_dense_pair], False),
            (spanning_edges, True),
        ):
            num_pairs = pair_idx.shape[1]
            yield *np.sort(ids[pair_idx], axis=0).copy(), np.zeros(num_pairs), np.full(
                num_pairs, is_spanning
            )


def _collect_sample(rows: DataFrame, num_sections: int) -> pa.RecordBatch:
    sample = rows.orderBy(xxhash64("id")).limit(
        SAMPLE_SIZE + SAMPLE_PER_SECTION * num_sections
    )
    return pa.concat_batches(sample.toArrow().to_batches())


def _compute_range_boundaries(
    sample: pa.RecordBatch, passes: ProjectionScheme, pass_idx: int, num_sections: int
) -> np.ndarray:
    groups = passes.offsets(sample)
    keys = np.sort(
        np.concatenate([passes.keys(ids, offsets, pass_idx) for ids, offsets in groups])
    )
    return keys[np.arange(1, num_sections) * len(keys) // num_sections]


class NeighbourSearchResult(NamedTuple):
    """Distinct candidate `pairs`, edges spanning dense components (`ties`) and sorted `entries` count."""

    pairs: DataFrame
    ties: DataFrame
    entries: int


def search(
    rows: DataFrame, population: int, passes: ProjectionScheme
) -> NeighbourSearchResult:
    """Find candidate neighbours among `population` (at least 1) valid `embedding`s with unique `id`s."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    target_score = -math.log(passes.miss)
    stages, remaining, below_target = [], rows, None
    total_passes, total_entries, score_deficit = 0, 0, target_score
    while score_deficit:
        max_sections = min(
            num_partitions // 4 + 1,
            math.ceil(population / WINDOWS_PER_CHUNK / passes.window),
        )
        sample = _collect_sample(remaining, max_sections)
        passes = passes if stages else passes.centred(sample)
        # When few vectors remain, run many passes at once: it is cheap and avoids extra stages.
        num_passes = max(
            passes.needed(sample, population, score_deficit),
            total_entries // (16 * population),
        )
        num_passes = min(max(num_passes, 2 ** len(stages)), PASSES_PER_SHUFFLE)
        num_passes = num_passes if population > passes.window else 1
        num_sections = min(math.ceil(8 * num_partitions / num_passes), max_sections)
        borders = {
            i: _compute_range_boundaries(sample, passes, i, num_sections)
            for i in range(total_passes, total_passes + num_passes)
        }
        total_passes, total_entries = (
            total_passes + num_passes,
            total_entries + num_passes * population,
        )

        schema = "section long, key long, id long, flip float, sketch binary"
        keyed = map_batches(
            remaining, partial(_entries, passes=passes, borders=borders), schema
        )
        sorted_entries = keyed.repartition("section").sortWithinPartitions(
            "section", "key", "id"
        )
        scan_fn = partial(_scan_sorted_windows, passes=passes, population=population)
        results = map_batches(
            sorted_entries, scan_fn, "a long, b long, credit double, crowded boolean"
        )
        agg_exprs = F.sum("credit").alias("credit"), F.max("crowded").alias("crowded")
        results = results.union(below_target) if stages else results
        stages.append(materialize(results.groupBy("a", "b").agg(*agg_exprs)))

        below_target = stages[-1].filter(
            (col("a") == col("b")) & (col("credit") < target_score)
        )
        deficit_col = when(~col("crowded"), target_score - col("credit"))
        population, score_deficit = below_target.agg(
            count("*"), avg(deficit_col)
        ).first()
        ids = broadcast_if_small(below_target.selectExpr("a AS id"), population)
        remaining = rows.join(ids, "id", "left_semi")
    edges = reduce(DataFrame.union, stages).filter("a != b")
    pairs, spanning_edges = (
        edges.filter(condition).select("a", "b")
        for condition in ("NOT crowded", "crowded")
    )
    return NeighbourSearchResult(pairs.distinct(), spanning_edges, total_entries)
