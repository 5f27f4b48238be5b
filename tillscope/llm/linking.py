"""Cluster texts with similar shingle sets without enumerating all pairs within a cluster.

1. Texts with identical shingle sets are deduplicated.
2. Texts that share an LSH band key are candidates. Those whose b-bit signature is dissimilar to all
   others in their buckets are dropped; only the rest are read again to build their shingle sets.
3. A hot bucket has too many pairs to filter. Its texts are keyed by their rarest shingles instead,
   which separates texts that only share a template without losing any matches; see `prefixes`.
4. Candidates are partitioned into blocks of bounded size by the minimum id they collide with.
   Within a block, pairs that share a band are filtered by signature and verified on their full
   sets. Pairs that are already connected are skipped, and only a spanning forest is emitted.
5. If a bucket still spans several components, members outside its largest component are compared
   with all other members, again block by block, so that no candidate pair is missed.

Runtime is therefore linear in the number of near-duplicate and templated texts. Only texts that
narrowly miss the threshold against a large cluster, each differing from it in a different way, are
compared with all of its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillscope.llm.batches import (
    Columns,
    to_list_array,
    list_array_to_matrix,
    from_lists,
    map_batches,
    matrix_to_list_array,
    find_run_offsets,
    slice_batches,
    align_batches_to_groups,
)
from tillscope.llm.collisions import find_key_collisions, find_exact_duplicates
from tillscope.llm.components import components
from tillscope.llm.minhash import MinHash, ShingleSets
from tillscope.llm.prefixes import build_prefix_index
from tillscope.llm.tables import assign_blocks
from tillscope.llm.words import WordBatch
from tillscope.operators.joins import StagedTable, broadcast_if_small
from tillscope.sources.scratch import materialize

# Approximate number of shingles per block. A fixed per-text overhead caps the texts per block.
BLOCK_SHINGLES = 2**20
TEXT_WEIGHT = "n_shingles + 1024"
# One in this many texts is replicated to a second block with the same anchor to connect the blocks.
ENVOY_RATE = 16
# Buckets with more texts than this are hot. This affects how matches are found, never the result.
SIFTED_TEXTS = 64

SKETCH = "n_shingles long, digest binary, bands array<long>, signature array<long>"

_SETS = ("bands", "signature", "shingles")


def _compute_bands_and_signatures(
    shingle_sets: ShingleSets, scheme: MinHash
) -> Columns:
    min_hashes = scheme.minima(shingle_sets)
    return matrix_to_list_array(scheme.band_keys(min_hashes)), matrix_to_list_array(
        scheme.signatures(min_hashes)
    )


def sketch(words: WordBatch, text_indices: np.ndarray, scheme: MinHash) -> Columns:
    """Compute the `SKETCH` columns for the selected texts, each of which must contain a word."""
    shingle_sets = ShingleSets.of(words, scheme.width, text_indices)
    return (
        shingle_sets.sizes,
        shingle_sets.digests(),
        *_compute_bands_and_signatures(shingle_sets, scheme),
    )


def _build_text_profiles(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Compute the band keys, signature and shingle set needed to compare each text."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = WordBatch.of(batch["text"], lower=True)
            shingle_sets = ShingleSets.of(words, scheme.width, np.arange(len(batch)))
            features = *_compute_bands_and_signatures(
                shingle_sets, scheme
            ), to_list_array(shingle_sets.bounds, shingle_sets.hashes)
            yield batch["id"], batch["hot"], shingle_sets.sizes, *features

    schema_parts = [
        "id long, hot boolean, n_shingles long",
        *(f"{name} array<long>" for name in _SETS),
    ]
    return map_batches(
        texts.select("id", "hot", "text"), profile_batches, ", ".join(schema_parts)
    )


def _filter_by_signature(
    batches: Iterator[pa.RecordBatch], scheme: MinHash
) -> Iterator[Columns]:
    for batch in align_batches_to_groups(batches, "key"):
        keys = batch["key"].to_numpy()
        signatures = list_array_to_matrix(batch["signature"])
        keep_mask = np.zeros(len(keys), bool)
        for offset in range(1, np.diff(find_run_offsets(keys)).max()):
            indices = np.flatnonzero(
                (keys[:-offset] == keys[offset:])
                & ~(keep_mask[:-offset] & keep_mask[offset:])
            )
            estimates = scheme.estimate(
                signatures[indices], signatures[indices + offset]
            )
            indices = indices[estimates >= scheme.lowest_estimate]
            keep_mask[indices] = keep_mask[indices + offset] = True
        yield batch.drop_columns("signature").filter(keep_mask).columns


def _filter_band_entries(sketches: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the band entries `key, id` that are in a `hot` bucket or pass the signature filter.

    A key's `anchor` is the minimum id in its bucket.
    """
    entries = materialize(
        find_key_collisions(sketches.selectExpr("explode(bands) AS key", "id"))
    )
    bucket_stats = entries.groupBy("key").agg(
        expr("min(id) AS anchor"), expr("count(*) AS n")
    )
    shared_buckets = bucket_stats.filter("n > 1").withColumn(
        "hot", col("n") > SIFTED_TEXTS
    )
    buckets = StagedTable(shared_buckets, measure="if(hot, 0, n)")
    members = entries.join(buckets.for_join("key", "anchor", "hot"), "key")
    non_hot_members = broadcast_if_small(members.filter("NOT hot"), buckets.total)
    with_signatures = sketches.join(non_hot_members, "id").select(
        *members.columns, "signature"
    )
    sorted_entries = with_signatures.repartition("key").sortWithinPartitions("key")
    schema = "key long, id long, anchor long, hot boolean"
    filtered_entries = map_batches(
        sorted_entries, partial(_filter_by_signature, scheme=scheme), schema
    )
    return materialize(filtered_entries.union(members.filter("hot")))


class _TileBatch:
    """Sorted rows of several tiles. Texts with the same label are in one connected component."""

    def __init__(self, batch: pa.RecordBatch, scheme: MinHash) -> None:
        self._scheme = scheme
        self._bands = list_array_to_matrix(batch["bands"])
        self._signatures = list_array_to_matrix(batch["signature"])
        self._sets = ShingleSets(*from_lists(batch["shingles"]))
        self.labels = batch["label"].to_numpy().copy()

    def link(self, probe: int, start: int, end: int) -> None:
        """Merge the label of `probe` with those of the similar texts before it in its tile."""
        scheme = self._scheme
        sizes = self._sets.sizes
        labels = self.labels
        candidates = start + np.flatnonzero(labels[start:probe] != labels[probe])
        candidates = candidates[
            (self._bands[candidates] == self._bands[probe]).any(axis=1)
        ]
        estimates = scheme.estimate(
            self._signatures[probe], self._signatures[candidates]
        )
        n_plausible = np.count_nonzero(estimates >= scheme.lowest_estimate)
        # Verify the most similar candidates first: one match skips the rest of that component.
        queue = candidates[np.argsort(-estimates)[:n_plausible]]
        chunk_size = 1
        while len(queue):
            chunk = queue[:chunk_size]
            queue = queue[chunk_size:]
            chunk_size = 8 * chunk_size
            overlaps = self._sets.overlaps(probe, chunk)
            matches = chunk[
                scheme.reaches(overlaps, sizes[probe] + sizes[chunk] - overlaps)
            ]
            if len(matches):
                merged_labels = np.unique(labels[[probe, *matches]])
                tile_labels = labels[start:end]
                for label in merged_labels[1:]:
                    tile_labels[tile_labels == label] = merged_labels[0]
                queue = queue[labels[queue] != merged_labels[0]]


def _link_tiles(
    batches: Iterator[pa.RecordBatch], scheme: MinHash
) -> Iterator[Columns]:
    for batch in align_batches_to_groups(batches, "tile"):
        tiles = _TileBatch(batch, scheme)
        is_probe = np.asarray(batch["probe"])
        for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy()).tolist()):
            for probe in range(start + 1, end):
                if is_probe[probe]:
                    tiles.link(probe, start, end)
        edges = np.stack([batch["label"].to_numpy(), tiles.labels])
        yield np.unique(edges[:, edges[0] != edges[1]], axis=1).copy()


def _links(seated: DataFrame, scheme: MinHash) -> DataFrame:
    """Build edges between labels by comparing each `probe` with the other texts in its `tile`."""
    projected = seated.select("tile", "probe", "label", *_SETS)
    tiles = projected.repartition("tile").sortWithinPartitions("tile", "probe", "label")
    return map_batches(tiles, partial(_link_tiles, scheme=scheme), "a long, b long")


def _assign_local_tiles(block_assignments: DataFrame) -> DataFrame:
    """Assign each text to its own block's tile and replicate a sample to a second tile."""
    replica_tile_expr = "xxhash64(anchor, pmod(xxhash64(id, block), parts))"
    tiles_expr = f"array_distinct(array(block, if(hash(id) % {ENVOY_RATE} = 0, {replica_tile_expr}, block)))"
    return block_assignments.selectExpr(
        "id", f"explode({tiles_expr}) AS tile", "id AS label", "true AS probe"
    )


def _find_unresolved_buckets(members: DataFrame) -> StagedTable:
    """Find buckets that span several blocks and components; `leading` is the most common label."""
    label_stats = members.groupBy("key", "label").agg(
        expr("count(*) AS size"),
        expr("min(block) AS first"),
        expr("max(block) AS last"),
    )
    buckets = label_stats.groupBy("key").agg(
        expr("max_by(label, size) AS leading"),
        expr("count(*) > 1 AND min(first) < max(last) AS open"),
    )
    return StagedTable(buckets.filter("open").drop("open"))


def _assign_cross_block_tiles(
    members: DataFrame, places: StagedTable, block_shingles: int
) -> DataFrame:
    """Build a tile for each pair of probe block and member block sharing an unresolved bucket.

    Probes are the members outside their bucket's largest component.
    """
    member_groups = members.groupBy("key", "block").agg(
        expr("collect_list(struct(label, id)) members")
    )
    minority_members = members.filter("label != leading")
    probes = minority_members.groupBy("id", "label").agg(
        expr("collect_list(key) AS keys")
    )
    enriched_probes = probes.join(places.for_join("id", "anchor", "n_shingles"), "id")
    probe_entries = assign_blocks(
        materialize(enriched_probes), TEXT_WEIGHT, block_shingles
    ).selectExpr(
        "explode(keys) AS key", "block AS party", "struct(label, id) AS visitor"
    )
    probe_groups = probe_entries.groupBy("key", "party").agg(
        expr("collect_list(visitor) AS visitors")
    )
    # Two blocks may share many buckets, so deduplicate to keep each text once per tile.
    tiles = (
        probe_groups.join(member_groups, "key")
        .groupBy("party", "block")
        .agg(
            expr("array_distinct(flatten(collect_list(visitors))) AS visitors"),
            expr("array_distinct(flatten(collect_list(members))) AS members"),
        )
    )
    tile_members = tiles.selectExpr(
        "xxhash64(party, block) AS tile",
        "size(visitors) AS probes",
        "array_union(visitors, members) AS seated",
    )
    return tile_members.selectExpr("tile", "probes", "posexplode(seated)").selectExpr(
        "tile", "col.id", "col.label", "pos < probes AS probe"
    )


def _compose_roots(members: DataFrame, roots: StagedTable) -> DataFrame:
    """Merge two `id, root` mappings into one, resolving the roots of `members` through `roots`."""
    joined = members.join(roots.for_join("id AS root", "root AS top"), "root", "left")
    return roots.rows.select("id", "root").union(
        joined.selectExpr("id", "coalesce(top, root)")
    )


class DuplicateCandidates:
    """Near-duplicate candidates selected from materialized `sketches` with a unique `id`.

    `wanted` holds the `id` of each candidate whose full text is needed for verification, and
    whether any of its buckets is `hot`.
    """

    def __init__(self, sketches: DataFrame, scheme: MinHash) -> None:
        self._scheme = scheme
        self._copies = find_exact_duplicates(sketches)
        distinct_sketches = sketches.join(
            self._copies.for_join("id"), "id", "left_anti"
        )
        self._entries = _filter_band_entries(distinct_sketches, scheme)
        self.wanted = StagedTable(
            self._entries.groupBy("id").agg(expr("max(hot) AS hot")), "hot"
        )

    def groups(
        self, texts: DataFrame, block_shingles: int = BLOCK_SHINGLES
    ) -> StagedTable:
        """Return `id, root` for each non-root text, where `root` is its component's minimum id.

        `texts` must contain the `wanted` rows with their `text` column.
        """
        scheme = self._scheme
        entries = self._entries.filter("NOT hot").drop("hot")
        profiles = materialize(_build_text_profiles(texts, scheme))
        if self.wanted.total:
            # A small bucket is still needed if any of its texts is not in a hot bucket.
            required_keys = (
                entries.join(self.wanted.for_join(), "id")
                .filter("NOT hot")
                .select("key")
            )
            max_keys = (self.wanted.count - self.wanted.total) * scheme.banding[0]
            required_entries = entries.join(
                broadcast_if_small(required_keys, max_keys), "key", "left_semi"
            )
            entries = materialize(
                required_entries.union(
                    build_prefix_index(profiles.filter("hot"), scheme)
                )
            )
        anchors = entries.groupBy("id").agg(expr("min(anchor) AS anchor"))
        anchors_with_sizes = materialize(
            anchors.join(profiles.select("id", "n_shingles"), "id")
        )
        block_assignments = StagedTable(
            assign_blocks(anchors_with_sizes, TEXT_WEIGHT, block_shingles)
        )
        roots = components(
            _links(
                profiles.join(_assign_local_tiles(block_assignments.for_join()), "id"),
                scheme,
            )
        )
        groups = _compose_roots(self._copies.rows, roots)

        with_blocks = entries.join(block_assignments.for_join("id", "block"), "id")
        with_roots = with_blocks.join(roots.for_join("id", "root"), "id", "left")
        members = with_roots.selectExpr(
            "key", "block", "id", "coalesce(root, id) AS label"
        )
        unresolved_buckets = _find_unresolved_buckets(members)
        if unresolved_buckets.count:
            unresolved_members = materialize(
                members.join(unresolved_buckets.for_join(), "key")
            )
            tile_assignments = StagedTable(
                _assign_cross_block_tiles(
                    unresolved_members, block_assignments, block_shingles
                )
            ).for_join()
            groups = _compose_roots(
                groups,
                components(_links(profiles.join(tile_assignments, "id"), scheme)),
            )
        return StagedTable(groups)
