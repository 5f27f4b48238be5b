"""Find verbatim passages shared between documents, regardless of paragraph boundaries.

Shuffling a hash of every word window would cost more than shuffling the corpus itself. Instead,
each window is keyed by its anchor: the minimum hash of the shorter n-grams inside it, which changes
only every few words. Equal windows have equal anchors, so comparing only the windows whose anchor
appears in two or more documents misses no duplicates. This is the winnowing algorithm of Schleimer,
Wilkerson and Aiken (2003), followed by an exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tillscope.llm.batches import (
    Columns,
    to_list_array,
    from_lists,
    map_batches,
    offsets,
    concat_ranges,
    find_run_offsets,
    slice_batches,
)
from tillscope.llm.words import GOLDEN_GAMMA, WordBatch
from tillscope.sources.scratch import materialize


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of consecutive windows with the same anchor: `lengths` windows starting at `firsts`."""

    texts: np.ndarray
    anchors: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: WordBatch, width: int) -> _AnchorRuns:
        ngram_size = (width + 3) // 4
        min_hashes = words.sequence_hashes(ngram_size)
        covered = ngram_size
        while covered < width:
            step = min(covered - ngram_size + 1, width - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        text_idx, first_words = words.windows(width)
        anchors = min_hashes[first_words].view(np.int64)
        runs = find_run_offsets(_text_anchor_keys(text_idx, anchors))
        return cls(
            text_idx[runs[:-1]],
            anchors[runs[:-1]],
            first_words[runs[:-1]],
            np.diff(runs),
        )


def _text_anchor_keys(text_idx: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Combine each text index and anchor into a composite key."""
    return anchors.view(np.uint64) + text_idx.view(np.uint64) * GOLDEN_GAMMA


def compute_anchor_keys(words: WordBatch, width: int) -> pa.ListArray:
    """Return the distinct anchors of each text's `width`-word windows."""
    runs = _AnchorRuns.of(words, width)
    unique_idx = np.sort(
        np.unique(_text_anchor_keys(runs.texts, runs.anchors), return_index=True)[1]
    )
    bounds = np.searchsorted(runs.texts[unique_idx], np.arange(len(words.bounds)))
    return to_list_array(bounds, runs.anchors[unique_idx])


def _extract_shared_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    for chunk in slice_batches(batches, "text"):
        words = WordBatch.of(chunk["text"], lower=True)
        runs = _AnchorRuns.of(words, width)
        bounds, keys = from_lists(chunk["keys"])
        shared_keys = _text_anchor_keys(
            np.repeat(np.arange(len(chunk)), np.diff(bounds)), keys
        )
        is_shared = np.isin(_text_anchor_keys(runs.texts, runs.anchors), shared_keys)
        text_idx = runs.texts[is_shared]
        first_words = runs.firsts[is_shared]
        lengths = runs.lengths[is_shared]
        window_hashes = words.sequence_hashes(width)[
            concat_ranges(first_words, lengths)
        ].view(np.int64)
        starts = first_words - words.bounds[text_idx]
        hash_lists = to_list_array(offsets(lengths), window_hashes)
        yield runs.anchors[is_shared], chunk["id"].take(text_idx), starts, hash_lists


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Yield spans that duplicate a lower id in the batch, and windows to check across batches."""
    for batch in batches:
        keys, (bounds, window_hashes) = batch["key"].to_numpy(), from_lists(
            batch["windows"]
        )
        row_idx = np.repeat(np.arange(len(batch)), np.diff(bounds))
        ids = batch["id"].to_numpy()[row_idx]
        starts = concat_ranges(batch["start"].to_numpy(), np.diff(bounds))
        _, first_idx, inverse = np.unique(
            window_hashes, return_index=True, return_inverse=True
        )
        is_duplicate = ids > ids[first_idx][inverse]

        runs = find_run_offsets(2 * row_idx + is_duplicate)
        run_starts = runs[:-1][is_duplicate[runs[:-1]]]
        run_ends = runs[1:][is_duplicate[runs[:-1]]] - 1
        yield ids[run_starts], starts[run_starts], starts[run_ends] + width, pa.nulls(
            len(run_starts), pa.int64()
        )
        # The first and last anchors of the batch may continue in adjacent batches.
        is_unresolved = (
            ~is_duplicate & ((keys == keys[0]) | (keys == keys[-1]))[row_idx]
        )
        yield ids[is_unresolved], starts[is_unresolved], starts[
            is_unresolved
        ] + width, window_hashes[is_unresolved]


def find_repeated_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return maximal word spans (`id, start, end`) of `width`-word windows also found in a lower id.

    `texts` needs a unique integer `id`, a `text` (compared ignoring ASCII case), and `keys`
    containing at least every anchor from `compute_anchor_keys` that is shared with another text.
    """
    schema = "key long, id long, start long, windows array<long>"
    shared_runs = map_batches(texts, partial(_extract_shared_runs, width=width), schema)

    sorted_runs = shared_runs.repartitionByRange("key", "id").sortWithinPartitions(
        "key", "id"
    )
    schema = "id long, start long, end long, window long"
    candidates = materialize(
        map_batches(sorted_runs, partial(_find_duplicate_spans, width=width), schema)
    )
    # Each window hash is unresolved for at most one document per batch, so partitions stay small.
    min_id = F.min("id").over(Window.partitionBy("window"))
    cross_batch_duplicates = (
        candidates.filter("window IS NOT NULL")
        .withColumn("owner", min_id)
        .filter("id > owner")
    )
    spans = candidates.filter("window IS NULL").unionByName(
        cross_batch_duplicates.drop("owner")
    )

    doc_window = Window.partitionBy("id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("passage", count_if("opens").over(doc_window))
    by_passage = numbered.groupBy("id", "passage")
    return by_passage.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).drop("passage")
