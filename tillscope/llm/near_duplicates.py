"""Near-duplicate detection with b-bit MinHash, verifying every match on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillscope.llm.batches import Columns, map_batches, slice_batches
from tillscope.llm.linking import BLOCK_SHINGLES, SKETCH, DuplicateCandidates, sketch
from tillscope.llm.minhash import MinHash
from tillscope.llm.tables import column, deduplicate_by_id
from tillscope.llm.words import WordBatch
from tillscope.sources.scratch import materialize


def _sketches(batches: Iterator[pa.RecordBatch], scheme: MinHash) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        words = WordBatch.of(batch["text"], lower=True)
        nonempty_indices = np.flatnonzero(words.counts)
        yield batch["id"].take(nonempty_indices), *sketch(
            words, nonempty_indices, scheme
        )


class MinHashDeduplicator:
    """Clusters `docs` (`doc_id`, `text`) into connected components by word shingle similarity.

    ASCII letters are lowercased. A text shorter than a shingle is one shingle; a null text or one
    without words has an empty set and matches nothing. Rows without a `doc_id` are dropped, and the
    rest are deduplicated by `doc_id`. Texts are never truncated, and an empty table yields no
    components.
    """

    def __init__(
        self,
        docs: DataFrame,
        scheme: MinHash = MinHash(),
        block_shingles: int = BLOCK_SHINGLES,
    ) -> None:
        self._docs = deduplicate_by_id(docs, "doc_id")
        texts = self._docs.select(col("doc_id").cast("long").alias("id"), "text")
        sketches = map_batches(
            texts, partial(_sketches, scheme=scheme), f"id long, {SKETCH}"
        )
        self._sketches = materialize(sketches)
        candidates = DuplicateCandidates(self._sketches, scheme)
        candidate_texts = texts.join(candidates.wanted.for_join(), "id")
        self._surplus = candidates.groups(candidate_texts, block_shingles)

    def components(self) -> DataFrame:
        """Return `n_shingles`, `component_id` and `kept` for each document.

        `component_id` is the minimum `doc_id` in the component, and only that document is `kept`.
        """
        ids = self._docs.select(col("doc_id").cast("long").alias("id"))
        shingle_counts = ids.join(
            self._sketches.select("id", "n_shingles"), "id", "left"
        )
        return shingle_counts.join(self._surplus.for_join(), "id", "left").select(
            col("id").alias("doc_id"),
            coalesce("n_shingles", lit(0)).alias("n_shingles"),
            coalesce("root", "id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )

    def survivors(self) -> DataFrame:
        """Return the document with the minimum `doc_id` in each component, with all its columns."""
        deduplicated = self._docs.join(
            self._surplus.for_join("id AS doc_id"), "doc_id", "left_anti"
        )
        return deduplicated.select(*map(column, self._docs.columns))
