"""Deduplicate text across documents using paragraph-level MinHash LSH.

Paragraphs whose bands collide are verified by exact Jaccard similarity and clustered by connected
components; the first paragraph of each cluster is kept. Paragraph matching misses passages that
were pasted into the middle of a paragraph or that span several short ones. The `passages` module
detects those, and they are removed as well.

The corpus is scanned three times: to compute sketches, to fetch the candidate documents of both
searches, and to remove the duplicate text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    split,
    struct,
)

from tillscope.llm.batches import (
    Columns,
    map_with_columns,
    to_binary_array,
    to_list_array,
    span_coverage_mask,
    map_batches,
    offsets,
    find_run_offsets,
    slice_batches,
)
from tillscope.llm.collisions import find_key_collisions
from tillscope.llm.linking import SKETCH, DuplicateCandidates, sketch
from tillscope.llm.minhash import MinHash
from tillscope.llm.passages import compute_anchor_keys, find_repeated_passages
from tillscope.llm.tables import deduplicate_by_id, pack_row_struct
from tillscope.llm.words import WordBatch
from tillscope.operators.joins import StagedTable
from tillscope.session import run_concurrently
from tillscope.sources.scratch import materialize

MIN_WORDS = 50
# Paragraphs far outnumber documents, so banding is allowed to miss 1 in 10,000 borderline pairs.
PARAGRAPH_SCHEME = MinHash(threshold=0.8, miss=1e-4)

CLEANED_SCHEMA = """text string, n_words long, n_removed_words long,
    removed array<struct<start long, end long>>, n_paragraph_words long, n_passage_words long"""


def _sketches(
    batches: Iterator[pa.RecordBatch], scheme: MinHash, min_words: int
) -> Iterator[Columns]:
    """Yield an anchor-key row per document and a sketch row per line of at least `min_words`."""
    for batch in slice_batches(batches, "text"):
        words = WordBatch.of(batch["text"], lower=True)
        anchor_keys = compute_anchor_keys(words, min_words)
        lines, line_offsets = words.by_line()
        long_lines = np.flatnonzero(lines.counts >= min_words)
        doc_idx = line_offsets.searchsorted(long_lines, "right") - 1
        paragraph_cols = long_lines - line_offsets[doc_idx], *sketch(
            lines, long_lines, scheme
        )
        yield batch["doc_id"], anchor_keys, *[pa.nulls(len(batch))] * len(
            paragraph_cols
        )
        yield batch["doc_id"].take(doc_idx), pa.nulls(len(long_lines)), *paragraph_cols


def _find_candidate_documents(
    texts: DataFrame, paragraphs: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Return documents that have candidate `paragraphs` or shared anchor `keys`, with `text`."""
    lines = paragraphs.select("doc_id", struct("line", "id", "hot").alias("paragraph"))
    matches = (
        lines.unionByName(anchors, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            collect_list("paragraph").alias("paragraphs"),
            collect_list("key").alias("keys"),
        )
    )
    candidates = StagedTable(matches)
    candidate_texts = texts.join(candidates.for_join("doc_id"), "doc_id", "left_semi")
    return materialize(candidate_texts.join(candidates.rows, "doc_id"))


def _find_duplicate_paragraphs(
    candidate_docs: DataFrame, positions: DataFrame, candidates: DuplicateCandidates
) -> DataFrame:
    """Return `doc_id, line` of each paragraph with a near duplicate at a smaller `doc_id, line`."""
    docs = candidate_docs.filter("size(paragraphs) > 0").withColumn(
        "lines", split("text", "\n")
    )
    paragraphs_expr = (
        "inline(transform(paragraphs, one -> struct(one.id, one.hot, lines[one.line])))"
    )
    clusters = candidates.groups(
        docs.selectExpr(paragraphs_expr).toDF("id", "hot", "text")
    )
    members = clusters.rows.union(
        clusters.rows.select("root").distinct().select("root", "root")
    )
    clustered = materialize(positions.join(members, "id"))
    position = struct("doc_id", "line")
    earliest = StagedTable(
        clustered.groupBy("root").agg(F.min(position).alias("first"))
    )
    duplicates = clustered.join(earliest.for_join(), "root").filter(
        position != col("first")
    )
    return duplicates.select("doc_id", "line")


def _find_duplicate_text(
    texts: DataFrame, scheme: MinHash, min_words: int
) -> DataFrame:
    """Return the `lines` and word `spans` that duplicate earlier text, per affected document."""
    sketch_fn = partial(_sketches, scheme=scheme, min_words=min_words)
    sketched = map_batches(
        texts, sketch_fn, f"doc_id long, keys array<long>, line long, {SKETCH}"
    )
    sketches = materialize(sketched.withColumn("id", monotonically_increasing_id()))
    paragraphs = sketches.filter("line IS NOT NULL")
    positions = paragraphs.select("id", "doc_id", "line")
    candidates = DuplicateCandidates(paragraphs, scheme)
    anchors = find_key_collisions(
        sketches.selectExpr("explode(keys) AS key", "doc_id AS id")
    )
    candidate_lines = positions.join(candidates.wanted.for_join(), "id")
    candidate_docs = _find_candidate_documents(
        texts, candidate_lines, anchors.withColumnRenamed("id", "doc_id")
    )

    anchored_docs = candidate_docs.filter("size(keys) > 0").selectExpr(
        "doc_id AS id", "text", "keys"
    )
    lines, passages = run_concurrently(
        texts.sparkSession,
        [
            lambda: _find_duplicate_paragraphs(candidate_docs, positions, candidates),
            lambda: find_repeated_passages(anchored_docs, min_words),
        ],
    )
    spans = passages.select(
        col("id").alias("doc_id"), struct("start", "end").alias("span")
    )
    return (
        lines.unionByName(spans, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(collect_list("line").alias("lines"), collect_list("span").alias("spans"))
    )


def _build_removal_masks(
    words: WordBatch, lines: pa.ListArray, spans: pa.ListArray
) -> list[np.ndarray]:
    """Return two boolean masks: the words in each text's `lines`, and those in its `spans`."""
    line_words, line_offsets = words.by_line()
    line_idx = (
        line_offsets[lines.value_parent_indices().to_numpy()]
        + lines.flatten().to_numpy()
    )
    line_starts = line_words.bounds[line_idx]
    line_ends = line_words.bounds[line_idx + 1]

    text_starts = words.bounds[spans.value_parent_indices().to_numpy()]
    span_starts, span_ends = (
        text_starts + field.to_numpy() for field in spans.flatten().flatten()
    )
    n_words = len(words.starts)
    return [
        span_coverage_mask(line_starts, line_ends, n_words),
        span_coverage_mask(span_starts, span_ends, n_words),
    ]


def _remove_duplicate_text(
    texts: pa.Array, lines: pa.ListArray, spans: pa.ListArray
) -> list:
    """Remove `lines` and `spans` from each text, keeping the whitespace on one side of each cut."""
    words = WordBatch.of(texts)
    paragraph_mask, passage_mask = _build_removal_masks(words, lines, spans)
    removal_mask = paragraph_mask | passage_mask
    word_to_text = np.repeat(np.arange(len(texts)), words.counts)
    runs = find_run_offsets(2 * word_to_text + removal_mask)
    start_word = runs[:-1][removal_mask[runs[:-1]]]
    end_word = runs[1:][removal_mask[runs[:-1]]]
    text_idx = word_to_text[start_word]

    is_prefix = start_word == words.bounds[text_idx]
    is_suffix = end_word == words.bounds[text_idx + 1]
    start_byte = words.starts[start_word]
    end_byte = words.ends[end_word - 1]
    prev_end = np.where(
        is_prefix, words.byte_bounds[text_idx], words.ends[start_word - 1]
    )
    next_start = np.where(
        is_suffix,
        words.byte_bounds[text_idx + 1],
        words.starts.take(end_word, mode="clip"),
    )
    newlines = np.flatnonzero(words.data == ord("\n"))
    ends_line = ~is_prefix & (
        is_suffix
        | (newlines.searchsorted(next_start) > newlines.searchsorted(end_byte))
    )
    cut_starts = np.where(ends_line, prev_end, start_byte)
    cut_ends = np.where(ends_line, end_byte, next_start)

    edges = np.concatenate(
        [[0], np.stack([cut_starts, cut_ends], axis=1).ravel(), [len(words.data)]]
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    ]
    cut_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    cleaned = to_binary_array(
        words.byte_bounds - offsets(cut_ends - cut_starts)[cut_offsets], retained_bytes
    )
    nullable_idx = pa.array(np.arange(len(texts)), mask=np.asarray(texts.is_null()))
    text_starts = words.bounds[text_idx]
    removed_spans = pa.StructArray.from_arrays(
        [start_word - text_starts, end_word - text_starts], ["start", "end"]
    )
    return [
        cleaned.view(pa.large_string()).take(nullable_idx),
        words.counts,
        words.count_words(removal_mask),
        to_list_array(cut_offsets, removed_spans),
        words.count_words(paragraph_mask),
        words.count_words(passage_mask),
    ]


class SubstringDeduplicator:
    """Find and remove text in `docs` (`doc_id`, `text`) that duplicates earlier text.

    A duplicate is a paragraph (a line) of at least `min_words` with an earlier near duplicate, or a
    passage of at least `min_words` that appears verbatim under a smaller `doc_id`. Shorter repeats
    are treated as ordinary language and kept. Documents without duplicates, including null and
    empty ones, are returned unchanged; fully duplicated documents become empty. Rows with a null
    `doc_id` are dropped, and the rest are deduplicated by `doc_id`. Texts are searched in full
    regardless of length, and empty input produces an empty result.
    """

    def __init__(
        self,
        docs: DataFrame,
        scheme: MinHash = PARAGRAPH_SCHEME,
        min_words: int = MIN_WORDS,
    ) -> None:
        if min_words < 1:
            raise ValueError("a repeat has at least one word")
        self._docs = deduplicate_by_id(docs, "doc_id")
        texts = self._docs.select(col("doc_id").cast("long"), "text")
        duplicates = _find_duplicate_text(texts, scheme, min_words)
        staged = StagedTable(
            duplicates, measure="32 + 8 * size(lines) + 32 * size(spans)"
        )
        self._cuts = staged.for_join(extra_bytes=staged.total)

    def _apply(self, rows: DataFrame, keep_cols: list[str]) -> DataFrame:
        joined = rows.join(self._cuts, "doc_id", "left")
        return map_with_columns(
            joined,
            keep_cols,
            ["text", "lines", "spans"],
            _remove_duplicate_text,
            CLEANED_SCHEMA,
        )

    def report(self) -> DataFrame:
        """Return each document's cleaned `text`, `removed` half-open word spans and removal counts.

        Of the removed words, `n_paragraph_words` were found by paragraph MinHash and
        `n_passage_words` by verbatim passage matching; the two counts often overlap.
        """
        cleaned = self._apply(self._docs.select("doc_id", "text"), ["doc_id", "lines"])
        n_paragraphs = coalesce(array_size("lines"), lit(0)).cast("long")
        return cleaned.withColumn("n_duplicate_paragraphs", n_paragraphs).drop("lines")

    def cleaned(self) -> DataFrame:
        """Return the cleaned documents with all their columns, dropping fully duplicated ones."""
        rows = self._docs.select("doc_id", "text", pack_row_struct(self._docs))
        compact_rows = rows.withColumn("row", col("row").withField("text", lit("")))
        retained = self._apply(compact_rows, ["row"]).filter(
            "n_removed_words < n_words OR n_words = 0"
        )
        cleaned_row = col("row").withField("text", col("text"))
        return retained.select(cleaned_row.alias("row")).select("row.*")
