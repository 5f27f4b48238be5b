"""A unigram model over the full corpus vocabulary, used as a baseline for language models.

The vocabulary grows with the corpus, so it is stored as a table. Only its head, a bounded number of
the most frequent words, is broadcast. Those words make up most of any text and would skew a join;
the long tail is looked up with a join. Words are identified by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
)

from tillscope.llm.batches import (
    Columns,
    map_with_columns,
    to_list_array,
    map_batches,
    slice_batches,
)
from tillscope.llm.tables import column
from tillscope.llm.words import WordBatch
from tillscope.operators.joins import StagedTable
from tillscope.sources.scratch import materialize

SMOOTHING = 0.5
MAX_HEAD_WORDS = 2**20
# Number of tokens a task buffers before emitting partial counts.
COUNT_BUFFER_SIZE = 2**22

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score")
_END_TOKEN_HASH = 0


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text token offsets and the word hashes, with an end token after each text."""
    words = WordBatch.of(texts, lower=True)
    hashes = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN_HASH)
    return words.bounds + np.arange(len(words.bounds)), hashes


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer: list[np.ndarray] = []
    for batch in slice_batches(batches, "text"):
        buffer.append(_hash_tokens(batch["text"])[1])
        if sum(map(len, buffer)) >= COUNT_BUFFER_SIZE:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


class WordCounts:
    """Unigram counts over the ASCII-lowercased `text` of `docs`, with one end token per row.

    `tokens` is the total token count. Null text is treated as empty, and rows are not deduplicated.
    """

    def __init__(self, docs: DataFrame, head_words: int = MAX_HEAD_WORDS) -> None:
        partial_counts = map_batches(
            docs.select("text"), _count_tokens, "word long, count long"
        )
        counts = StagedTable(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "count"
        )
        self.tokens = counts.total
        self._whole = counts.total + SMOOTHING * (counts.count + 1)

        freq_bucket = floor(log2("count"))
        bucket_sizes = dict(counts.rows.groupBy(freq_bucket).count().collect())
        head_sizes = {
            cutoff: sum(n for bucket, n in bucket_sizes.items() if bucket >= cutoff)
            for cutoff in range(65)
        }
        in_head = freq_bucket >= min(
            cutoff for cutoff, size in head_sizes.items() if size <= head_words
        )
        words, frequencies = map(
            np.asarray, counts.rows.where(in_head).toArrow().columns
        )
        log_probs = np.log10((np.append(frequencies, 0) + SMOOTHING) / self._whole)
        self._head = docs.sparkSession.sparkContext.broadcast(
            (pd.Index(words), log_probs)
        )
        self._tail = counts.rows.where(~in_head)

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keep` columns, `n_tokens`, `n_known` and `base_score` for each row of `docs`.

        The score is the sum of log10((count + 0.5) / (tokens + 0.5 * (distinct words + 1))) over
        the full text, without truncation. Duplicate rows and null ids are preserved, and empty
        input produces an empty result.
        """
        head_broadcast = self._head

        def score_head_words(texts: pa.Array) -> Columns:
            (words, log_probs), (bounds, tokens) = head_broadcast.value, _hash_tokens(
                texts
            )
            head_idx = words.get_indexer(tokens)
            missing = np.flatnonzero(head_idx < 0)
            tail_tokens = to_list_array(missing.searchsorted(bounds), tokens[missing])
            return (
                np.diff(bounds),
                np.add.reduceat(log_probs[head_idx], bounds[:-1]),
                tail_tokens,
            )

        keep_cols = [column(name) for name in keep if name.lower() not in SCORE_COLUMNS]
        packed = docs.select(struct(*keep_cols).alias("kept"), "text")
        score_schema = "n_tokens long, so_far double, others array<long>"
        head_scores = map_with_columns(
            packed, ["kept"], ["text"], score_head_words, score_schema
        )
        rows = materialize(head_scores.withColumn("row", monotonically_increasing_id()))
        tail_matches = rows.selectExpr("row", "explode(others) AS word").join(
            self._tail, "word"
        )
        correction = F.sum(log10(col("count") + SMOOTHING) - math.log10(SMOOTHING))
        corrections = tail_matches.groupBy("row").agg(
            count("*").alias("found"), correction.alias("gain")
        )
        return (
            rows.withColumn("others", F.size("others"))
            .join(corrections, "row", "left")
            .selectExpr(
                "kept.*",
                "n_tokens",
                "n_tokens - others + zeroifnull(found) AS n_known",
                "so_far + zeroifnull(gain) AS base_score",
            )
        )
