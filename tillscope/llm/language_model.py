"""Train a causal self-attention model on a full corpus and score texts with it.

Training runs for one epoch. Texts are split by hash into a few stages of increasing size. In each
stage, every task trains a replica of the network on its partition, and a Spark aggregation averages
the replicas. Only the network, whose size is bounded by the vocabulary, is ever broadcast or
collected, and a failed task restarts from the stage's broadcast.

Each text is split into overlapping windows aligned to its start, so every token is predicted
exactly once, using context from its own text only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from tillscope.llm.attention import Architecture, AttentionNetwork
from tillscope.llm.batches import (
    Columns,
    map_with_columns,
    to_binary_array,
    map_batches,
    matrix_to_list_array,
    offsets,
    concat_ranges,
    slice_batches,
    get_text_buffers,
)
from tillscope.llm.pieces import (
    TEXT_SLICE_BYTES,
    default_tokenizer_path,
    library_encoder,
    read_tokenizer,
)
from tillscope.llm.words import is_whitespace, lower_ascii
from tillscope.sources.files import VersionedJsonLog

# Relative share of the corpus in each stage. Replicas are averaged after every stage.
STAGE_SHARES = (1, 3, 12, 48)
LEARNING_RATE = 0.4
# Batch size grows with the square root of the tokens a task has seen, clipped to this range.
BATCH_TOKENS = (2**10, 2**15)
BATCH_GROWTH = 24
# Windows are built and shuffled within slices of this many bytes of token ids.
SLICE_BYTES = 2**22


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and normalise whitespace to a single space before each word."""
    bounds, data = get_text_buffers(texts)
    data = np.insert(lower_ascii(data), bounds[:-1], ord(" "))
    is_space = is_whitespace(data)
    data[is_space & (data != ord(" "))] = ord(" ")
    extra_spaces = np.flatnonzero(is_space & np.append(is_space[1:], True))
    bounds = bounds + np.arange(len(bounds))
    return to_binary_array(
        bounds - extra_spaces.searchsorted(bounds), np.delete(data, extra_spaces)
    )


@dataclass(frozen=True)
class SubwordTokenizer:
    """A byte-level BPE tokenizer with `size` token ids, plus one extra end-of-text id."""

    path: str
    size: int

    @classmethod
    def of(cls, tokenizer_path: str | None = None) -> SubwordTokenizer:
        """Load a tokenizer file, which must be available at the same path on every executor."""
        path = tokenizer_path or default_tokenizer_path()
        spec = read_tokenizer(path)
        added_ids = (token["id"] for token in spec["added_tokens"])
        return cls(path, max(*spec["model"]["vocab"].values(), *added_ids) + 1)

    @property
    def _kind(self) -> np.dtype:
        return np.min_scalar_type(self.size).newbyteorder("<")

    def encode(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Tokenize each lowercased text, returning the `keep` columns and packed `subwords` ids.

        Null text is treated as empty. The type and amount of whitespace do not affect the result.
        """

        def encode_batch(texts: pa.Array) -> Columns:
            bounds, ids = library_encoder(self.path).encode(_normalise_texts(texts))
            return [
                to_binary_array(self._kind.itemsize * bounds, ids.astype(self._kind))
            ]

        return map_with_columns(
            docs, keep, ["text"], encode_batch, "subwords binary", TEXT_SLICE_BYTES
        )

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flat array of token ids."""
        bounds, data = get_text_buffers(packed)
        return bounds // self._kind.itemsize, data.view(self._kind)


class _ContextWindows:
    """Sliding windows over a batch of texts, with each text padded on both sides by `eos_id`."""

    def __init__(
        self, bounds: np.ndarray, symbols: np.ndarray, eos_id: int, shape: Architecture
    ):
        target_counts = np.diff(bounds) + 1
        left_padding = shape.context + 1 - shape.stride
        window_counts = -(-target_counts // shape.stride)
        self.bounds = offsets(window_counts)
        self._stride = shape.stride
        padded = np.insert(symbols, np.repeat(bounds, shape.context + 1), eos_id)
        first_starts = (
            bounds[:-1] + (shape.context + 1) * np.arange(1, len(bounds)) - left_padding
        )
        window_offsets = shape.stride * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        self._starts = np.repeat(first_starts, window_counts) + window_offsets
        self._left = np.repeat(target_counts, window_counts) - window_offsets
        self._views = np.lib.stride_tricks.sliding_window_view(
            padded, shape.context + 1
        )

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, index: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._views[self._starts[index]],
            np.arange(self._stride) < self._left[index, None],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A network and its token-id-to-symbol map. Ids unseen in training share the last symbol."""

    subwords: SubwordTokenizer
    symbols: np.ndarray
    network: AttentionNetwork

    def _windows(self, bounds: np.ndarray, symbols: np.ndarray) -> _ContextWindows:
        return _ContextWindows(bounds, symbols, self.symbols[-1], self.network.shape)

    def _scores(self, packed: pa.Array) -> Columns:
        bounds, ids = self.subwords.unpack(packed)
        symbols = self.symbols.take(ids)
        oov_symbol = self.network.class_bounds[-1] - 1
        windows = self._windows(bounds, symbols)
        batch_size = BATCH_TOKENS[1] // self.network.shape.stride
        batches = (
            windows[start : start + batch_size]
            for start in range(0, len(windows), batch_size)
        )
        log_probs = np.concatenate(
            [np.log(self.network.run(*batch)).sum(axis=1) for batch in batches]
        )
        oov_counts = np.diff(np.flatnonzero(symbols == oov_symbol).searchsorted(bounds))
        num_oov_ids = max(np.count_nonzero(self.symbols == oov_symbol), 1)
        scores = np.add.reduceat(
            log_probs, windows.bounds[:-1]
        ) - oov_counts * math.log(num_oov_ids)
        return np.diff(bounds) + 1, scores / math.log(10)

    def score(
        self, encoded_df: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Score each row produced by `SubwordTokenizer.encode`.

        Returns the `keep` columns, `n_subwords`, `score` and `perplexity`. The score is the log10
        probability of the untruncated text, including the end-of-text token, and is always finite,
        even for empty text. Rows are scored independently without a shuffle, so duplicates and null
        ids are preserved and empty input gives empty output. Other columns are not read.
        """
        broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(self)

        def score_batch(packed: pa.Array) -> Columns:
            return broadcast_model.value._scores(packed)

        score_schema = "n_subwords long, score double"
        scored_df = map_with_columns(
            encoded_df, keep, ["subwords"], score_batch, score_schema, SLICE_BYTES
        )
        return scored_df.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_subwords"))
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as the latest version in `model_dir`."""
        network = self.network
        arrays = dict(
            symbols=self.symbols, bounds=network.class_bounds, weights=network.weights
        )
        settings = {"subwords": asdict(self.subwords), "shape": asdict(network.shape)}
        VersionedJsonLog(spark, model_dir).save(
            settings | {name: arrays[name].tolist() for name in arrays}
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LanguageModel:
        """Load the latest model version from `model_dir`."""
        saved = VersionedJsonLog(spark, model_dir).load()
        tokenizer = SubwordTokenizer(**saved["subwords"])
        weights = np.array(saved["weights"], np.float32)
        network = AttentionNetwork(
            Architecture(**saved["shape"]), np.array(saved["bounds"]), weights
        )
        return cls(
            tokenizer,
            np.array(saved["symbols"], np.min_scalar_type(tokenizer.size)),
            network,
        )


def _count_token_ids(encoded_df: DataFrame, tokenizer: SubwordTokenizer) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(tokenizer.size + 1, np.int64)
        for batch in batches:
            counts += np.bincount(
                tokenizer.unpack(batch["subwords"])[1], minlength=len(counts)
            )
            counts[-1] += len(batch)
        yield np.flatnonzero(counts), counts[counts > 0]

    totals_df = (
        map_batches(encoded_df, count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
    )
    return np.bincount(
        *map(np.asarray, totals_df.toArrow().columns), minlength=tokenizer.size + 1
    )


def _init_model(
    counts: np.ndarray, tokenizer: SubwordTokenizer, shape: Architecture, seed: int
) -> LanguageModel:
    counts[-1] = max(counts[-1], 1)
    seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    symbols = np.full(len(counts), len(seen_ids), np.min_scalar_type(len(seen_ids)))
    symbols[seen_ids] = np.arange(len(seen_ids))
    network = AttentionNetwork.untrained(np.append(counts[seen_ids], 1), shape, seed)
    return LanguageModel(tokenizer, symbols, network)


def _train_partition(
    batches: Iterator[pa.RecordBatch], start: Broadcast, seed: int
) -> Iterator[Columns]:
    """Run Adagrad on one partition and yield each weight row with its squared gradient sums."""
    model = start.value[0]
    grad_sq_sums = start.value[1].copy()
    network = replace(model.network, weights=model.network.weights.copy())
    permute = np.random.default_rng(seed).permutation
    num_tokens = 0
    for batch_slice in slice_batches(batches, "subwords", SLICE_BYTES):
        bounds, ids = model.subwords.unpack(batch_slice["subwords"])
        windows = model._windows(bounds, model.symbols.take(ids))
        queue = permute(len(windows))
        while len(queue):
            batch_size = (
                np.clip(BATCH_GROWTH * math.isqrt(num_tokens), *BATCH_TOKENS)
                // network.shape.stride
            )
            (batch, target_mask), queue = (
                windows[queue[: batch_size + 1]],
                queue[batch_size + 1 :],
            )
            gradient = np.zeros_like(grad_sq_sums)
            network.run(batch, target_mask, gradient)
            grad_sq_sums += gradient * gradient
            network.weights -= LEARNING_RATE * gradient / np.sqrt(grad_sq_sums)
            num_tokens += np.count_nonzero(target_mask)
    if num_tokens:
        state = np.hstack([network.weights, grad_sq_sums])
        yield np.arange(len(state)), np.full(
            len(state), num_tokens
        ), matrix_to_list_array(state)


def train(
    encoded_df: DataFrame,
    tokenizer: SubwordTokenizer,
    shape: Architecture = Architecture(),
    seed: int = 0,
) -> LanguageModel:
    """Train a model on every token in the output of `SubwordTokenizer.encode`.

    The input should be persisted: it is read once to count tokens and once per stage. Duplicate
    rows are trained on each time they occur. Empty input returns an untrained model that still
    produces finite scores. The weights vary slightly with the input partitioning.
    """
    subwords_df = encoded_df.select("subwords")
    model = _init_model(
        _count_token_ids(subwords_df, tokenizer), tokenizer, shape, seed
    )
    grad_sq_sums = np.ones_like(model.network.weights)
    num_tokens = col("tokens").cast("double")
    bucket = pmod(xxhash64("subwords"), sum(STAGE_SHARES))
    weighted_means = [
        F.sum(col("state")[i] * num_tokens) / F.sum(num_tokens)
        for i in range(2 * shape.width)
    ]
    for first_bucket, end_bucket in pairwise(accumulate(STAGE_SHARES, initial=0)):
        broadcast_state = encoded_df.sparkSession.sparkContext.broadcast(
            (model, grad_sq_sums)
        )
        train_fn = partial(_train_partition, start=broadcast_state, seed=seed)
        schema = "row long, tokens long, state array<float>"
        replicas_df = map_batches(
            subwords_df.filter(bucket.between(first_bucket, end_bucket - 1)),
            train_fn,
            schema,
        )
        averaged = (
            replicas_df.groupBy("row").agg(*weighted_means).toArrow().sort_by("row")
        )
        broadcast_state.unpersist()
        if len(averaged):
            state = np.column_stack(averaged.columns[1:]).astype(np.float32)
            weights, grad_sq_sums = map(np.ascontiguousarray, np.hsplit(state, 2))
            model = replace(model, network=replace(model.network, weights=weights))
    return model
