"""Store token ids as grammar-compressed shards, with random access by document or token offset.

A token store is a directory with two Parquet tables, so Spark's commit protocol covers it on any
file system and a lost executor leaves no partially written shard.

`shards` has one row per shard, in ascending `doc_id` order across files. Besides `first_doc_id`,
`last_doc_id`, `n_tokens` and `symbol_bytes` (2 or 4), its columns are little-endian arrays:

    doc_ids        int64   the ids of the documents in the shard
    symbol_bounds  uint32  each document's start offset in `sequence`, plus the final end offset
    alphabet       int32   the token id of each terminal symbol
    rules          symbol  the left and right symbol of each nonterminal symbol
    rule_lengths   uint32  the number of tokens that each rule expands to
    sequence       symbol  the compressed documents

`index` holds each shard's `shard_start`, its global token offset. It is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from tillscope.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    offsets,
    slice_batches,
)
from tillscope.llm.grammar import Grammar, compress
from tillscope.llm.pieces import (
    TEXT_SLICE_BYTES,
    default_tokenizer_path,
    library_encoder,
)
from tillscope.llm.tables import deduplicate_by_id
from tillscope.operators.ranking import with_preceding_aggregates

SHARD_TOKENS = 2**19

SHARD_SCHEMA = """first_doc_id long, last_doc_id long, n_tokens long, symbol_bytes int, doc_ids binary,
    symbol_bounds binary, alphabet binary, rules binary, rule_lengths binary, sequence binary"""
INDEX_SCHEMA = "first_doc_id long, n_tokens long, shard_start long"

# Rows are large and already compressed; small row groups limit reader memory usage.
SHARD_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}


def _build_shard_row(
    doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
) -> Columns:
    grammar = compress(token_ids, offsets(lengths))
    symbol_bytes = grammar.sequence.itemsize
    arrays = [
        doc_ids.astype("<i8"),
        grammar.symbol_bounds.astype("<u4"),
        grammar.alphabet.astype("<i4"),
        grammar.rules.astype(f"<u{symbol_bytes}"),
        grammar.rule_lengths.astype("<u4"),
        grammar.sequence.astype(f"<u{symbol_bytes}"),
    ]
    values = [
        doc_ids[0],
        doc_ids[-1],
        len(token_ids),
        symbol_bytes,
        *(array.tobytes() for array in arrays),
    ]
    return [[value] for value in values]


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int,
) -> Iterator[Columns]:
    doc_ids = np.empty(0, np.int64)
    lengths = np.empty(0, np.int64)
    token_ids = np.empty(0, np.int32)
    for batch in slice_batches(batches, "text", TEXT_SLICE_BYTES):
        batch_offsets, encoded = library_encoder(tokenizer_path).encode(batch["text"])
        doc_ids = np.concatenate([doc_ids, batch["doc_id"].to_numpy()])
        lengths = np.concatenate([lengths, np.diff(batch_offsets) + 1])
        token_ids = np.concatenate(
            [token_ids, np.insert(encoded, batch_offsets[1:], end_id)]
        )
        while len(token_ids) >= shard_tokens:
            doc_offsets = offsets(lengths)
            n_docs = np.searchsorted(doc_offsets, shard_tokens)
            yield _build_shard_row(
                doc_ids[:n_docs], lengths[:n_docs], token_ids[: doc_offsets[n_docs]]
            )
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            token_ids = token_ids[doc_offsets[n_docs] :]
    if len(doc_ids):
        yield _build_shard_row(doc_ids, lengths, token_ids)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode `docs` (`doc_id`, `text`) with the tokenizers library into a new store at `path`.

    `end_id` is appended to each document, so a null or empty text encodes to that single token.
    A shard is closed once it reaches `shard_tokens`; documents are never split across shards. Rows
    with a null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and other columns are
    not read. Empty input produces an empty store. An existing store is never overwritten.
    """
    if end_id < 0 or shard_tokens < 1:
        raise ValueError(
            "need an end id of at least 0 and shards of at least one token"
        )
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"), "doc_id")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokenizer_path = tokenizer_path or default_tokenizer_path()
    encode_fn = partial(
        _encode_shards,
        tokenizer_path=tokenizer_path,
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    map_batches(sorted_texts, encode_fn, SHARD_SCHEMA).write.options(
        **SHARD_OPTIONS
    ).parquet(f"{path}/shards")

    shard_sizes = _read_shards(docs.sparkSession, path).select(
        "first_doc_id", "n_tokens"
    )
    index = with_preceding_aggregates(
        shard_sizes, [], ["first_doc_id"], {"shard_start": col("n_tokens")}
    )
    index.write.parquet(f"{path}/index")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, Grammar]]:
    """Yield each shard's global token offset, document ids and grammar."""
    for batch in batches:
        for row in batch.to_pylist():
            symbol_dtype = f"<u{row['symbol_bytes']}"
            grammar = Grammar(
                np.frombuffer(row["alphabet"], "<i4"),
                np.frombuffer(row["rules"], symbol_dtype).reshape(-1, 2),
                np.frombuffer(row["rule_lengths"], "<u4"),
                np.frombuffer(row["sequence"], symbol_dtype),
                np.frombuffer(row["symbol_bounds"], "<u4"),
            )
            yield row["shard_start"], np.frombuffer(row["doc_ids"], "<i8"), grammar


def read_documents(
    spark: SparkSession,
    path: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read the stored documents in an inclusive id range, or all of them by default.

    Each row has a `doc_id`, its `start` (global token offset) and its token `ids`.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_start, doc_ids, grammar in _deserialize_shards(batches):
            start_idx = doc_ids.searchsorted(first_doc_id)
            end_idx = doc_ids.searchsorted(last_doc_id, "right")
            if start_idx < end_idx:
                bounds = grammar.document_bounds()[start_idx : end_idx + 1]
                token_ids = to_list_array(
                    bounds - bounds[0], grammar.expand(bounds[0], bounds[-1])
                )
                yield doc_ids[start_idx:end_idx], shard_start + bounds[:-1], token_ids

    overlaps = (col("last_doc_id") >= first_doc_id) & (
        col("first_doc_id") <= last_doc_id
    )
    index = _read_index(spark, path).drop("n_tokens")
    shards = _read_shards(spark, path).filter(overlaps).join(index, "first_doc_id")
    return map_batches(
        shards, decode_documents, "doc_id long, start long, ids array<int>"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at global offsets `[start, stop)`, as one `start, ids` row per shard."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_start, _, grammar in _deserialize_shards(batches):
            local_start = max(start - shard_start, 0)
            token_ids = grammar.expand(
                local_start, min(stop - shard_start, grammar.document_bounds()[-1])
            )
            yield [shard_start + local_start], to_list_array(
                np.array([0, len(token_ids)]), token_ids
            )

    shard_end = col("shard_start") + col("n_tokens")
    overlaps = greatest("shard_start", lit(start)) < least(shard_end, lit(stop))
    index = _read_index(spark, path).filter(overlaps).drop("n_tokens")
    min_id, max_id = index.agg(F.min("first_doc_id"), F.max("first_doc_id")).first()
    shards = _read_shards(spark, path).filter(
        col("first_doc_id").between(min_id, max_id)
    )
    return map_batches(
        shards.join(index, "first_doc_id"), decode_range, "start long, ids array<int>"
    )
