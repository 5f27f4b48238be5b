"""Tests for the corpus pipeline and full-table queries on sample tables and synthetic cases."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import collect_by_key
from tillscope.llm import bpe, queries
from tillscope.llm.pieces import default_tokenizer_path
from tillscope.sources.dataset import Dataset
from tillscope.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text("passage", 60)
    clean_texts = [generate_text(i, 150) for i in range(8)]
    texts_to_drop = [
        clean_texts[0],
        apply_random_edits(clean_texts[1], 0, 1),
        clean_texts[2].upper(),
        *EDGE_CASE_TEXTS[:6],
    ]
    texts = [
        *clean_texts[:6],
        f"{clean_texts[6]} {passage}",
        f"{passage} {clean_texts[7]}",
        *texts_to_drop,
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[3], (None, clean_texts[4], None)], DOCUMENTS_SCHEMA)
    )
    results = [docs.withColumn("n_chars", length("text").cast("long"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    raw_df, filtered_df, deduplicated_df, cleaned_df, mixed_df, encoded_df = results

    assert all(
        df.dtypes == raw_df.dtypes
        for df in (filtered_df, deduplicated_df, cleaned_df, mixed_df)
    )
    assert {row.doc_id for row in filtered_df.collect()} == {*range(10), None}
    assert collect_by_key(deduplicated_df, "text") == dict(enumerate(texts[:8]))
    expected = dict(enumerate([*texts[:7], clean_texts[7]]))
    assert collect_by_key(cleaned_df, "text") == expected
    assert collect_by_key(cleaned_df, "n_chars") == {
        doc_id: len(text) for doc_id, text in expected.items()
    }
    assert (
        collect_by_key(bpe.decode(encoded_df), "text")
        == collect_by_key(mixed_df, "text")
        == expected
    )


def test_full_run_reweights_sources_and_does_not_truncate_long_text(spark, tmp_path):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 60_000)
    texts = [
        *(generate_text(i, 200) for i in range(150)),
        passage,
        f"{long_text} {passage}",
    ]
    sources = ["b", "c", "c"] * 50 + ["a", "a"]
    columns = {"doc_id": range(len(texts)), "text": texts, "source": sources}
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    rows = bpe.decode(encoded_df, keep=["doc_id", "source"]).collect()
    assert all(row.text == [*texts[:-1], long_text][row.doc_id] for row in rows)
    source_counts = Counter(row.source for row in rows)
    assert 151 in {row.doc_id for row in rows}
    assert (
        abs(source_counts["b"] - 90_060 / 4 / 200) < 1
        and abs(source_counts["c"] - 90_060 / 8 / 200) < 1
    )


def test_empty_table_passes_through_every_stage(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (encoded_df.columns, encoded_df.collect()) == (
        ["doc_id", "source", "ids", "n_tokens"],
        [],
    )


def test_token_query_checksums_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    offset = 0
    expected_store = {}
    expected_round_trip = {}
    for doc_id, text in sorted(
        collect_by_key(Dataset(spark, small_dir).read("documents"), "text").items()
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        contents = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(content.encode()).hexdigest() for content in contents]
        expected_round_trip[doc_id] = len(ids), *digests
        expected_store[doc_id] = (
            offset,
            len(ids) + 1,
            zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 0)),
        )
        offset += len(ids) + 1
    round_trip_df = queries.bpe_round_trip(spark, small_dir)
    store_df = queries.token_store(spark, small_dir)
    assert (
        collect_by_key(round_trip_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected_round_trip
    )
    assert collect_by_key(store_df, "start", "n_tokens", "ids_crc32") == expected_store
