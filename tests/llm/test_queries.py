"""Test corpus queries against SQL or Python references on sample and synthetic edge-case tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    windows,
    split_words,
)
from tests.llm.test_chats import render_chatml
from tests.rows import collect_by_key
from tillscope.llm import quality, queries, queries_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, tmp_path):
    if request.param == "sample":
        return request.getfixturevalue("medium_dir")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            apply_random_edits(generate_text("family", 100), i, i % 3)
            for i in range(12)
        ),
    ]
    rng = np.random.default_rng(0)
    similar_vectors = (rng.normal(size=64) + 0.23 * rng.normal(size=(40, 64))).tolist()
    tied_vectors = (rng.integers(-1, 2, size=(400, 64)) / 256).tolist()
    edge_case_vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0] * 63 + [None],
        [np.nan] * 64,
        [np.inf] * 64,
        [1.0, 2.0],
    ]
    vectors = [
        *similar_vectors,
        *[similar_vectors[0]] * 30,
        *edge_case_vectors,
        *tied_vectors,
    ]
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    labels = [None if i % 31 == 30 else i % 3 + 7 for i in range(len(vectors))]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "embeddings": {
            "vec_id": range(len(vectors)),
            "embedding": embeddings,
            "label": labels,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_near_duplicate_vectors_match_sql(spark, folder):
    result_df = queries.near_duplicate_vectors(spark, folder)
    assert_matches_sql(result_df, folder, queries_sql.NEAR_DUPLICATE_VECTORS)


def test_near_duplicate_documents_match_sql(spark, folder):
    result_df = queries.near_duplicate_documents(spark, folder)
    assert_matches_sql(result_df, folder, queries_sql.NEAR_DUPLICATE_DOCUMENTS)


def test_base_quality_metrics_match_sql(spark, folder):
    quality_df = queries.quality_ledger(spark, folder)
    base_metrics_df = quality_df.select(
        "doc_id", *quality.METRIC_COLUMNS[:5], "base_failed"
    )
    assert_matches_sql(base_metrics_df, folder, queries_sql.BASE_QUALITY_MEASURES)


def test_vector_clusters_match_sql(spark, folder):
    assert_matches_sql(
        queries.vector_clusters(spark, folder), folder, queries_sql.VECTOR_CLUSTERS
    )


def test_mined_negatives_match_sql(spark, folder):
    assert_matches_sql(
        queries.mined_negatives(spark, folder), folder, queries_sql.MINED_NEGATIVES
    )


def sample(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def test_source_mix_word_counts_are_close_to_targets(spark, medium_dir):
    quotas = collect_by_key(
        queries.source_mix(spark, medium_dir), "size", "target", "taken"
    )
    sampled_words = Counter()
    for doc in sample(medium_dir, "documents"):
        size, target, n_words = quotas[doc["doc_id"]]
        assert size == len(split_words(doc["text"])) and 0 <= n_words <= 3 * size
        sampled_words[doc["source"], target] += n_words
    max_doc_size = max(size for size, *_ in quotas.values())
    assert all(
        abs(n_words - target) <= max_doc_size
        for (_, target), n_words in sampled_words.items()
    )


def test_license_scan_detects_notices_in_sample(spark, medium_dir):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    assert collect_by_key(queries.license_scan(spark, medium_dir), "licenses") == {
        doc["doc_id"]: [
            license_id
            for license_id in notices
            if notices[license_id].lower() in doc["text"].lower()
        ]
        for doc in sample(medium_dir, "documents")
    }


def test_removes_passages_seen_in_earlier_sample_documents(spark, small_dir):
    removals = collect_by_key(
        queries.repeated_substrings(spark, small_dir), "removed", "n_passage_words"
    )
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (doc["doc_id"], doc["text"]) for doc in sample(small_dir, "documents")
    ):
        doc_windows = enumerate(windows(split_words(text, lower=True), 50))
        starts = [
            start
            for start, window in doc_windows
            if first_doc_by_window.setdefault(window, doc_id) < doc_id
        ]
        duplicate_positions, (spans, count) = {
            pos + offset for pos in starts for offset in range(50)
        }, removals[doc_id]
        assert count == len(duplicate_positions) and duplicate_positions <= {
            pos for span in spans for pos in range(*span)
        }


def test_sample_conversations_are_rendered_in_turn_order(spark, small_dir):
    chats = defaultdict(list)
    for turn in sorted(
        sample(small_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        chats[turn["conv_id"]].append((turn["role"], turn["text"]))
    texts = {render_chatml(turns) for turns in chats.values()}
    prefixes = {
        render_chatml(turns[:length])
        for turns in chats.values()
        for length in range(len(turns))
    }
    actual = collect_by_key(queries.formatted_chats(spark, small_dir), "text")
    assert sorted(actual.values()) == sorted(texts - prefixes)
