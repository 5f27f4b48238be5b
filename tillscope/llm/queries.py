"""Queries that run the corpus operators on a dataset's full tables with production settings."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, broadcast, col, crc32, lit, sha2, size

from tillscope.llm import (
    bpe,
    embeddings,
    language_model,
    licenses,
    mixing,
    quality,
    token_files,
)
from tillscope.llm.batches import map_with_columns, from_lists
from tillscope.llm.chats import ChatLog
from tillscope.llm.clustering import fit_centroids
from tillscope.llm.minhash import MinHash
from tillscope.llm.near_duplicates import MinHashDeduplicator
from tillscope.llm.negatives import mine_hard_negatives
from tillscope.llm.substrings import SubstringDeduplicator
from tillscope.llm.tables import deduplicate_by_id
from tillscope.llm.word_counts import WordCounts
from tillscope.sources.dataset import Dataset
from tillscope.sources.scratch import materialize, new_path

WEIGHT_CYCLE = (5, 2, 1)
MAX_PASSES = 3
ANCHOR_SPACING = 100


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("documents")


def plan_standard_mix(mixer: mixing.CorpusMixer) -> DataFrame:
    """Plan a mix with the corpus's total word count, cycling source weights through 5, 2 and 1."""
    return mixer.plan(
        mixing.assign_cyclic_weights(mixer.sources, WEIGHT_CYCLE), max_passes=MAX_PASSES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word quota in the standard mix."""
    mixer = mixing.CorpusMixer(_read_documents(spark, data_dir))
    return mixer.quotas(plan_standard_mix(mixer)).drop("share")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their positions and their most restrictive terms."""
    return licenses.detect_licenses(_read_documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group at a cosine threshold of 0.95."""
    return embeddings.find_near_duplicates(Dataset(spark, data_dir).read("embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return MinHashDeduplicator(
        _read_documents(spark, data_dir), MinHash(threshold=0.85)
    ).components()


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask and whether it passes the standard policy."""
    rule_results = quality.evaluate_rules(_read_documents(spark, data_dir))
    return quality.apply_policy(
        rule_results.withColumn("base_failed", quality.MINIMAL_POLICY.violations() != 0)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicates of earlier paragraphs and passages removed."""
    return SubstringDeduplicator(_read_documents(spark, data_dir)).report()


def _token_counts_and_checksums(lists: pa.ListArray) -> list:
    bounds, ids = from_lists(lists)
    ids = ids.astype("<u4")
    checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())]
    return [bounds[1:] - bounds[:-1], checksums]


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token shards, then read back and checksum each document."""
    path = new_path(spark, "tokens")
    token_files.write_tokens(_read_documents(spark, data_dir), path)
    stored_docs = token_files.read_documents(spark, path)
    added_schema = "n_tokens long, ids_crc32 long"
    return map_with_columns(
        stored_docs,
        ["doc_id", "start"],
        ["ids"],
        _token_counts_and_checksums,
        added_schema,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    decoded = bpe.decode(
        bpe.encode(_read_documents(spark, data_dir)), keep=["doc_id", "ids"]
    )
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding snapshots of longer conversations."""
    return ChatLog(Dataset(spark, data_dir).read("conversations")).render()


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with inertia values and a centroid digest."""
    model = fit_centroids(
        Dataset(spark, data_dir).read("embeddings"), k=40, dimensions=64, seed=2
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    summary_cols = (
        "cluster",
        "cluster_inertia",
        "inertia",
        digest.alias("centroid_sha256"),
    )
    enriched = model.assignments.join(
        broadcast(model.summary().select(*summary_cols)), "cluster"
    )
    return enriched.select("vec_id", "cluster", *enriched.columns[2:])


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine hard negatives for every hundredth embedding from all the others."""
    vectors = Dataset(spark, data_dir).read("embeddings")
    return mine_hard_negatives(vectors, is_anchor=col("vec_id") % ANCHOR_SPACING == 0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word-count and attention models (20% holdout)."""
    held_out = (crc32(col("doc_id").cast("string")) % 5 == 1).alias("held_out")
    docs = deduplicate_by_id(
        _read_documents(spark, data_dir).select("doc_id", held_out, "text"), "doc_id"
    )
    counts = WordCounts(docs.filter("NOT held_out"))
    baseline = counts.score(docs).withColumn(
        "train_tokens", lit(counts.tokens).cast("long")
    )

    tokenizer = language_model.SubwordTokenizer.of()
    encoded = materialize(tokenizer.encode(docs, keep=["doc_id", "held_out"]))
    model = language_model.train(encoded.filter("NOT held_out"), tokenizer)
    return (
        model.score(encoded, keep=["doc_id", "held_out"])
        .join(baseline, "doc_id")
        .select(
            *[
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known",
                "train_tokens",
                "base_score",
            ],
            *["score", "n_subwords", "perplexity"],
        )
    )
