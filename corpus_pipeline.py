"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes a SparkSession, the output of the previous stage, and the dataset directory.
All stages except the last preserve the `documents` columns. Every stage handles texts of any length
without truncation and accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillscope.llm import bpe, quality
from tillscope.llm.mixing import CorpusMixer
from tillscope.llm.near_duplicates import MinHashDeduplicator
from tillscope.llm.queries import plan_standard_mix
from tillscope.llm.substrings import SubstringDeduplicator
from tillscope.sources import scratch
from tillscope.sources.dataset import Dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return quality.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (the lowest `doc_id`) and drop rows with a null ID."""
    return MinHashDeduplicator(docs).survivors()


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages, recompute `n_chars`, and drop emptied documents."""
    deduplicated_df = SubstringDeduplicator(docs).cleaned()
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard source mix, in which each document appears zero to three times."""
    mixer = CorpusMixer(docs)
    return mixer.draw(plan_standard_mix(mixer))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `ids` and `n_tokens` for each row; null text has no token IDs."""
    encoded_df = bpe.encode(docs, keep=["doc_id", "source"])
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, saving each stage's output and dropping its scratch tables."""
    docs = Dataset(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        path = scratch.new_path(spark, name)
        with scratch.scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
