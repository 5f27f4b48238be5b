"""Mix sources to target weights by hash-based sampling, without sorting the documents.

A source's target is met by full passes over it plus one partial pass, which samples the documents
whose id hashes to at most a threshold. The threshold is found in a histogram of word counts by hash
bucket, refining only the bucket where the budget runs out. All budgets use the same hash, so a
smaller mix is a subset of every larger one.

Sources stay in DataFrames throughout: there may be millions, and one may hold most documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillscope.llm.tables import deduplicate_by_id, pack_row_struct
from tillscope.llm.words import word_count
from tillscope.operators.joins import StagedTable, join_dimension
from tillscope.operators.ranking import with_position
from tillscope.sources.scratch import materialize

HASH_BITS = 60
BUCKET_BITS = 12


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return struct("source").alias("source_key")


def _sampling_hash(seed: int) -> Column:
    digest = xxhash64(lit(seed), col("doc_id"))
    return shiftrightunsigned(digest, 64 - HASH_BITS).alias("hash")


def assign_cyclic_weights(
    sources: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return `source, weight`, assigning weights round-robin in code point order, nulls last."""
    ranked = with_position(sources.select("source"), [asc_nulls_last("source")])
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source", weights[col("pos") % len(weight_cycle)].alias("weight")
    )


def _allocate_budget(sources: DataFrame, share: float, max_passes: float) -> DataFrame:
    """Allocate a budget by weight, redistributing the excess until no source exceeds its cap."""
    cap = col("source_size") * float(max_passes)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap < words_per_weight * weight
        remaining_budget = float(share) * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = least(cap, words_per_weight * weight)
            return sources.withColumns({"share": lit(float(share)), "target": target})
        words_per_weight = next_words_per_weight


def _refine_hash_cutoffs(
    doc_sizes: DataFrame, searches: DataFrame, suffix_bits: int
) -> DataFrame:
    """Narrow each search's hash `prefix` to the bucket where cumulative words exceed `wanted`."""
    prefix = shiftright("hash", suffix_bits + BUCKET_BITS)
    cell_key = struct("source", "prefix").alias("cell")
    keyed_sizes = doc_sizes.withColumn("prefix", prefix).select(
        "hash", "size", cell_key
    )
    if suffix_bits + BUCKET_BITS < HASH_BITS:
        keyed_sizes = join_dimension(
            keyed_sizes, searches.select(cell_key).distinct(), "cell"
        )
    histogram = keyed_sizes.groupBy(
        "cell", shiftright("hash", suffix_bits).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    bucket_words = col("words")
    remaining_words = col("wanted")
    preceding_words = (
        F.sum(bucket_words).over(Window.partitionBy("cell").orderBy("bucket"))
        - bucket_words
    )
    search_buckets = searches.select("*", cell_key).join(
        histogram.withColumn("before", preceding_words), "cell"
    )
    boundary = search_buckets.withColumn("wanted", remaining_words - col("before"))
    boundary = boundary.filter(
        (remaining_words >= 0) & (remaining_words < bucket_words)
    )
    # A bucket with a single hash cannot be split. Include it if that gets closer to the target.
    nearest_cutoff = col("lowest") - when(
        2 * remaining_words >= bucket_words, 0
    ).otherwise(1)
    threshold = when(col("lowest") == col("highest"), nearest_cutoff)
    refined = boundary.withColumns({"prefix": col("bucket"), "threshold": threshold})
    return refined.select(searches.columns)


class CorpusMixer:
    """Counts words in `docs` (`doc_id`, `text`, `source`) once, then plans and samples mixes.

    A document's size is its word count, which is 0 for a null text. Null is a source like any
    other. Rows without a `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    Documents are never split, so a source misses its target by at most half a document. The result
    depends only on the rows and the `seed`, and is empty for an empty table.
    """

    def __init__(self, docs: DataFrame, seed: int = 0) -> None:
        self._docs = deduplicate_by_id(docs, "doc_id")
        self._seed = seed
        size = word_count("text").alias("size")
        self._sizes = materialize(
            self._docs.select("doc_id", "source", size, _sampling_hash(seed))
        )
        source_sizes = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        self.sources = materialize(source_sizes)

    def plan(
        self,
        weights: DataFrame,
        shares: Sequence[float] = (1.0,),
        max_passes: float = 3,
    ) -> DataFrame:
        """Compute the word `target`, full `passes` and hash `threshold` per source and budget.

        Each of `shares` is a budget, as a fraction of all words. `weights` has `source` and `weight`;
        missing sources get weight 0. No target exceeds `max_passes` times its source's size.
        """
        if not shares or min(shares) < 0 or max_passes <= 0:
            raise ValueError(
                "need shares of at least 0 and a positive number of passes"
            )
        source_weights = weights.groupBy(_null_safe_source_key()).agg(
            F.sum("weight").alias("weight")
        )
        weighted_sources = self.sources.select("*", _null_safe_source_key()).join(
            source_weights, "source_key", "left"
        )
        sources = materialize(
            weighted_sources.withColumn("weight", greatest("weight", lit(0.0)))
        )
        targets = [
            _allocate_budget(sources, share, max_passes) for share in set(shares)
        ]
        target_words = "bigint(round(target))"
        divisor = "greatest(source_size, 1)"
        searches = reduce(DataFrame.unionByName, targets).withColumns(
            {
                "passes": expr(f"{target_words} div {divisor}"),
                "wanted": expr(f"{target_words} % {divisor}"),
                "prefix": lit(0).cast("long"),
                "threshold": expr(f"if({target_words} % {divisor} = 0, -1L, NULL)"),
            }
        )
        resolved = [searches.filter("threshold IS NOT NULL")]
        for suffix_bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
            refined = _refine_hash_cutoffs(
                self._sizes, searches.filter("threshold IS NULL"), suffix_bits
            )
            staged_searches = StagedTable(refined, measure="threshold IS NULL")
            searches = staged_searches.rows
            resolved.append(searches.filter("threshold IS NOT NULL"))
            if not staged_searches.total:
                break
        columns = ["source", "share", "source_size", "target", "passes", "threshold"]
        return materialize(reduce(DataFrame.unionByName, resolved).select(columns))

    @staticmethod
    def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
        keyed_plan = plan.select("*", _null_safe_source_key()).drop("source")
        with_plan = join_dimension(
            rows.select("*", _null_safe_source_key()),
            keyed_plan,
            "source_key",
            spread_by=["hash"],
        )
        extra_copy = (col("hash") <= col("threshold")).cast("long")
        return with_plan.withColumn("copies", col("passes") + extra_copy)

    def quotas(self, plan: DataFrame) -> DataFrame:
        """Return the number of `copies` and their word count (`taken`) per document and budget."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        return self._with_copies(self._sizes, plan).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
            "share",
        )

    def draw(self, plan: DataFrame, share: float = 1.0) -> DataFrame:
        """Sample the mix for one planned budget, returning one full document row per copy."""
        rows = self._docs.select(
            "source", _sampling_hash(self._seed), pack_row_struct(self._docs)
        )
        with_copies = self._with_copies(rows, plan.filter(col("share") == share))
        exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
        return with_copies.select("row", exploded_copies).select("row.*")
