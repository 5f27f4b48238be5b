from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tests.llm.corpus import DOCUMENTS_SCHEMA, table, with_conflicting_columns
from tillscope.llm.mixing import CorpusMixer, assign_cyclic_weights
from tillscope.llm.queries import plan_standard_mix

BUDGET_SHARES = (0.25, 0.5, 1.0)
SOURCE_WEIGHTS = {"": 5, "B": 2, "a": 1, "hot": 5, "wordless": 2, "é": 1, None: 5}


def reference_targets(source_sizes, share):
    """Compute each source's target word count by bisection on the words per unit of weight."""
    low, high = 0.0, 1e9
    for _ in range(200):
        mid = (low + high) / 2
        targets = {
            source: min(3 * size, mid * SOURCE_WEIGHTS[source])
            for source, size in source_sizes.items()
        }
        under_budget = sum(targets.values()) < share * sum(source_sizes.values())
        low, high = (mid, high) if under_budget else (low, mid)
    return targets


@pytest.fixture(scope="module")
def quotas(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 12_000 + ["a"] * 9000 + ["B"] * 900 + [None] * 300 + ["", "é", "é"]
    )
    rows = [
        (doc_id, "w " * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, None, "wordless"), (-2, "w " * 60_000, "é")]
    mixer = CorpusMixer(table(spark, rows, DOCUMENTS_SCHEMA))
    plan = mixer.plan(assign_cyclic_weights(mixer.sources, (5, 2, 1)), BUDGET_SHARES)
    hash_order = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1)
    grouped_quotas = defaultdict(list)
    for row in mixer.quotas(plan).orderBy(hash_order).collect():
        grouped_quotas[row.share, row.source].append(row)
    return grouped_quotas


@pytest.mark.parametrize("share", BUDGET_SHARES)
def test_budget_above_three_epoch_cap_is_redistributed_by_weight(quotas, share):
    source_sizes = {
        source: sum(row.size for row in quotas[share, source])
        for source in SOURCE_WEIGHTS
    }
    assert {
        source: quotas[share, source][0].source_size for source in SOURCE_WEIGHTS
    } == source_sizes
    targets = {source: quotas[share, source][0].target for source in SOURCE_WEIGHTS}
    assert targets == pytest.approx(reference_targets(source_sizes, share))


def test_threshold_sampling_matches_sorting_by_hash(quotas):
    for rows in quotas.values():
        copies = [row.copies for row in rows]
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            3, copies[-1] + 1
        )
        cumulative_words = 0
        min_error = round(rows[0].target)
        for row in rows * 3:
            cumulative_words += row.size
            min_error = min(min_error, abs(cumulative_words - round(row.target)))
        assert abs(sum(row.taken for row in rows) - round(rows[0].target)) == min_error


def test_smaller_mix_is_subset_of_larger_mix(quotas):
    for source in SOURCE_WEIGHTS:
        for small, medium, large in zip(
            *(quotas[share, source] for share in BUDGET_SHARES), strict=True
        ):
            assert small.copies <= medium.copies <= large.copies


def test_sampling_repeats_full_rows_and_counts_duplicate_ids_once(spark):
    rows = [(doc_id, "w " * 10, "large" if doc_id > 1 else "a") for doc_id in range(20)]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[0], (None, "w", "a")], DOCUMENTS_SCHEMA)
    )
    mixer = CorpusMixer(docs)
    sampled_df = mixer.draw(plan_standard_mix(mixer))
    copies = Counter(sampled_df.collect())
    assert sampled_df.columns == docs.columns and set(copies) <= set(docs.collect())
    assert Counter((row.source, n) for row, n in copies.items()) == {
        ("a", 3): 2,
        ("large", 1): 14,
    }


def test_empty_table_returns_empty_mix(spark):
    mixer = CorpusMixer(table(spark, [], DOCUMENTS_SCHEMA))
    assert mixer.quotas(plan_standard_mix(mixer)).collect() == []
