from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    generate_text,
    shingles,
    is_jaccard_similar,
    table,
    with_conflicting_columns,
)
from tests.rows import collect_by_key
from tillscope.llm import linking
from tillscope.llm.components import components
from tillscope.llm.minhash import MinHash, ShingleSets
from tillscope.llm.near_duplicates import MinHashDeduplicator
from tillscope.llm.prefixes import build_prefix_index
from tillscope.llm.tables import deduplicate_by_id
from tillscope.llm.words import WordBatch


def generate_near_duplicate_texts():
    """Generate duplicates, an edit chain, a pair at exactly 0.85 Jaccard, and many variants near that threshold."""
    base = generate_text("base", 150)
    borderline = generate_text("edge", 104)
    chain = [generate_text("chain", 120)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 1))
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *[base.upper()] * 60,
        long_text,
        apply_random_edits(long_text, 0, 100),
    ]
    texts += [apply_random_edits(base, i, 1 + i % 4) for i in range(150)]
    texts += [
        borderline,
        " ".join(borderline.split()[:89]),
        " ".join(borderline.split()[16:]),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("block_shingles", [2**14, 2**20])
def test_components_match_brute_force(cluster_like, block_shingles):
    texts = generate_near_duplicate_texts()
    shingle_sets = [shingles(text) for text in texts]
    roots = brute_force_components(
        range(len(texts)),
        lambda a, b: is_jaccard_similar(shingle_sets[a], shingle_sets[b], 85),
    )
    deduplicator = MinHashDeduplicator(
        documents(cluster_like, texts), MinHash(0.85), block_shingles
    )
    assert collect_by_key(
        deduplicator.components(), "n_shingles", "component_id", "kept"
    ) == {
        doc_id: (len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    }


@pytest.fixture
def seats(monkeypatch):
    """Record the number of shingle sets shuffled in each round of comparisons."""
    counts = []

    def links_spy(candidates_df, scheme, original=linking._links):
        counts.append(candidates_df.count())
        return original(candidates_df, scheme)

    monkeypatch.setattr(linking, "_links", links_spy)
    return counts


def test_compares_only_near_duplicates_among_templated_documents(spark, seats):
    template = generate_text("template", 140)
    texts = [f"{template} {generate_text(i, 20 + i % 41)}" for i in range(4000)]
    texts += [apply_random_edits(texts[i], i, 1) for i in range(100)]
    components_df = MinHashDeduplicator(
        documents(spark, texts), block_shingles=2**16
    ).components()
    assert collect_by_key(components_df, "component_id") == {
        doc_id: doc_id % 4000 for doc_id in range(4100)
    }
    assert 200 <= sum(seats) < 300


@pytest.mark.parametrize("percent", [50, 85])
def test_similar_sets_always_share_a_prefix_key(spark, percent):
    rng = random.Random(0)
    prefix_keys = defaultdict(set)
    shingle_sets = [
        set(rng.sample(range(size + 3), size))
        for size in rng.choices(range(1, 40), k=300)
    ]
    shingle_sets = [
        shingle_set | {100 * i + offset for offset in range(i % 4)}
        for i, shingle_set in enumerate(shingle_sets, 1)
    ]
    rows = [
        (set_id, len(shingle_set), list(shingle_set))
        for set_id, shingle_set in enumerate(shingle_sets)
    ]
    shingles_df = table(spark, rows, "id long, n_shingles long, shingles array<long>")
    for key, set_id, _ in build_prefix_index(
        shingles_df, MinHash(percent / 100)
    ).collect():
        prefix_keys[set_id].add(key)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if is_jaccard_similar(shingle_sets[a], shingle_sets[b], percent)
    ]
    assert similar_pairs and all(
        prefix_keys[a] & prefix_keys[b] for a, b in similar_pairs
    )


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [
        (1, "one", None),
        (1, None, "b"),
        (1, "three", "c"),
        (2, "alone", None),
        (None, "", ""),
    ]
    input_dfs = [table(spark, rows[::step], DOCUMENTS_SCHEMA) for step in (1, -1)]
    results = [
        sorted(deduplicate_by_id(docs, "doc_id").collect()) for docs in input_dfs
    ]
    assert (
        results[0] == results[1]
        and results[0][0] in rows[:3]
        and results[0][1:] == [rows[3]]
    )


def test_keeps_one_full_row_per_component(spark):
    text = generate_text("kept", 100)
    rows = [
        (5, text, None),
        (5, text, None),
        (9, apply_random_edits(text, 0, 1), "b"),
        (None, text, "c"),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (2, None, "d")], DOCUMENTS_SCHEMA)
    )
    deduplicated_df = MinHashDeduplicator(docs).survivors()
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect()) == [docs.collect()[i] for i in (4, 0)]


def test_empty_table_has_no_components(spark):
    assert MinHashDeduplicator(documents(spark, [])).components().collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_corrects_for_random_bit_collisions(bits):
    texts = [
        text
        for i in range(100)
        for text in (
            generate_text(i, 100),
            apply_random_edits(generate_text(i, 100), i, 8),
        )
    ]
    minhash = MinHash(bits=bits)
    shingle_sets = ShingleSets.of(
        WordBatch.of(pa.array(texts)), 5, np.arange(len(texts))
    )
    signatures = minhash.signatures(minhash.minima(shingle_sets))
    pairs = zip(map(shingles, texts[::2]), map(shingles, texts[1::2]))
    exact_mean = np.mean(
        [len(left & right) / len(left | right) for left, right in pairs]
    )
    assert signatures.shape == (200, 2 * bits)
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert estimates.mean() == pytest.approx(exact_mean, abs=0.025)


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (7, None),
    ]
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )
    assert (
        collect_by_key(components(table(spark, edges, "a long, b long")).rows, "root")
        == expected
    )
