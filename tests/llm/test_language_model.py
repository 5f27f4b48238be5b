from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.rows import collect_by_key
from tillscope.llm import attention, queries
from tillscope.llm.attention import Architecture, AttentionNetwork
from tillscope.llm.language_model import LanguageModel, SubwordTokenizer, train
from tillscope.llm.pieces import default_tokenizer_path
from tillscope.llm.word_counts import WordCounts
from tillscope.sources.dataset import Dataset
from tillscope.sources.scratch import materialize

SMALL_ARCHITECTURE = Architecture(width=4, context=6, stride=4)


@pytest.fixture(scope="module")
def subword_ids():
    reference_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: reference_tokenizer.encode(
        "".join(f" {word}" for word in split_words(text, True))
    ).ids


def make_random_network():
    network = AttentionNetwork.untrained(
        np.arange(12, 0, -1.0), SMALL_ARCHITECTURE, seed=0
    )
    network.weights += np.random.default_rng(1).normal(0, 0.5, network.weights.shape)
    return network


def reference_next_symbol_probs(network, context):
    """Compute next-symbol probabilities for `context`, one position and one softmax at a time."""

    def softmax(logits):
        exponents = np.clip(logits, -40, 40)
        unnormalized = 2 ** np.floor(exponents) * (1 + exponents % 1)
        return unnormalized / unnormalized.sum()

    params = network._parts(network.weights.astype(float))
    vectors = params.embeddings[context[::-1]]
    attention_weights = softmax(
        vectors @ (vectors[0] @ params.query) + params.distances.ravel()[: len(context)]
    )
    hidden = np.append(
        (vectors[0] + attention_weights @ vectors @ params.value)[:-1], 1
    )
    member_logits = np.split(params.members @ hidden, network.class_bounds[1:-1])
    class_probs = softmax(params.classes @ hidden)
    return np.concatenate(
        [prob * softmax(logits) for prob, logits in zip(class_probs, member_logits)]
    )


def unigram_baseline_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text, True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*split_words(text, True), None]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            score, rel=1e-11
        )


def test_gradient_matches_finite_differences(monkeypatch):
    def smooth_odds(logits, allowed=True):
        return np.exp2(logits - attention.OFFSET) * allowed

    monkeypatch.setattr(attention, "OFFSET", 0)
    monkeypatch.setattr(attention, "_odds", smooth_odds)
    network = make_random_network()
    rng = np.random.default_rng(2)
    weights = network.weights.astype(float)
    windows = rng.integers(12, size=(9, 7))
    target_mask = rng.random((9, 4)) < 0.8
    gradient = np.zeros_like(weights)
    replace(network, weights=weights).run(windows, target_mask, gradient)

    def compute_loss(delta):
        return -np.log2(
            replace(network, weights=weights + delta).run(windows, target_mask)
        ).sum()

    deltas = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6 for delta in deltas
    ]
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_probabilities_sum_to_one_and_ignore_future_symbols():
    windows = np.array([[3, 1, 4, 1, 5, symbol, 11 - symbol] for symbol in range(12)])
    probs = make_random_network().run(windows, np.ones((12, 4), bool))
    assert probs[:, 2].sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(probs[:, :2], probs[0, :2], rtol=1e-5)


def test_sliding_windows_score_each_token_once_within_document_boundaries(
    spark, subword_ids, tmp_path
):
    tokenizer = SubwordTokenizer.of()
    train_df = documents(spark, [generate_text(i, 200) for i in range(40)])
    train(materialize(tokenizer.encode(train_df)), tokenizer, SMALL_ARCHITECTURE).save(
        spark, str(tmp_path)
    )
    model = LanguageModel.load(spark, str(tmp_path))
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * length for length in range(1, 10)),
        f"{generate_text('long', 30)} " * 500,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    actual = collect_by_key(model.score(tokenizer.encode(docs)), "n_subwords", "score")

    eos_symbol = model.symbols[-1]
    tokens_per_symbol = np.bincount(model.symbols)
    next_symbol_probs = cache(
        lambda *context: reference_next_symbol_probs(model.network, list(context))
    )
    for doc_id, text in enumerate(texts):
        symbols = [eos_symbol] * 3 + [*model.symbols[subword_ids(text)], eos_symbol]
        score = 0
        for position, symbol in enumerate(symbols[3:]):
            context = symbols[position - position % 4 : position + 3]
            score += math.log10(
                next_symbol_probs(*context)[symbol] / tokens_per_symbol[symbol]
            )
        assert actual[doc_id] == (len(symbols) - 3, pytest.approx(score, rel=1e-4))


def test_attention_learns_dependencies_beyond_previous_token(spark):
    rng = np.random.default_rng(0)
    tokenizer = SubwordTokenizer.of()
    train_texts = [
        " ".join(rng.choice(["red and blue", "one and two"], 800)) for _ in range(300)
    ]
    model = train(
        materialize(tokenizer.encode(documents(spark, train_texts))), tokenizer
    )
    eval_df = documents(
        spark, ["red and blue one and two " * 20, "red and two one and blue " * 20]
    )
    matching_score, swapped_score = collect_by_key(
        model.score(tokenizer.encode(eval_df)), "score"
    ).values()
    assert matching_score > swapped_score + 40


def test_scores_are_finite_with_empty_training_set(spark):
    tokenizer = SubwordTokenizer.of()
    docs = table(spark, [(None, "é x", None)] * 2, DOCUMENTS_SCHEMA)
    model = train(tokenizer.encode(docs.limit(0)), tokenizer)
    first_row, second_row = model.score(tokenizer.encode(docs)).collect()
    assert first_row == second_row and -math.inf < first_row.score < 0
    assert model.score(tokenizer.encode(docs.limit(0))).collect() == []
    counts = WordCounts(docs.limit(0))
    assert counts.score(docs).collect() == [(None, 3, 0, 0)] * 2
    assert counts.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("head_words", [0, 200])
def test_base_scores_are_independent_of_broadcast_vocabulary_size(
    cluster_like, head_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(i, 300) for i in range(30)),
        generate_text("long", 150_000),
    ]
    docs = with_conflicting_columns(documents(cluster_like, texts))
    scored_df = WordCounts(docs.filter("doc_id % 2 = 0"), head_words).score(
        docs, ["doc_id", "row"]
    )
    expected = dict(enumerate(unigram_baseline_scores(texts[::2], texts)))
    assert collect_by_key(scored_df, "n_tokens", "n_known", "base_score") == expected


def test_query_returns_exact_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, medium_dir, subword_ids
):
    texts = collect_by_key(Dataset(spark, medium_dir).read("documents"), "text")
    held_out_ids = {key for key in texts if zlib.crc32(b"%d" % key) % 5 == 1}
    train_texts = [text for key, text in texts.items() if key not in held_out_ids]
    rows = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, medium_dir).collect()
    }
    n_train_tokens = sum(len(split_words(text)) + 1 for text in train_texts)
    for key, (n_tokens, n_known, score) in zip(
        texts, unigram_baseline_scores(train_texts, texts.values())
    ):
        assert rows[key][1:6] == (
            key in held_out_ids,
            n_tokens,
            n_known,
            n_train_tokens,
            score,
        )

    train_counts = Counter(token for text in train_texts for token in subword_ids(text))
    held_out_counts = Counter(
        token for key in held_out_ids for token in subword_ids(texts[key])
    )
    unigram_probs = (
        np.array([train_counts[token] for token in held_out_counts]) + 0.5
    ) / train_counts.total()
    unigram_score = np.log10(unigram_probs) @ list(held_out_counts.values())
    assert 0.8 * unigram_score < sum(rows[key].score for key in held_out_ids) < 0
