from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    windows,
    with_conflicting_columns,
    split_words,
)
from tests.rows import collect_by_key, collect_tuples
from tillscope.llm import quality, queries
from tillscope.sources.dataset import Dataset

CLEAN_TEXT = generate_text("clean", 80)
# Synthetic low-quality texts, keyed by the rule each one should fail.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text(1, 9),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbol_noise": CLEAN_TEXT.replace(" ", " | "),
    "repeated_lines": CLEAN_TEXT + "\nbuy" * 5,
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "shouting": CLEAN_TEXT.upper(),
}


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(windows(words, 5))
    starts = [
        start
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(5)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_cases_and_long_texts(spark):
    long_text = f"{generate_text('long', 150_000)}\n{CLEAN_TEXT}\n{CLEAN_TEXT}"
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXT_BY_RULE.values(),
        long_text,
        "a\n \na\r\n \na\n",
        "a b c d e",
        "a b c d e",
    ]
    quality_df = quality.evaluate_rules(documents(spark, texts))
    assert collect_by_key(quality_df, *quality.METRIC_COLUMNS[:5]) == dict(
        enumerate(map(measured, texts))
    )


def test_each_failed_rule_sets_its_bit_and_clean_text_sets_none(spark):
    failure_masks = collect_by_key(
        quality.evaluate_rules(
            documents(spark, [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT])
        ),
        "failed_rules",
    )
    rule_masks = {rule.name: 1 << rule.bit for rule in quality.QUALITY_RULES}
    assert all(
        failure_masks[doc_id] & rule_masks[name]
        for doc_id, name in enumerate(FAILING_TEXT_BY_RULE)
    )
    assert failure_masks[len(FAILING_TEXT_BY_RULE)] == 0


def test_policies_and_ablations_require_only_rule_results(spark):
    texts = [
        CLEAN_TEXT,
        generate_text(2, 20),
        FAILING_TEXT_BY_RULE["shouting"],
        FAILING_TEXT_BY_RULE["shouting"] + " " + FAILING_TEXT_BY_RULE["shouting"],
    ]
    quality_df = quality.evaluate_rules(documents(spark, texts)).select(
        "doc_id", "n_words", "failed_rules"
    )
    passing_ids_by_version = {
        policy.version: sorted(
            collect_by_key(
                quality.apply_policy(quality_df, policy).filter("kept"), "kept"
            )
        )
        for policy in (
            quality.MINIMAL_POLICY,
            quality.STANDARD_POLICY,
            quality.STRICT_POLICY,
        )
    }
    assert passing_ids_by_version == {1: [0, 1, 2], 2: [0, 1], 3: [0]}
    ablation_columns = "enforced documents_failing documents_at_stake words_at_stake always_with".split()
    ablation_by_rule = collect_by_key(
        quality.compute_rule_ablation(quality_df), *ablation_columns
    )
    assert ablation_by_rule["shouting"] == (True, 2, 1, 80, 128)
    assert ablation_by_rule["repeated_phrases"] == (True, 1, 0, 0, 130)
    assert ablation_by_rule["brief"] == (False, 1, 1, 20, 256)


def test_filtering_preserves_columns_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, CLEAN_TEXT, None),
        (1, CLEAN_TEXT, None),
        (None, CLEAN_TEXT, "web"),
        (2, None, "web"),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    filtered_df = quality.filter_by_policy(docs)
    assert (filtered_df.columns, collect_tuples(filtered_df)) == (
        docs.columns,
        collect_tuples(docs)[:3],
    )
    assert quality.filter_by_policy(docs.limit(0)).collect() == []


def test_rules_must_not_share_a_bit(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.evaluate_rules(
            documents(spark, []),
            [*quality.QUALITY_RULES, quality.QualityRule(0, "again", "true")],
        )


def test_standard_policy_agrees_with_sample_labels(spark, medium_dir):
    dataset = Dataset(spark, medium_dir)
    texts = collect_by_key(dataset.read("documents"), "text")
    labels = collect_by_key(dataset.read("labels"), "quality")
    rows = queries.quality_ledger(spark, medium_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: measured(texts[doc_id]) for doc_id in texts
    }
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert all(row.kept for row in eval_rows if labels[row.doc_id])
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.98 * len(
        eval_rows
    )
