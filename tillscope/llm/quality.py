"""Text quality rules: metrics are computed once per text and each failed rule sets one bit.

A policy is a versioned mask over those bits. Applying another policy or measuring a rule's impact
reads the failure bitmask, one integer per document, without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillscope.llm.batches import map_with_columns, span_coverage_mask
from tillscope.llm.tables import column
from tillscope.llm.words import (
    GOLDEN_GAMMA,
    WordBatch,
    in_range,
    is_whitespace,
    lower_ascii,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 5

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the metrics that is true when a text fails. Its `bit` must never change."""

    bit: int
    name: str
    fails_when: str


QUALITY_RULES = (
    QualityRule(0, "too_few_words", "n_words < 10"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "symbol_noise", "100 * n_symbols > 25 * n_words"),
    QualityRule(
        3, "repeated_lines", "n_dup_lines > 2 AND 100 * n_dup_lines > 50 * n_lines"
    ),
    QualityRule(4, "short_words", "word_chars < 2 * n_words"),
    QualityRule(5, "long_words", "word_chars > 20 * n_words"),
    QualityRule(6, "few_letters", "100 * n_letters < 40 * word_chars"),
    QualityRule(7, "shouting", "100 * n_capitals > 60 * n_letters"),
    QualityRule(8, "brief", "n_words < 50"),
    QualityRule(9, "some_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(10, "some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned bitmask of the rules to enforce."""

    version: int
    mask: int

    def adding(
        self, *names: str, rules: Sequence[QualityRule] = QUALITY_RULES
    ) -> QualityPolicy:
        """Return the next policy version, which also enforces the named rules."""
        bits = {rule.name: 1 << rule.bit for rule in rules}
        return QualityPolicy(
            self.version + 1, self.mask | sum({bits[name] for name in names})
        )

    def violations(self) -> Column:
        """Return the bits of `failed_rules` that this policy enforces."""
        return col("failed_rules").bitwiseAND(self.mask)


MINIMAL_POLICY = QualityPolicy(0, 0).adding("too_few_words", "repeated_phrases")
STANDARD_POLICY = MINIMAL_POLICY.adding(
    "symbol_noise",
    "repeated_lines",
    "short_words",
    "long_words",
    "few_letters",
    "shouting",
)
STRICT_POLICY = STANDARD_POLICY.adding("brief", "some_symbols", "some_repeated_lines")


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    text_idx, first_words = words.windows(REPEAT_NGRAM_SIZE)
    keys = (
        words.sequence_hashes(REPEAT_NGRAM_SIZE)[first_words]
        + text_idx.view(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = first_words[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    return words.count_words(
        span_coverage_mask(starts, starts + REPEAT_NGRAM_SIZE, len(words.starts))
    )


def _count_lines(text: bytes | None) -> tuple[int, int]:
    lines = [line for line in (text or b"").split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = WordBatch.of(texts)
    data = words.data
    line_counts = np.array(
        [_count_lines(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    )
    is_continuation = in_range(data, "\x80", "\xbf")
    # UTF-8 lead bytes C2 and E2 start symbols and punctuation; other non-ASCII counts as a letter.
    is_letter = in_range(lower_ascii(data), "a", "z") | ((data > 0xC2) & (data != 0xE2))
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(words.byte_bounds)
        - words.count_bytes(is_whitespace(data) | is_continuation),
        "n_symbols": words.count_bytes(
            reduce(np.logical_or, (data == symbol for symbol in SYMBOLS))
        ),
        "n_dup_lines": line_counts[:, 1],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": line_counts[:, 0],
        "n_letters": np.diff(words.byte_bounds) - words.count_bytes(~is_letter),
        "n_capitals": words.count_bytes(in_range(data, "A", "Z")),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in METRIC_COLUMNS], METRIC_COLUMNS
    )


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, text metrics and `failed_rules` bitmask for each row of `docs`.

    `word_chars` counts the code points in words, `n_dup_lines` the non-blank lines that duplicate
    an earlier line, and `n_repeat_words` the words covered by 5-grams that repeat within the text.
    All metrics are 0 for null or empty text, and long texts are not truncated. Rows are evaluated
    independently without a shuffle, so duplicate rows and null ids each produce an output row, and
    empty input gives empty output. Other columns are not read.
    """
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("every rule needs a bit of its own between 0 and 62")
    schema = f"measures struct<{', '.join(f'{name} long' for name in METRIC_COLUMNS)}>"
    keep = [
        name for name in keep if name.lower() not in (*METRIC_COLUMNS, "failed_rules")
    ]
    metrics = map_with_columns(
        docs, keep, ["text"], lambda texts: [_compute_metrics(texts)], schema
    )
    bits = (when(expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules)
    failure_mask = reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits, lit(0).cast("long")
    )
    return (
        metrics.select("*", "measures.*")
        .drop("measures")
        .withColumn("failed_rules", failure_mask)
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add `policy_version` and the pass/fail flag `kept` to the output of `evaluate_rules`."""
    return rule_results.withColumns(
        {"policy_version": lit(policy.version), "kept": policy.violations() == 0}
    )


def filter_by_policy(
    docs: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return the rows of `docs` that pass `policy`, preserving all columns and duplicate rows."""
    temp_names = [
        name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)
    ]
    valid_docs = evaluate_rules(docs.toDF(*temp_names), rules, keep=temp_names).filter(
        policy.violations() == 0
    )
    return valid_docs.select(*map(column, temp_names)).toDF(*docs.columns)


def compute_rule_ablation(
    rule_results: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Compute each rule's impact under `policy` from the totals per distinct failure bitmask.

    `documents_failing` counts documents that fail the rule. `documents_at_stake` and
    `words_at_stake` cover those that fail no other enforced rule, so toggling this rule changes
    whether they pass. `always_with` holds the bits common to all of the rule's failures, which
    exposes redundant rules. Empty input gives no rows.
    """
    mask_totals = rule_results.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        struct(
            lit(rule.name).alias("rule"), lit(1 << rule.bit).cast("long").alias("flag")
        )
        for rule in rules
    ]
    flag = col("flag")
    fails_rule = col("failed_rules").bitwiseAND(flag) != 0
    is_only_failure = fails_rule & (
        policy.violations().bitwiseAND(bitwise_not(flag)) == 0
    )
    by_rule = mask_totals.select("*", inline(array(*rule_structs))).groupBy(
        "rule", "flag"
    )
    return by_rule.agg(
        (flag.bitwiseAND(policy.mask) != 0).alias("enforced"),
        F.sum(when(fails_rule, col("documents")).otherwise(0)).alias(
            "documents_failing"
        ),
        F.sum(when(is_only_failure, col("documents")).otherwise(0)).alias(
            "documents_at_stake"
        ),
        F.sum(when(is_only_failure, col("words")).otherwise(0)).alias("words_at_stake"),
        bit_and(when(fails_rule, col("failed_rules"))).alias("always_with"),
    )
