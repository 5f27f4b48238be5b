from __future__ import annotations

import random

import pyarrow as pa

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
    windows,
    with_conflicting_columns,
    split_words,
)
from tillscope.llm.substrings import SubstringDeduplicator
from tillscope.llm.words import WordBatch

PASSAGE = generate_text("passage", 50)
PARAGRAPH = generate_text("paragraph", 90)


def brute_force_duplicate_positions(texts):
    """Return each text's word positions in duplicate passages and in near-duplicate paragraphs."""
    passage_positions = [set() for _ in texts]
    first_doc_by_window = {}
    paragraphs = {}
    for doc_id, text in enumerate(texts):
        for start, window in enumerate(windows(split_words(text, lower=True), 50)):
            if first_doc_by_window.setdefault(window, doc_id) < doc_id:
                passage_positions[doc_id].update(range(start, start + 50))
        start = 0
        for line in (text or "").split("\n"):
            end = start + len(split_words(line))
            if end - start >= 50:
                paragraphs[doc_id, start, end] = shingles(line)
            start = end
    roots = brute_force_components(
        paragraphs, lambda a, b: is_jaccard_similar(paragraphs[a], paragraphs[b], 80)
    )
    paragraph_positions = [set() for _ in texts]
    for doc_id, start, end in (span for span, root in roots.items() if span != root):
        paragraph_positions[doc_id].update(range(start, end))
    return zip(passage_positions, paragraph_positions)


def test_removals_match_brute_force_and_preserve_other_text(cluster_like):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(("clean", i), 120) for i in range(10)),
    ]
    texts += [
        f"{generate_text(i, i % 70)} {PASSAGE} {generate_text(-i, i % 3 * 20)}"
        for i in range(1, 150)
    ]
    texts += [
        f"{generate_text((i, 1), 9)}\n{apply_random_edits(PARAGRAPH, i, i % 4)}\nbye"
        for i in range(40)
    ]
    texts += [
        f"{generate_text((i, 2), 30)} {generate_text('too short', 49)}"
        for i in range(3)
    ]
    texts += [
        PASSAGE.upper().replace(" ", "\n"),
        f"{generate_text('long', 120_000)} {PASSAGE} é",
    ]
    random.Random(0).shuffle(texts)

    report = sorted(
        SubstringDeduplicator(documents(cluster_like, texts)).report().collect()
    )
    for row, text, (passage_positions, paragraph_positions) in zip(
        report, texts, brute_force_duplicate_positions(texts), strict=True
    ):
        words, duplicate_positions = (
            split_words(text),
            passage_positions | paragraph_positions,
        )
        assert (row.n_passage_words, row.n_paragraph_words) == (
            len(passage_positions),
            len(paragraph_positions),
        )
        assert {
            pos for start, end in row.removed for pos in range(start, end)
        } == duplicate_positions
        assert (row.n_words, row.n_removed_words) == (
            len(words),
            len(duplicate_positions),
        )
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        assert duplicate_positions or row.text == text
    assert sum(row.n_duplicate_paragraphs for row in report) >= 20


def test_cleaning_preserves_columns_and_line_breaks_and_drops_fully_duplicated_documents(
    spark,
):
    unique_texts = {name: generate_text(name, 20) for name in "abcdefghij"}
    templates = [
        "{}",
        "{a}\n{}\n{b}",
        "{c} {} {d}",
        "{e} {}\n{f}",
        "{g}\n{} {h}",
        "{}\n{i}",
    ]
    templates += ["{j}\n{}\n", " {} "]
    rows = [
        (doc_id, template.format(PASSAGE, **unique_texts), None)
        for doc_id, template in enumerate(templates)
    ]
    edge_case_rows = [rows[0], (None, PASSAGE, None), (20, None, None), (21, "", None)]
    docs = with_conflicting_columns(
        table(spark, rows + edge_case_rows, DOCUMENTS_SCHEMA)
    )
    cleaned_df = SubstringDeduplicator(docs).cleaned()
    cleaned_rows = sorted(cleaned_df.collect())
    assert cleaned_df.columns == docs.columns and {row[2:] for row in cleaned_rows} == {
        docs.first()[2:]
    }
    expected_templates = [
        "{}",
        "{a}\n{b}",
        "{c} {d}",
        "{e}\n{f}",
        "{g}\n{h}",
        "{i}",
        "{j}\n",
    ]
    expected_texts = [
        template.format(PASSAGE, **unique_texts) for template in expected_templates
    ]
    assert [row.text for row in cleaned_rows] == [*expected_texts, None, ""]


def test_by_line_matches_splitting_on_line_feeds():
    texts = ["\n", *EDGE_CASE_TEXTS, "a b\n", "\nc", "\n\n", "d\r\ne f"]
    lines, bounds = WordBatch.of(pa.array(texts)).by_line()
    assert [
        lines.counts[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == [
        [len(split_words(line)) for line in (text or "").split("\n")] for text in texts
    ]


def test_empty_table_returns_empty_report(spark):
    assert SubstringDeduplicator(documents(spark, [])).report().collect() == []
