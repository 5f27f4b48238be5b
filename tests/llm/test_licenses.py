from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
    windows,
    with_conflicting_columns,
)
from tests.rows import collect_by_key
from tillscope.llm import licenses
from tillscope.llm.license_templates import (
    BSD_THIRD_CLAUSE,
    BSD_TWO_CLAUSES,
    FULL_TEXTS,
    MIT,
    TEMPLATES,
    LicenseTemplate,
    published_text,
)
from tillscope.llm.licenses import detect_licenses

LICENSE_IDS = [license_id for license_id, *_ in FULL_TEXTS]


def bigrams(text):
    words = re.findall(
        r"(?:[a-z0-9]|(?<=\d)\.(?=\d))+", text.lower().replace("licenc", "licens")
    )
    return windows(words, 2)


def dice(left, right):
    left = Counter(bigrams(left))
    right = Counter(bigrams(right))
    return 2 * (left & right).total() / (left.total() + right.total())


def brute_force_best_dice(text_bigrams, template_counts):
    """Return the highest Dice coefficient between the template and any span of `text_bigrams`."""
    best_score = 0
    template_size = template_counts.total()
    for start in (
        i for i, bigram in enumerate(text_bigrams) if bigram in template_counts
    ):
        span_counts, overlap = Counter(), 0
        for length, bigram in enumerate(text_bigrams[start:], 1):
            span_counts[bigram] += 1
            overlap += span_counts[bigram] <= template_counts[bigram]
            best_score = max(best_score, 2 * overlap / (length + template_size))
    return best_score


def names(spark, texts):
    return [
        license_ids
        for _, license_ids in sorted(
            collect_by_key(detect_licenses(documents(spark, texts)), "licenses").items()
        )
    ]


def test_detects_every_template_embedded_in_other_text(spark):
    texts = [
        f"{generate_text(i, 40)} {template.text} {generate_text(-i, 9)}"
        for i, template in enumerate(TEMPLATES)
    ]
    assert collect_by_key(
        detect_licenses(documents(spark, texts)), "licenses", "strictest_terms"
    ) == {
        i: ([template.license], template.terms) for i, template in enumerate(TEMPLATES)
    }


def test_detects_full_licenses_when_edited_or_concatenated(spark):
    texts = list(map(published_text, LICENSE_IDS))
    edited_texts = [
        apply_random_edits(text, 0, len(text.split()) // 100) for text in texts
    ]
    *individual_ids, combined_ids = names(spark, [*edited_texts, "\n".join(texts * 2)])
    assert (
        individual_ids == [[license_id] for license_id in LICENSE_IDS]
        and combined_ids == LICENSE_IDS
    )


@pytest.mark.parametrize("unlisted", LICENSE_IDS)
def test_unlisted_license_is_not_misidentified_as_a_similar_one(unlisted):
    template_index = licenses._TemplateIndex(
        [template for template in TEMPLATES if template.license != unlisted], 0.8
    )
    [[matches]] = licenses._match_templates(
        pa.array([published_text(unlisted)]), template_index
    )
    # Ignore short matches, which are the text's own references to other licenses.
    assert {name for name, _, _, start, end, _ in matches if end - start > 60} <= {
        "unknown"
    }


def test_notices_resolve_to_exact_version_or_unknown(spark):
    expected_by_notice = {
        "Photo: CC BY-NC 3.0": ["CC-BY-NC-3.0"],
        "CC BY-NC-SA 9.0": ["unknown"],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "# SPDX-License-Identifier: Zlib": ["unknown"],
        "under the terms of the GNU Lesser General Public License version 2.1.": [
            "LGPL-2.1"
        ],
        "under the GNU General Public License, version 2.1": ["unknown"],
        "the Apache License, Version 1.1": ["unknown"],
        "a public lecture under the MIT dome, under the terms of the lease": [],
    }
    assert names(spark, expected_by_notice) == list(expected_by_notice.values())


def test_license_overrides_all_rights_reserved_only_in_its_own_copyright_notice(spark):
    bsd_text = f"Copyright Somebody. All rights reserved.\n{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}"
    texts = [
        bsd_text,
        f"{bsd_text} {generate_text(0, 100)} All rights reserved.",
        "MIT License",
    ]
    assert collect_by_key(
        detect_licenses(documents(spark, texts).coalesce(1)),
        "licenses",
        "strictest_terms",
    ) == {
        0: (["BSD-3-Clause"], "permissive"),
        1: (["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"], "reserved"),
        2: (["MIT"], "permissive"),
    }


def test_detection_tolerates_formatting_spelling_and_small_edits(spark):
    comment = (
        apply_random_edits(MIT, 0, 5).upper().replace("\n", "\n * ").replace('"', "“")
    )
    text = f"é ©All rights\nreserved. {generate_text(0, 200_000)} /* {comment} */ Under the ISC licence"
    (row,) = detect_licenses(documents(spark, [text])).collect()
    reserved_span, mit_span, isc_span = (
        text[match.start : match.end] for match in row.matches
    )
    assert (reserved_span, isc_span) == ("All rights\nreserved", "ISC licence")
    assert (row.matches[1].license, row.strictest_terms) == ("MIT", "reserved")
    assert 0.9 < row.matches[1].dice == pytest.approx(dice(mit_span, MIT))


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_pruning_keeps_every_template_match_that_reaches_threshold(threshold):
    rng, texts = random.Random(0), []
    for template in (
        candidate for candidate in TEMPLATES if 50 < len(candidate.text) < 1500
    ):
        words = apply_random_edits(template.text, 0, len(template.text) // 150).split()
        split_at = rng.randrange(len(words))
        filler = generate_text(0, rng.randrange(len(words) // 2))
        texts += [
            " ".join([*words[:split_at], filler, *words[split_at:]]),
            " ".join(words[split_at:] + words[:split_at]),
        ]
    actual_scores = Counter()
    template_index = licenses._TemplateIndex(TEMPLATES, threshold)
    for match in template_index.matches(licenses._normalise_words(pa.array(texts))):
        actual_scores[match.text, match.template] = max(
            actual_scores[match.text, match.template], match.dice
        )

    counts_by_template = {
        template: Counter(bigrams(template.text)) for template in TEMPLATES
    }
    expected_scores = {
        (i, template): brute_force_best_dice(text_bigrams, counts)
        for i, text_bigrams in enumerate(map(bigrams, texts))
        for template, counts in counts_by_template.items()
        if len(counts) < 3 * len(text_bigrams)
    }
    assert actual_scores == {
        pair: score for pair, score in expected_scores.items() if score >= threshold
    }


def test_breaks_ties_by_license_id_not_template_order(spark):
    tied_templates = [
        LicenseTemplate(name, "permissive", "use it as you like")
        for name in ("Made-B", "Made-A")
    ]
    assert detect_licenses(
        documents(spark, ["Use it as you like."]), tied_templates
    ).first().licenses == ["Made-A"]


def test_edge_case_rows_have_no_license_and_matches_do_not_span_documents(spark):
    rows = [
        (None, text, None)
        for text in [*EDGE_CASE_TEXTS, "All rights", "reserved", "reserved"]
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).coalesce(1)
    assert detect_licenses(docs).collect() == [(None, [], [], None)] * len(rows)
    assert detect_licenses(docs.limit(1)).collect() == [(None, [], [], None)]
    assert detect_licenses(docs.limit(0)).collect() == []
