"""Detect licences in documents using the Dice coefficient over multisets of word bigrams.

A licence is usually a small part of its document, so templates are compared with spans of the text.
At threshold t, a span can match a template of m bigrams only if it shares at least mt / (2 - t)
bigrams with it and contains at most m(2 - t) / t. These bounds prune nearly all (position,
template) candidates before scoring. The best remaining span is found by branch and bound.

Two versions of a licence can differ less than two copies of the same version, so the coefficient
only shows that a span is a licence. The span is assigned the template's identifier only if it also
contains one of the template's key phrases, where any are listed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_sort,
    lit,
    try_element_at,
)

from tillscope.llm.batches import (
    map_with_columns,
    concat_ranges,
    find_run_offsets,
    get_text_buffers,
)
from tillscope.llm.license_templates import (
    RESERVED,
    TEMPLATES,
    TERMS_BY_STRICTNESS,
    UNKNOWN,
    LicenseTemplate,
)
from tillscope.llm.words import WordBatch, in_range

PREFILTER_BITS = 19
# "All rights reserved" within this many words of a licence grant is part of its copyright notice.
NOTICE_WORDS = 40

NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
MATCHES_SCHEMA = """matches array<struct<license string, terms string, dice double, start long, end long,
    resembles string>>"""


class _LicenseMatch(NamedTuple):
    text: int
    template: LicenseTemplate
    named: bool
    dice: float
    shared: int
    first_word: int
    last_word: int

    def precedence(self) -> tuple:
        return (
            -self.dice * self.shared,
            not self.named,
            self.template.license,
            self.first_word,
        )

    def grants_near(self, other: _LicenseMatch) -> bool:
        gap = max(self.first_word - other.last_word, other.first_word - self.last_word)
        return self.named and self.template.terms != RESERVED and gap <= NOTICE_WORDS


def _normalise_words(texts: pa.Array) -> WordBatch:
    """Split into lowercase words, respell "licence", and strip punctuation except as in "2.1"."""
    bounds, raw = get_text_buffers(texts)
    data = np.frombuffer(
        bytearray(raw.data)
        .translate(NORMALISATION_TABLE)
        .replace(b"licenc", b"licens"),
        "u1",
    )
    # In UTF-8, symbols such as the copyright sign are C2 plus one byte; curly quotes and dashes
    # are E2 plus two.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        symbol_positions = np.flatnonzero(data == lead_byte)[:, None] + np.arange(
            length
        )
        data.put(symbol_positions, ord(" "), mode="clip")
    is_digit = in_range(raw, "0", "9")
    data[1:-1][is_digit[:-2] & (raw[1:-1] == ord(".")) & is_digit[2:]] = ord(".")
    return WordBatch(bounds, data)


class _BigramHits:
    """Occurrences of a template's `bigrams` in one text.

    `places` holds their word positions and `max_counts` how often each occurs in the template.
    """

    def __init__(
        self, places: np.ndarray, bigrams: np.ndarray, max_counts: np.ndarray
    ) -> None:
        self._places = places
        self._taken = np.zeros(len(places), bool)
        # A hit's blocker is the same bigram `max_counts` occurrences earlier. In a span containing
        # both, the hit exceeds the template's count and does not add to the overlap.
        order = np.argsort(bigrams, kind="stable")
        lookback = np.arange(len(order)) - max_counts[order]
        earlier_hits = order.take(lookback, mode="clip")
        self._blockers = np.empty_like(order)
        has_blocker = (lookback >= 0) & (bigrams[earlier_hits] == bigrams[order])
        self._blockers[order] = np.where(has_blocker, earlier_hits, -1)

    def _bound(
        self, starts: np.ndarray, template_size: int, max_length: int
    ) -> tuple[float, int, int]:
        """Return (Dice upper bound, overlap, last hit) for spans beginning at any of `starts`.

        For a single start the bound is exact, and the values describe its best span.
        """
        first, last = starts[0], starts[-1]
        end = self._places.searchsorted(self._places[last] + max_length)
        end = last + np.append(self._taken[last:end], True).argmax()
        overlap = np.cumsum(self._blockers[first:end] < first)
        lengths = np.maximum(self._places[first:end] - self._places[last] + 1, overlap)
        dice = 2 * overlap / (lengths + template_size)
        best = dice.argmax()
        return float(dice[best]), int(overlap[best]), first + best

    def spans(
        self, starts: np.ndarray, template_size: int, max_length: int, threshold: float
    ) -> Iterator[tuple[float, int, int, int]]:
        """Greedily yield non-overlapping spans that meet the threshold, highest Dice first."""
        heap: list[tuple[float, int, np.ndarray]] = []

        def push_candidates(*groups: np.ndarray) -> None:
            for group in filter(len, groups):
                if (
                    bound := self._bound(group, template_size, max_length)[0]
                ) >= threshold:
                    heapq.heappush(heap, (-bound, group[0], group))

        push_candidates(
            *np.split(
                starts, find_run_offsets(self._places[starts] // max_length)[1:-1]
            )
        )
        while heap:
            neg_bound, _, group = heapq.heappop(heap)
            if len(group := group[~self._taken[group]]) == 1:
                dice, overlap, last = self._bound(group, template_size, max_length)
                if dice >= -neg_bound:
                    self._taken[group[0] : last + 1] = True
                    yield dice, overlap, self._places[group[0]], self._places[last] + 1
                    continue
            push_candidates(group[: len(group) // 2], group[len(group) // 2 :])


class _TemplateIndex:
    """An inverted index from bigrams to templates, with per-template overlap and length bounds."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        self._templates = templates
        self._threshold = threshold
        words = _normalise_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self._sizes = words.counts - 1
        if (self._sizes < 1).any():
            raise ValueError("a template needs two words at least")
        self._fewest = np.ceil(
            np.round(self._sizes * threshold / (2 - threshold), 9)
        ).astype(int)
        self._longest = np.floor(
            np.round(self._sizes * (2 - threshold) / threshold, 9)
        ).astype(int)

        template_ids, bigram_starts = words.windows(2)
        pairs = np.stack(
            [words.sequence_hashes(2)[bigram_starts].view(np.int64), template_ids]
        )
        (self._bigrams, self._owners), self._allowed = np.unique(
            pairs, axis=1, return_counts=True
        )
        self._sieve = (
            np.bincount(self._bigrams % 2**PREFILTER_BITS, minlength=2**PREFILTER_BITS)
            > 0
        )
        self._names = [
            [
                _normalise_words(pa.array([phrase])).hashes.tobytes()
                for phrase in template.names or [""]
            ]
            for template in templates
        ]

    def matches(self, words: WordBatch) -> Iterator[_LicenseMatch]:
        """Yield each template's best spans. Spans from different templates may overlap."""
        bigrams = words.sequence_hashes(2).view(np.int64)
        positions = np.flatnonzero(self._sieve[bigrams & 2**PREFILTER_BITS - 1])
        positions = positions[~np.isin(positions + 1, words.bounds)]
        candidates = bigrams[positions]
        low, high = (
            self._bigrams.searchsorted(candidates, side) for side in ("left", "right")
        )
        entries = concat_ranges(low, high - low)
        positions = np.repeat(positions, high - low)
        order = np.argsort(self._owners[entries], kind="stable")
        entries = entries[order]
        positions = positions[order]
        template_ids = self._owners[entries]
        text_ids = words.bounds.searchsorted(positions, "right") - 1

        run_offsets = find_run_offsets(template_ids * len(words.bounds) + text_ids)
        min_last_hits = np.arange(len(positions)) + self._fewest[template_ids] - 1
        is_viable = (
            positions.take(min_last_hits, mode="clip") - positions
            < self._longest[template_ids]
        )
        is_viable &= min_last_hits < np.repeat(run_offsets[1:], np.diff(run_offsets))
        for run in np.unique(
            run_offsets.searchsorted(np.flatnonzero(is_viable), "right")
        ).tolist():
            run_slice = slice(run_offsets[run - 1], run_offsets[run])
            template_id, text_id = (
                template_ids[run_slice.start],
                text_ids[run_slice.start],
            )
            hits = _BigramHits(
                positions[run_slice],
                entries[run_slice],
                self._allowed[entries[run_slice]],
            )
            limits = (
                self._sizes[template_id],
                self._longest[template_id],
                self._threshold,
            )
            for dice, overlap, first, last in hits.spans(
                np.flatnonzero(is_viable[run_slice]), *limits
            ):
                span_hashes = words.hashes[first : last + 1].tobytes()
                has_key_phrase = any(
                    phrase in span_hashes for phrase in self._names[template_id]
                )
                yield _LicenseMatch(
                    text_id,
                    self._templates[template_id],
                    has_key_phrase,
                    dice,
                    overlap,
                    first,
                    last,
                )


def _match_templates(
    texts: pa.Array, catalogue: _TemplateIndex
) -> list[list[list[tuple]]]:
    words = _normalise_words(texts)
    is_covered = np.zeros(len(words.starts), bool)
    selected = []
    for match in sorted(catalogue.matches(words), key=_LicenseMatch.precedence):
        if not is_covered[match.first_word : match.last_word + 1].any():
            is_covered[match.first_word : match.last_word + 1] = True
            selected.append(match)
    selected.sort(key=lambda match: match.first_word)
    boilerplate_starts = {
        candidate.first_word
        for pair in pairwise(selected)
        for candidate, other in (pair, pair[::-1])
        if candidate.template.terms == RESERVED
        and candidate.text == other.text
        and other.grants_near(candidate)
    }

    continuation_offsets = np.flatnonzero(get_text_buffers(texts)[1] & 0xC0 == 0x80)
    matches_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
    for text_id, template, has_key_phrase, dice, _, first, last in selected:
        if first not in boilerplate_starts:
            byte_offsets = np.array(
                [words.byte_bounds[text_id], words.starts[first], words.ends[last]]
            )
            text_start, start, end = (
                byte_offsets - continuation_offsets.searchsorted(byte_offsets)
            ).tolist()
            labels = (
                (template.license, template.terms)
                if has_key_phrase
                else (UNKNOWN, UNKNOWN)
            )
            matches_by_text[text_id].append(
                (*labels, dice, start - text_start, end - text_start, template.license)
            )
    return [matches_by_text]


def detect_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, `matches`, `licenses` and `strictest_terms` for each document.

    Each match has a Dice coefficient, a half-open span in code points and the licence it
    `resembles`. If the span lacks that licence's key phrases, its `license` and `terms` are
    "unknown". Among overlapping matches, the one with the highest product of Dice and shared bigram
    count is kept, so a licence is not also reported as a shorter one that it contains. Ties prefer
    a match with a key phrase, then the first identifier in code point order. "All rights reserved"
    next to a licence grant is not reported.

    Texts are scanned in full regardless of length. Null texts, empty texts and texts without a
    licence have no matches and null terms. Rows are processed independently without a shuffle, so
    duplicates and null ids are preserved and empty input gives empty output. Other columns are not
    read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    match_batch = partial(
        _match_templates, catalogue=_TemplateIndex(templates, threshold)
    )
    sorted_terms = array_intersect(lit(list(TERMS_BY_STRICTNESS)), "matches.terms")
    return map_with_columns(
        docs, keep, ["text"], match_batch, MATCHES_SCHEMA
    ).withColumns(
        {
            "licenses": array_sort(array_distinct("matches.license")),
            "strictest_terms": try_element_at(sorted_terms, lit(-1)),
        }
    )
