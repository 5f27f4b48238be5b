"""Vectorized word tokenization and 64-bit n-gram hashing for batches of texts.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tillscope.llm.batches import offsets, concat_ranges, get_text_buffers

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between the characters `first` and `last`, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data + in_range(data, "A", "Z") * np.uint8(ord("a") - ord("A"))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of `data` in full, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_blocks)
    tail_offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
    tails = (
        blocks[starts[span_idx] + tail_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - tail_offsets, 8)]
    )
    tails = mix64(tails + tail_offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(tails, offsets(n_tail_blocks)[:-1])
    return mix64(hashes)


class WordBatch:
    """Word offsets for the texts concatenated in `data`, with words indexed across the batch.

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` has the words `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, byte_bounds: np.ndarray, data: np.ndarray) -> None:
        self.byte_bounds, self.data = byte_bounds, data
        is_word_byte = ~is_whitespace(data)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, byte_bounds)
        self.counts = np.diff(self.bounds)

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> WordBatch:
        """Tokenize Arrow strings, optionally lowercasing ASCII letters. Nulls have no words."""
        bounds, data = get_text_buffers(texts)
        return cls(bounds, lower_ascii(data) if lower else data)

    def by_line(self) -> tuple[WordBatch, np.ndarray]:
        """Return a batch with one text per line, and the line offsets of each original text."""
        newlines = np.flatnonzero(self.data == ord("\n"))
        newlines_before = newlines.searchsorted(self.byte_bounds)
        lines = copy(self)
        lines.byte_bounds = np.insert(newlines + 1, newlines_before, self.byte_bounds)
        lines.bounds = self.starts.searchsorted(lines.byte_bounds)
        lines.counts = np.diff(lines.bounds)
        return lines, newlines_before + np.arange(len(newlines_before))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def sequence_hashes(self, width: int) -> np.ndarray:
        """Hash every n-gram of `width` words, including those that cross text boundaries."""
        hashes, current_width = self.hashes, 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
            current_width += step
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `width`-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.byte_bounds))
