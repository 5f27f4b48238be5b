"""Distinguish line breaks in quoted CSV fields from unterminated quotes.

A line that ends inside a quoted field is continued only if the field is closed properly: by a quote
followed by a comma or the end of the line, in a record with at least as many fields as the header.
Otherwise the line is a malformed record on its own and the next line starts a new record, so a stray
quote corrupts only one record. The first later line that leaves no field open resolves the ambiguity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A quote not closed within this many bytes is treated as unterminated, which bounds the buffer size.
FARTHEST_CLOSING = 2**28

_CONTENT = '(?:[^"]|"")*'
# Patterns for the first line of a record. A quote opens a field only as its first character.
_FIELD = f'(?:"{_CONTENT}"|[^",][^,]*)?'
_OPENS = f'^(?:{_FIELD},)*"{_CONTENT}$'
# Patterns for a line starting inside a quoted field. A quote in a later unquoted field is malformed.
_MORE_FIELDS = f'(?:,(?:"{_CONTENT}"|[^",]*))*'
_CLOSES = f'^{_CONTENT}"{_MORE_FIELDS}\r?$'
_GOES_ON = f'^(?:{_CONTENT}"{_MORE_FIELDS},")?{_CONTENT}$'


def _match_regex(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_delimiters(lines: pa.Array, inside: bool = False) -> np.ndarray:
    """Count unquoted commas per line. Set `inside` if each line starts inside a quoted field."""
    lines = pc.binary_join_element_wise(b'"', lines, b"") if inside else lines
    unquoted = pc.replace_substring_regex(lines, f'(^|,)"{_CONTENT}"?', r"\1")
    return pc.count_substring(unquoted, ",").to_numpy()


def _make_record_prefix(width: int) -> pa.Array:
    """Build a placeholder line for the earlier part of a record that is known to be valid."""
    return pa.array([b"," * width + b'"'])


class _QuoteScan(NamedTuple):
    """A mask of `continued` lines, and the index of the first line whose quote is `undecided`.

    `open_fields` is the maximum field count so far among the unresolved records.
    """

    continued: np.ndarray
    undecided: int
    open_fields: int

    @classmethod
    def of(cls, lines: pa.Array, width: int) -> _QuoteScan:
        continued = np.zeros(len(lines), bool)
        line_indices = np.flatnonzero(
            pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
        )
        quoted = lines.take(line_indices)
        starts = np.flatnonzero(_match_regex(quoted, _OPENS))
        if not len(starts):
            return cls(continued, len(lines), 0)

        terminators = np.append(
            np.flatnonzero(~_match_regex(quoted, _GOES_ON)), len(quoted)
        )
        ends = terminators[terminators.searchsorted(starts, "right")]
        closes = _match_regex(quoted, _CLOSES)
        cum_delimiters = np.cumsum(_count_delimiters(quoted, inside=True))
        added_fields = cum_delimiters.take(ends, mode="clip") - cum_delimiters[starts]
        field_counts = 1 + _count_delimiters(quoted.take(starts)) + added_fields
        next_start = 0
        for i, (first, last) in enumerate(
            zip(starts.tolist(), ends.tolist(), strict=True)
        ):
            if first < next_start:
                continue
            if last == len(quoted):
                return cls(
                    continued, int(line_indices[first]), int(field_counts[i:].max())
                )
            if closes[last] and field_counts[i] >= width:
                continued[line_indices[first] : line_indices[last]], next_start = (
                    True,
                    last + 1,
                )
        return cls(continued, len(lines), 0)


class SplitSummary(NamedTuple):
    """The quote state of a file split, used to resolve records that span adjacent splits.

    `closes` says whether a field open at the start of the split is closed (True), is malformed
    (False) or stays open (None), and `delimiters` counts the delimiters through that line.
    `open_fields` holds the field count of the record left open at the end of the split, or 0, for
    two cases: the split starts between records, and the split starts inside one.
    """

    closes: bool | None
    delimiters: int
    open_fields: list[int]

    @classmethod
    def of(cls, parts: Iterable[pa.Array], width: int) -> SplitSummary:
        """Summarize consecutive `parts`, which may omit lines that contain no quote."""
        closes, delimiters, open_fields = None, 0, [0, width]
        for part in parts:
            if closes is None:
                terminators = np.flatnonzero(~_match_regex(part, _GOES_ON))
                scanned = part[: terminators[0] + 1] if len(terminators) else part
                delimiters += int(_count_delimiters(scanned, inside=True).sum())
                closes = (
                    bool(_match_regex(scanned[-1:], _CLOSES)[0])
                    if len(terminators)
                    else None
                )
            transitions = {
                count: cls._after(part, count, width) for count in set(open_fields)
            }
            open_fields = [transitions[count] for count in open_fields]
        return cls(closes, delimiters, open_fields)

    @staticmethod
    def _after(part: pa.Array, open_fields: int, width: int) -> int:
        prefix = [_make_record_prefix(open_fields - 1)] if open_fields else []
        return min(
            _QuoteScan.of(pa.concat_arrays([*prefix, part]), width).open_fields, width
        )


def flag_continued_lines(
    parts: Iterable[pa.Array], width: int, inside: bool, delimiters_ahead: int | None
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the lines of `parts` with a mask of those whose record continues on the next line.

    Set `inside` if the input starts mid-record. A field still open after the last line is assumed
    to close properly with `delimiters_ahead` more delimiters in its record, or never if that is
    None. Lines are buffered only from an unresolved quote onwards.
    """
    buffer, offset = ([_make_record_prefix(width)], 1) if inside else ([], 0)
    sentinel = pa.array(
        [b'"x"' if delimiters_ahead is None else b'"' + b"," * delimiters_ahead]
    )
    for part in chain(parts, [sentinel]):
        still_open = bool(buffer) and _match_regex(part, _GOES_ON).all()
        buffer.append(part)
        if still_open and sum(lines.nbytes for lines in buffer) <= FARTHEST_CLOSING:
            continue
        lines = pa.concat_arrays(buffer)
        scan = _QuoteScan.of(lines, width)
        end = (
            len(lines) - 1
            if part is sentinel
            else len(lines) if still_open else scan.undecided
        )
        if end > offset:
            yield lines[offset:end], scan.continued[offset:end]
        buffer, offset = [lines[end:]] if end < len(lines) else [], 0 if end else offset
