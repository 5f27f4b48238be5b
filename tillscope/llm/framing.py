"""Split a WARC file's content into records without trusting their declared lengths.

A first pass collects every candidate record boundary. A Content-Length is accepted only if the
record's end aligns with one of them. A block can therefore contain nested WARC data, while an
incorrect length affects only one record and never makes a task buffer the rest of the file.
"""

from __future__ import annotations

import io
import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

from tillscope.llm.inflation import PIECE_BYTES, Gap

# Maximum size of a single Spark or Arrow value.
MAX_VALUE_BYTES = 2**31 - 2**21
# Includes an LF-only terminator for files written without carriage returns.
RECORD_TERMINATORS = (b"\r\n\r\n", b"\n\n")

_RECORD_START_RE = re.compile(rb"WARC/\d\.\d\d?\r?\n")
_MAX_RECORD_START_BYTES = len(b"WARC/0.17\r\n")
_CONTENT_LENGTH_RE = re.compile(
    rb"\ncontent-length:[ \t]*0*(\d{1,18})[ \t]*\r?\n", re.IGNORECASE
)

ContentChunks = Iterable[bytes | Gap]


def _scan_boundaries(content: ContentChunks) -> tuple[array, dict[int, Gap]]:
    """Return boundary offsets (start, record starts, gaps, end) and the gaps by boundary index."""
    boundaries, gaps, offset, overlap = array("q", [0]), {}, 0, b""
    for chunk in content:
        if isinstance(chunk, Gap):
            gaps[len(boundaries)], overlap = chunk, b""
            boundaries.append(offset)
        else:
            data, base_offset = overlap + chunk, offset - len(overlap)
            new_matches = (
                match
                for match in _RECORD_START_RE.finditer(data)
                if match.end() > len(overlap)
            )
            boundaries.extend(base_offset + match.start() for match in new_matches)
            offset, overlap = offset + len(chunk), data[-_MAX_RECORD_START_BYTES:]
    boundaries.append(offset)
    return boundaries, gaps


class _ContentReader(io.RawIOBase):
    """Expose content chunks as a single byte stream, skipping gaps."""

    def __init__(self, content: ContentChunks) -> None:
        self._pieces = (
            io.BytesIO(chunk) for chunk in content if not isinstance(chunk, Gap)
        )
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (size := self._current.readinto(buffer)) and (
            chunk := next(self._pieces, None)
        ):
            self._current = chunk
        return size


def _head(stream: io.BufferedReader, max_bytes: int) -> bytes:
    header = bytearray()
    while (line := stream.readline(max_bytes - len(header))).strip(b"\r\n"):
        header += line
    return bytes(header + line)


def _pieces(stream: io.BufferedReader, size: int) -> Iterator[bytes]:
    return (
        stream.read(min(PIECE_BYTES, size - offset))
        for offset in range(0, size, PIECE_BYTES)
    )


def split_records(
    read_chunks: Callable[[], ContentChunks],
) -> Iterator[tuple[bytes | None, str | None]]:
    """Yield `(data, error)` for each record or span between records. Calls `read_chunks` twice."""
    (boundaries, gaps), stream, index = (
        _scan_boundaries(read_chunks()),
        io.BufferedReader(_ContentReader(read_chunks())),
        0,
    )
    while (next_index := index + 1) < len(boundaries):
        start = boundaries[index]
        is_record = index > 0 and index not in gaps
        header = (
            _head(stream, min(boundaries[next_index] - start, PIECE_BYTES))
            if is_record
            else b""
        )
        length_match = _CONTENT_LENGTH_RE.search(header)
        declared_end = (
            start + len(header) + (int(length_match[1]) if length_match else 0)
        )
        end_index = bisect_left(
            boundaries, declared_end, next_index, len(boundaries) - 1
        )
        if 0 <= boundaries[end_index] - declared_end <= 4 and gaps.keys().isdisjoint(
            range(next_index, end_index)
        ):
            next_index = end_index

        end = min(declared_end, boundaries[next_index])
        gap = gaps.get(next_index)
        too_large = end - start > MAX_VALUE_BYTES
        record = (
            header if too_large else header + stream.read(end - start - len(header))
        )
        remaining_chunks = _pieces(stream, boundaries[next_index] - start - len(record))
        trailer = next(remaining_chunks, b"")
        is_terminated = trailer.startswith(RECORD_TERMINATORS) or not trailer.strip(
            b"\r\n"
        )
        if too_large:
            yield record, "too_large"
        elif is_record and gap and boundaries[next_index] - gap.suspect < end:
            yield record + trailer, "broken_gzip"
            trailer, gap = b"", None
        elif is_record and not (length_match and end == declared_end and is_terminated):
            yield record + trailer, "wrong_length"
            trailer = b""
        elif is_record:
            yield record, None
        for chunks in ([trailer], remaining_chunks):
            yield from ((chunk, "stray_bytes") for chunk in chunks if chunk.strip())
        if gap:
            yield None, "broken_gzip"
        index = next_index
