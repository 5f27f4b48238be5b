"""Read complete CSV records, including multiline ones, in parallel across file splits.

Spark can split a text file at any line break, but a task cannot tell whether its first line is inside
a quoted field, or whether an open quote is ever closed. A first pass over only the lines with a quote
summarizes each split, and the summaries identify the split boundaries that valid records cross. Each
task then joins its lines into records, and the few that span splits are reassembled afterwards.
Field parsing is left to Spark.
"""

from __future__ import annotations

import csv
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, left, length, when

from tillscope.sources import quoting
from tillscope.sources.shipping import ship_library

# Maximum number of lines a header may span, since column names can contain line breaks.
HEADER_LINES = 256

_SPLIT_SUMMARY_SCHEMA = """file long, start long, stop long, closes boolean, delimiters long,
    open_fields array<long>"""
# Records are numbered within their split; -1 marks a fragment of one that began in an earlier split.
_FRAGMENT_SCHEMA = "file long, start long, number long, record binary"


class _Split(NamedTuple):
    file: int
    start: int
    stop: int


class _SpanningRecord(NamedTuple):
    """A record crossing split boundaries from offset `first` to `last`, with `delimiters` remaining."""

    first: int
    last: int
    delimiters: int


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Split, Iterator[pa.Array]]]:
    """Yield each split in a task with an iterator over its batches of lines."""

    def slice_batches() -> Iterator[tuple[_Split, pa.Array]]:
        for batch in filter(len, batches):
            split_keys = np.stack([batch[name].to_numpy() for name in _Split._fields])
            boundaries = np.flatnonzero(np.diff(split_keys).any(axis=0)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield _Split(*split_keys[:, start].tolist()), batch["line"][start:end]

    for split, group in groupby(slice_batches(), key=itemgetter(0)):
        yield split, map(itemgetter(1), group)


def _summarize_splits(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for split, parts in _group_by_split(batches):
        summary = quoting.SplitSummary.of(parts, width)
        columns = {
            name: [value]
            for name, value in (split._asdict() | summary._asdict()).items()
        }
        yield pa.record_batch(
            columns | {"closes": pa.array([summary.closes], pa.bool_())}
        )


def _find_spanning_records(
    summaries: Sequence[Row], width: int
) -> list[_SpanningRecord]:
    """Find the valid records that span consecutive summarized splits of a file."""
    candidates = {}
    closing_offset = None
    delimiters = 0
    for previous, split in reversed(list(pairwise(summaries))):
        if split.closes is not None:
            closing_offset = split.start if split.closes else None
            delimiters = 0
        delimiters += split.delimiters
        if (
            closing_offset is not None
            and closing_offset - previous.stop <= quoting.FARTHEST_CLOSING
        ):
            candidates[previous.stop] = _SpanningRecord(
                previous.stop, split.start, delimiters
            )

    crossings, inside = [], False
    for split in summaries:
        field_count = split.open_fields[inside]
        crossing = candidates.get(split.stop)
        inside = bool(
            field_count and crossing and field_count + crossing.delimiters >= width
        )
        crossings += [crossing] * inside
    return crossings


def _get_remaining_delimiters(
    crossings: Sequence[_SpanningRecord], border: int
) -> int | None:
    """Return the remaining delimiter count of the record crossing `border`, or None if none does."""
    index = bisect_left(crossings, border, key=attrgetter("last"))
    num_started = bisect_right(crossings, border, key=attrgetter("first"))
    return crossings[index].delimiters if index < num_started else None


def _join_lines(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), b"\n"
    )


def _build_record_batch(
    split: _Split, first_number: int, records: pa.Array
) -> pa.RecordBatch:
    split_columns = {
        "file": np.full(len(records), split.file),
        "start": np.full(len(records), split.start),
    }
    return pa.record_batch(
        split_columns
        | {"number": first_number + np.arange(len(records)), "record": records}
    )


def _extract_records(
    batches: Iterator[pa.RecordBatch],
    crossings: dict[int, list[_SpanningRecord]],
    width: int,
    whole: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each split's complete records if `whole`, otherwise its fragments of spanning records."""
    for split, parts in _group_by_split(batches):
        delimiters_after = partial(
            _get_remaining_delimiters, crossings.get(split.file, ())
        )
        inside = delimiters_after(split.start) is not None
        buffer = pa.array([], pa.binary())
        number = 0
        for part, continued in quoting.flag_continued_lines(
            parts, width, inside, delimiters_after(split.stop)
        ):
            lines = pa.concat_arrays([buffer, part])
            offsets = np.concatenate(
                [[0], np.flatnonzero(~continued) + 1 + len(buffer)]
            )
            records = _join_lines(lines, offsets)
            buffer = lines[offsets[-1] :]
            if inside and len(records):
                if not whole:
                    yield _build_record_batch(split, -1, records[:1])
                records, inside = records[1:], False
            if whole:
                yield _build_record_batch(split, number, records)
            number += len(records)
        if len(buffer) and not whole:
            yield _build_record_batch(
                split, -1 if inside else number, _join_lines(buffer, [0, len(buffer)])
            )


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return one file's column names and a DataFrame of each non-empty `record` with a `header` flag.

    Record terminators (LF or CRLF) are stripped, and line breaks within quotes are preserved.
    A line with an improperly closed quote becomes a separate record; see `quoting`.
    """
    ship_library(spark)
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_start + _metadata.file_block_length AS stop",
        "binary(value) AS line",
    )
    first_lines = (
        lines.filter("start = 0")
        .selectExpr("concat(string(line), '\n')")
        .head(HEADER_LINES)
    )
    header = next(csv.reader(line for (line,) in first_lines), [])
    width = max(len(header), 1)

    quoted_lines = lines.filter(col("line").cast("string").contains('"'))
    summaries = quoted_lines.mapInArrow(
        partial(_summarize_splits, width=width), _SPLIT_SUMMARY_SCHEMA
    ).collect()
    by_file = groupby(
        sorted(summaries, key=attrgetter("file", "start")), key=attrgetter("file")
    )
    crossings = {
        file: spans
        for file, group in by_file
        if (spans := _find_spanning_records(list(group), width))
    }

    extract = partial(_extract_records, crossings=crossings, width=width)
    records = lines.mapInArrow(partial(extract, whole=True), _FRAGMENT_SCHEMA)
    if crossings:
        fragments = lines.mapInArrow(partial(extract, whole=False), _FRAGMENT_SCHEMA)
        record_id_expr = "count_if(number >= 0) OVER (PARTITION BY file ORDER BY start, number) AS begun"
        sorted_fragments_expr = (
            "sort_array(collect_list(struct(start, string(record) AS piece))).piece"
        )
        reassembled = (
            fragments.selectExpr("*", record_id_expr)
            .groupBy("file", "begun")
            .agg(
                F.min("start"),
                F.max("number"),
                array_join(expr(sorted_fragments_expr), "\n").cast("binary"),
            )
        )
        records = records.union(reassembled.drop("begun"))
    record = col("record").cast("string")
    stripped = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    result = records.select(
        expr("start = 0 AND number = 0 AS header"), stripped.alias("record")
    )
    return header, result.filter("record != ''")
