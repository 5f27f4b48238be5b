"""Helpers for running NumPy and Arrow kernels over a DataFrame in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.llm.tables import column
from tillscope.session import ARROW_BATCH_BYTES_KEY, set_default_if_unset
from tillscope.sources.shipping import ship_library

# Text kernels need about 20x their input size in working memory.
SLICE_SIZE = 2**19

Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a kernel that yields plain lists of columns.

    Spark's default batch size suits narrow rows, so it is lowered unless the session already sets one.
    """
    return _map_in_arrow(rows, kernel, StructType.fromDDL(schema))


def _map_in_arrow(rows: DataFrame, kernel: Callable, schema: StructType) -> DataFrame:
    ship_library(rows.sparkSession)
    set_default_if_unset(rows.sparkSession, ARROW_BATCH_BYTES_KEY)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return rows.mapInArrow(apply_kernel, schema)


def map_with_columns(
    rows: DataFrame,
    keep_cols: Sequence[str],
    input_cols: Sequence[str | Column],
    kernel: Callable[..., Columns],
    added_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return `keep_cols` plus the columns that `kernel` computes from `input_cols`, for every row.

    An added column replaces a kept column of the same name. Batches are sliced by the size of the
    first input, which must be a string or array column.
    """
    added_schema = StructType.fromDDL(added_ddl)
    keep_cols = [name for name in keep_cols if name.lower() not in added_schema.names]
    projection = [column(name) for name in keep_cols]
    input_indices = []
    for input_col in input_cols:
        is_name = isinstance(input_col, str)
        input_indices.append(
            keep_cols.index(input_col)
            if is_name and input_col in keep_cols
            else len(projection)
        )
        if input_indices[-1] == len(projection):
            projection.append(column(input_col) if is_name else input_col)
    projected_df = rows.select(
        *[col.alias(f"_{i}") for i, col in enumerate(projection)]
    )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, input_indices[0], slice_size):
            yield [
                *batch.columns[: len(keep_cols)],
                *kernel(*[batch.column(i) for i in input_indices]),
            ]

    schema = StructType(
        projected_df.schema.fields[: len(keep_cols)] + added_schema.fields
    )
    return _map_in_arrow(projected_df, apply_kernel, schema).toDF(
        *keep_cols, *added_schema.names
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size_col: int | str, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Slice batches to `slice_size` bytes or elements of `size_col`, exceeded by at most one row."""
    for batch in batches:
        values = batch.column(size_col)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        lengths = length_fn(values).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(offsets(lengths)[:-1] // slice_size)
        ):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key` so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield each group in chunks of at most `rows` rows. Input must be sorted by an integer `key`."""
    remainder = None
    for batch in batches:
        pending = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_bounds = pairwise(find_run_offsets(pending[key].to_numpy()).tolist())
        chunk_starts = [
            offset for start, end in group_bounds for offset in range(start, end, rows)
        ]
        yield from (
            pending.slice(start, end - start) for start, end in pairwise(chunk_starts)
        )
        remainder = pending.slice(chunk_starts[-1])
    if remainder is not None:
        yield remainder


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    result = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=result[1:])
    return result


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from flat `values`, using `bounds` as the offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return offsets(lengths), lists.flatten().to_numpy(zero_copy_only=False)


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return from_lists(lists)[1].reshape(len(lists), -1)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated UTF-8 bytes of a string array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bounds - bounds[0],
        np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def to_binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array over `data`, using `bounds` as the offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
