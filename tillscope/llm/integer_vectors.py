"""Integer-quantised embeddings, whose products and sums are independent of summation order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillscope.llm.batches import from_lists

# For vectors up to this norm, inner products and squared distances fit in 64-bit integers.
MAX_NORM = 2.0**30


def is_quantisable(scale: int) -> Column:
    """Check that `embedding` is non-null, finite, and has a scaled norm below `MAX_NORM`."""
    squared_norm = expr(
        "aggregate(embedding, 0D, (sum, x) -> sum + double(x) * double(x))"
    )
    return squared_norm < (MAX_NORM / scale) ** 2


def quantise_embeddings(embeddings: pa.ListArray, scale: int, width: int) -> np.ndarray:
    """Return a matrix of `floor(scale * x)`, with shorter vectors zero-padded to `width`."""
    bounds, values = from_lists(embeddings)
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < np.diff(bounds)[:, None]] = values
    return np.floor(scale * matrix)


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise inner products of the rows of `left` and `right` as int64.

    Uses float64, which is much faster, when no sum can be large enough to lose precision.
    """
    max_abs = max(-float(right.min(initial=0)), float(right.max(initial=0)))
    dtype = (
        np.float64
        if max_abs * np.abs(left).sum(axis=1).max(initial=0) < 2**53
        else np.int64
    )
    return (left.astype(dtype, copy=False) @ right.astype(dtype, copy=False).T).astype(
        np.int64
    )
