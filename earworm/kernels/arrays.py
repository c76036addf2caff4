"""Conversions between Arrow columns and NumPy arrays, and segmented array operations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_vectors(matrix: np.ndarray, dtype: type) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    return to_lists(matrix.astype(dtype).ravel(), np.full(*matrix.shape))


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each segment's start offset (the exclusive prefix sum of `lengths`)."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` for each start and length."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value, in ascending order, to the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def quantize_scores(scores: np.ndarray, tie_width: float) -> np.ndarray:
    """Return the scores in whole units of `tie_width`, or unchanged if `tie_width` is 0."""
    return np.rint(scores * round(1 / tie_width)) if tie_width else scores
