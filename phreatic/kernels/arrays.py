"""Conversions between Arrow array columns and numpy, where nulls are represented as NaN."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def to_vectors(column: pa.Array) -> list[np.ndarray]:
    """Convert an ``array<double>`` column to one vector per row."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    return np.split(flat, offsets[1:] - offsets[0])[:-1]


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def from_vectors(vectors: Sequence[np.ndarray] | np.ndarray) -> pa.ListArray:
    """Build an ``array<double>`` column with one row per vector."""
    offsets = np.cumsum([0, *map(len, vectors)], dtype=np.int32)
    flat = np.concatenate([np.empty(0), *vectors])
    return pa.ListArray.from_arrays(offsets, pa.array(flat, mask=np.isnan(flat)))
