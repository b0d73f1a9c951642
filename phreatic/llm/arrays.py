"""NumPy helpers for ragged arrays: lists stored as one flat array plus offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = find_run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def iter_text_slices(texts: pa.Array, target_bytes: int = 1 << 18) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` to bound memory use. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    slice_starts = find_run_starts(
        sizes_to_offsets(sizes)[:-1] // target_bytes
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(texts)]))
