"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Equally long lists of doubles as rows. Null elements become NaN, and null lists are skipped."""
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists) - lists.null_count, width)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def chunks(items: np.ndarray | list, size: int) -> Iterator:
    return (items[start : start + size] for start in range(0, len(items), size))


def sigmoid(score: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-score))
