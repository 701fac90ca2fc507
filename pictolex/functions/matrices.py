"""Conversions between Arrow vector columns and NumPy matrices, for linear algebra inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Matrix elements a task processes per batch. At 8 MB of doubles, memory is reused instead of remapped.
ENTRIES_AT_ONCE = 1 << 20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as matrix rows. Vectors must be non-null and of equal length; null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray, valid_mask: np.ndarray | None = None) -> pa.Array:
    """Convert each row of ``matrix`` to an Arrow list; null where ``valid_mask`` is false."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), dtype=bool)
    offsets = np.concatenate([[0], np.cumsum(valid_mask) * matrix.shape[1]])
    values = matrix if valid_mask.all() else matrix[valid_mask]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.array(values.ravel()),
        mask=pa.array(~valid_mask),
    )


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products in double precision."""
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision; zero rows stay zero."""
    normalised = matrix.astype(np.float64)
    norms = np.sqrt(row_dot_products(normalised, normalised))
    normalised /= np.where(norms > 0, norms, 1.0)[:, None]
    return normalised


def sum_by_label(
    labels: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct labels in ascending order and the sum of the rows for each label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts, counts = np.unique(
        labels[order], return_index=True, return_counts=True
    )
    sums = np.empty((len(unique_labels), matrix.shape[1]))
    # Sum all groups of the same size in one step, which is much faster than ``np.add.reduceat``.
    for count in np.unique(counts):
        size_mask = counts == count
        sums[size_mask] = matrix[order[starts[size_mask, None] + np.arange(count)]].sum(
            axis=1, dtype=np.float64
        )
    return unique_labels, sums


def solve_symmetric(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve ``matrix @ X == right`` for X, where ``matrix`` is symmetric positive definite.

    Avoids ``np.linalg.solve``: some OpenBLAS builds deadlock in it after a fork, and starting Spark forks.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return (eigenvectors / eigenvalues) @ (eigenvectors.T @ right)


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Return row slices that split a matrix with ``n_columns`` columns into batches within ``ENTRIES_AT_ONCE``."""
    batch_size = max(1, ENTRIES_AT_ONCE // max(n_columns, 1))
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))
