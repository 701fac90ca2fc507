"""Validation and arithmetic for vector columns.

Validation uses built-in expressions. Arithmetic runs on Arrow batches, which is several times faster
than ``aggregate`` and ``zip_with`` because Spark interprets those one element at a time.
"""

from __future__ import annotations

import enum
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    transform,
    try_element_at,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from pictolex.functions.binding import let
from pictolex.functions.matrices import (
    row_dot_products,
    row_slices,
    to_matrix,
    to_vectors,
    normalise_rows,
)
from pictolex.runtime import batch_udf

# Dimension of the shared text and image embedding space.
DIMENSION = 512


def is_finite(vector: Column | str) -> Column:
    """Check whether the vector is non-null and has no null, NaN or infinite elements; never null."""
    # ``array_contains`` is false only if the array has neither the value nor a null, and NaN sorts above all values.
    no_null_or_neg_inf = array_contains(
        vector, lit(-math.inf).cast("float")
    ).eqNullSafe(False)
    return no_null_or_neg_inf & coalesce(array_max(vector) < math.inf, lit(True))


def is_well_formed(vector: Column | str, dim: int = DIMENSION) -> Column:
    """Check whether the vector has exactly ``dim`` elements, all finite; never null."""
    return array_size(vector).eqNullSafe(dim) & is_finite(vector)


def is_usable(vector: Column | str, dim: int = DIMENSION) -> Column:
    """Check whether the vector is well formed and has at least one non-zero element."""
    # Checking the first element almost always short-circuits, avoiding another pass over the array.
    is_nonzero = (
        (get(vector, 0) != 0) | (array_max(vector) != 0) | (array_min(vector) != 0)
    )
    return is_well_formed(vector, dim) & is_nonzero


def count_nonzero(vector: Column | str) -> Column:
    """Count the elements that are neither null nor zero; null for a null vector."""
    return batch_udf(_nonzero_counts, IntegerType())(vector)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm of a vector of any dimension; null if it is null or has a null or non-finite element."""
    return batch_udf(_norms, DoubleType())(vector)


def cosine(left: Column | str, right: Column | str, dim: int = DIMENSION) -> Column:
    """Compute cosine similarity in double precision; null unless both vectors satisfy ``is_usable``."""

    def compute_similarities(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        lhs = to_fixed_dim_matrix(left_batch, dim)
        rhs = to_fixed_dim_matrix(right_batch, dim)
        with np.errstate(invalid="ignore"):
            scores = row_dot_products(lhs, rhs) / np.sqrt(
                row_dot_products(lhs, lhs) * row_dot_products(rhs, rhs)
            )
        return pa.array(scores, mask=np.isnan(scores))

    return batch_udf(compute_similarities, DoubleType())(left, right)


def sum_unit_vectors(
    left: Column | str, right: Column | str, dim: int = DIMENSION
) -> Column:
    """L2-normalise and sum two vectors, treating any that fails ``is_usable`` as zero."""

    def compute_sums(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return to_vectors(
            _to_unit_vectors(left_batch, dim) + _to_unit_vectors(right_batch, dim)
        )

    return batch_udf(compute_sums, ArrayType(DoubleType()))(left, right)


class Metric(str, enum.Enum):
    """Metric for comparing vectors. Higher ``closeness`` means more similar under either metric."""

    COSINE = "cosine"
    L2 = "l2"

    def admits(self, vector: Column | str, dim: int = DIMENSION) -> Column:
        """Check whether a vector is valid for this metric. Zero vectors are valid for L2 but not for cosine."""
        return (
            is_usable(vector, dim)
            if self is Metric.COSINE
            else is_well_formed(vector, dim)
        )

    def admits_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Validate matrix rows like ``admits``; much cheaper when the vectors are sent to a Python worker anyway."""
        squared_norms = row_dot_products(matrix, matrix)
        return np.isfinite(squared_norms) & ((squared_norms > 0) | (self is Metric.L2))

    def prepare(self, matrix: np.ndarray) -> np.ndarray:
        """Prepare rows for ``closeness``: cast to float64 and, for cosine, L2-normalise."""
        return (
            normalise_rows(matrix)
            if self is Metric.COSINE
            else matrix.astype(np.float64)
        )

    def closeness(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise cosine similarities or negated L2 distances between the rows of two prepared matrices."""
        return left @ right.T if self is Metric.COSINE else -_distances(left, right)

    def score(self, closeness: np.ndarray) -> np.ndarray:
        """Convert ``closeness`` to the score reported for a hit: cosine similarity or L2 distance."""
        return closeness if self is Metric.COSINE else -closeness


def to_fixed_dim_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, filling a row with NaN if its vector is null or has the wrong dimension."""
    matches_dim = _sizes(vectors) == dim
    if len(vectors) and matches_dim.all():
        return to_matrix(vectors)
    values = to_matrix(vectors.filter(matches_dim))
    matrix = np.full((len(vectors), dim), np.nan, values.dtype)
    matrix[matches_dim] = values.reshape(-1, dim)
    return matrix


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = row_dot_products(left, left)[:, None] + row_dot_products(
        right, right
    )
    squared_distances = squared_norm_sums - 2.0 * (left @ right.T)
    # The dot-product expansion loses precision for near neighbours, so recompute those distances directly.
    rows, columns = np.nonzero(squared_distances < 1e-6 * squared_norm_sums)
    for batch in row_slices(len(rows), left.shape[1]):
        diffs = left[rows[batch]] - right[columns[batch]]
        squared_distances[rows[batch], columns[batch]] = row_dot_products(diffs, diffs)
    return np.sqrt(squared_distances, out=squared_distances)


def _sizes(vectors: pa.Array) -> np.ndarray:
    return pc.list_value_length(vectors).fill_null(-1).to_numpy()


def _nonzero_counts(vectors: pa.Array) -> pa.Array:
    sizes = _sizes(vectors)
    nonzero_indices = pc.indices_nonzero(vectors.flatten()).to_numpy().view(np.int64)
    counts = np.diff(
        np.searchsorted(nonzero_indices, np.cumsum(sizes.clip(min=0))), prepend=0
    )
    return pa.array(counts.astype(np.int32), mask=sizes < 0)


def _norms(vectors: pa.Array) -> pa.Array:
    sizes = _sizes(vectors)
    norms = np.full(len(vectors), np.nan)
    for size in np.unique(sizes[sizes >= 0]):
        matrix = to_matrix(vectors.filter(sizes == size))
        norms[sizes == size] = np.sqrt(row_dot_products(matrix, matrix))
    return pa.array(norms, mask=~np.isfinite(norms))


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return L2-normalised rows for usable vectors and zero rows for all others."""
    matrix = to_fixed_dim_matrix(vectors, dim)
    return normalise_rows(
        np.where(Metric.COSINE.admits_rows(matrix)[:, None], matrix, 0)
    )


def to_dense(weights: Column, dim: int) -> Column:
    """Convert sparse ``(slot, weight)`` pairs, sorted by slot, to a dense vector of size ``dim``; null if empty."""

    def densify(pairs: Column) -> Column:
        def pad_with_zeros(pair: Column, index: Column) -> Column:
            n_zeros = (
                pair["slot"] - coalesce(get(pairs, index - 1)["slot"], lit(-1)) - 1
            )
            return array_append(array_repeat(lit(0.0), n_zeros), pair["weight"])

        trailing_zeros = array_repeat(
            lit(0.0), dim - 1 - try_element_at(pairs, lit(-1))["slot"]
        )
        return concat(flatten(transform(pairs, pad_with_zeros)), trailing_zeros)

    return let(weights, densify)
