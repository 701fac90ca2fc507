"""A learned linear transform of embeddings that improves retrieval without re-embedding a collection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType

from pictolex.functions.matrices import (
    solve_symmetric,
    to_matrix,
    to_vectors,
    normalise_rows,
)
from pictolex.functions.vectors import DIMENSION
from pictolex.operators.vector.sums import tree_aggregate
from pictolex.runtime import batch_udf


@dataclass(frozen=True)
class LinearMap:
    """A linear transform defined by a ``matrix`` of shape ``(output_dim, input_dim)``."""

    matrix: np.ndarray

    def adapt(self, vectors: np.ndarray) -> np.ndarray:
        """Apply the transform to each row and L2-normalise the result."""
        return normalise_rows(vectors @ self.matrix.T)

    def apply(self, vector: Column | str) -> Column:
        """Apply ``adapt`` to a column of well-formed vectors."""

        def adapt_batch(vectors: pa.Array) -> pa.Array:
            return to_vectors(self.adapt(to_matrix(vectors)))

        return batch_udf(adapt_batch, ArrayType(DoubleType()))(vector)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the matrix to a ``(row, values)`` DataFrame for storage."""
        table = pa.table(
            {
                "row": np.arange(len(self.matrix), dtype=np.int32),
                "values": to_vectors(self.matrix),
            }
        )
        return spark.createDataFrame(table).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame) -> LinearMap:
        return cls(to_matrix(df.toArrow().sort_by("row")["values"]))


def fit_alignment(
    pairs: DataFrame,
    source_col: str,
    target_col: str,
    dim: int = DIMENSION,
    penalty: float = 1.0,
) -> LinearMap:
    """Fit W to minimise the sum of ``|W s - t|^2`` over all pairs of unit vectors, plus ``penalty * |W - I|^2``.

    This ridge regression has a closed-form solution, which needs one pass to aggregate two ``dim`` x ``dim`` matrices.
    """

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        sources = normalise_rows(to_matrix(batch[source_col]))
        targets = normalise_rows(to_matrix(batch[target_col]))
        return np.stack([sources.T @ sources, sources.T @ targets])

    gram, cross_moments = tree_aggregate(
        pairs.select(source_col, target_col), compute_moments, (2, dim, dim)
    ) + penalty * np.eye(dim)
    return LinearMap(solve_symmetric(gram, cross_moments).T)
