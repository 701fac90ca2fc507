"""Partition the vector space into Voronoi cells by assigning each vector to its nearest centroid."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType

from pictolex.functions.matrices import (
    row_dot_products,
    row_slices,
    to_matrix,
    to_vectors,
)
from pictolex.functions.vectors import Metric, to_fixed_dim_matrix
from pictolex.runtime import batch_udf

# Centroids are broadcast to every executor, so their number is capped: 64 MB at 512 dimensions.
MAX_CELLS = 16384
# Two points are treated as identical if their squared distance is below this fraction of their squared norm.
SAME_POINT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Cells:
    """Voronoi cells, each defined by one row of ``centroids`` in the metric's preprocessed space."""

    centroids: np.ndarray
    metric: Metric

    def __len__(self) -> int:
        return len(self.centroids)

    @property
    def dim(self) -> int:
        return self.centroids.shape[1]

    def points(
        self, vectors: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and preprocessed points for the vectors that are valid for the metric."""
        matrix = to_fixed_dim_matrix(vectors, self.dim)
        valid_indices = np.flatnonzero(self.metric.admits_rows(matrix))
        for batch in row_slices(len(valid_indices), self.dim):
            yield valid_indices[batch], self.metric.prepare(
                matrix[valid_indices[batch]]
            )

    def affinity(self, points: np.ndarray) -> np.ndarray:
        """Score each preprocessed point against every centroid; higher means closer."""
        return points @ self.centroids.T - 0.5 * row_dot_products(
            self.centroids, self.centroids
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each preprocessed point's nearest cell and its squared distance to that centroid."""
        cell_ids = np.empty(len(points), dtype=np.int32)
        max_affinities = np.empty(len(points))
        for batch in row_slices(len(points), len(self)):
            affinity = self.affinity(points[batch])
            cell_ids[batch], max_affinities[batch] = affinity.argmax(
                axis=1
            ), affinity.max(axis=1)
        sq_norms = row_dot_products(points, points)
        sq_distances = sq_norms - 2 * max_affinities
        return cell_ids, np.where(
            sq_distances > SAME_POINT_TOLERANCE * sq_norms, sq_distances, 0.0
        )

    def locate(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``nearest`` to raw vectors; the distance is NaN for vectors that are invalid for the metric."""
        cell_ids = np.zeros(len(vectors), np.int32)
        sq_distances = np.full(len(vectors), np.nan)
        for indices, points in self.points(vectors):
            cell_ids[indices], sq_distances[indices] = (
                self.nearest(points) if len(self) else (0, np.inf)
            )
        return cell_ids, sq_distances

    def cell_of(self, vector: Column | str) -> Column:
        """Return the vector's cell id, or null if there are no cells or the vector is invalid for the metric."""
        if not len(self):
            return lit(None).cast("int")
        broadcast_cells = SparkSession.active().sparkContext.broadcast(self)

        def assign_cells(vectors: pa.Array) -> pa.Array:
            cell_ids, sq_distances = broadcast_cells.value.locate(vectors)
            return pa.array(cell_ids, mask=np.isnan(sq_distances))

        return batch_udf(assign_cells, IntegerType())(vector)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the centroids to a ``(cell, centroid)`` DataFrame for storage."""
        cell_ids = np.arange(len(self), dtype=np.int32)
        return spark.createDataFrame(
            pa.table({"cell": cell_ids, "centroid": to_vectors(self.centroids)})
        ).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame, metric: Metric) -> Cells:
        return cls(
            to_matrix(
                df.select("cell", "centroid").toArrow().sort_by("cell")["centroid"]
            ),
            metric,
        )


def count_rows_per_cell(df: DataFrame, n_cells: int) -> np.ndarray:
    """Return the row count for each ``cell`` as an array indexed by cell id."""
    counts_table = df.filter(col("cell").isNotNull()).groupBy("cell").count().toArrow()
    counts = np.zeros(n_cells, dtype=np.int64)
    counts[counts_table["cell"].to_numpy()] = counts_table["count"].to_numpy()
    return counts
