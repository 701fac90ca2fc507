"""Cosine and Euclidean k-means, initialised from bounded samples and refined by passes over all rows.

MLlib's ``KMeans`` compares a row with one centroid at a time and needs about ten passes to initialise. Here a pass is
one matrix multiplication per batch, and well-initialised centroids converge in one or two passes.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import BooleanType

from pictolex.functions.binding import lookup_by_position
from pictolex.functions.matrices import (
    row_dot_products,
    sum_by_label,
    to_matrix,
    to_vectors,
    normalise_rows,
)
from pictolex.functions.vectors import DIMENSION, Metric
from pictolex.operators.vector.cells import MAX_CELLS, SAME_POINT_TOLERANCE, Cells
from pictolex.operators.vector.sampling import (
    SAMPLE_HASH_COLUMN,
    collect_sample,
    sample_rows,
)
from pictolex.operators.vector.sums import tree_aggregate
from pictolex.runtime import batch_udf

# Maximum number of cells initialised per process, which limits each process to about 6000 sampled rows.
CELLS_PER_PROCESS = 128
SAMPLE_ROWS_PER_CELL = 48

# Training has converged when another centroid update would reduce the cost by less than this fraction.
TOLERANCE = 0.03
MAX_PASSES = 25

_SEEDING_STEPS = 16


def seed_cells(
    df: DataFrame, n_rows: int, n_cells: int, metric: Metric, dim: int = DIMENSION
) -> Cells:
    """Fit at most ``n_cells`` cells to a sample; exact up to ``CELLS_PER_PROCESS``, given enough distinct points.

    ``df`` should have about ``n_rows`` rows and be cheap to rescan. Rows whose ``vector`` is invalid for the metric
    are ignored. Sampling hashes the other columns, which should uniquely identify each row.
    """
    if not 1 <= n_cells <= MAX_CELLS:
        raise ValueError(
            f"the number of cells must be between 1 and {MAX_CELLS}, not {n_cells}"
        )
    empty_cells = Cells(np.empty((0, dim)), metric)
    if n_cells <= CELLS_PER_PROCESS:
        return _fit_initial_cells(empty_cells, df, n_rows, n_cells)[0]
    coarse, sample = _fit_initial_cells(empty_cells, df, n_rows, math.isqrt(n_cells))
    if len(coarse) < math.isqrt(n_cells) or not len(sample):
        return coarse
    fractions = np.bincount(coarse.nearest(sample)[0], minlength=len(coarse)) / len(
        sample
    )
    quotas = 1 + (fractions * (n_cells - len(coarse))).astype(int)
    return _subdivide(
        coarse, quotas, sample_rows(df, n_rows, SAMPLE_ROWS_PER_CELL * n_cells)
    )


def train_cells(
    df: DataFrame, n_rows: int, n_cells: int, metric: Metric, dim: int = DIMENSION
) -> tuple[Cells, np.ndarray]:
    """Refine the result of ``seed_cells`` on all rows until convergence. Return the cells and their row counts."""
    cells = seed_cells(df, n_rows, n_cells, metric, dim)
    if not len(cells):
        return cells, np.zeros(0, dtype=np.int64)
    for passes_left in reversed(range(MAX_PASSES)):
        stats = _aggregate_cell_stats(df, cells)
        updated_cells, improvement = _update_centroids(cells, stats)
        if improvement <= TOLERANCE or not passes_left:
            break
        cells = updated_cells
    return cells, stats[:, -2].astype(np.int64)


def _fit_initial_cells(
    cells: Cells, df: DataFrame, n_rows: int, n_cells: int
) -> tuple[Cells, np.ndarray]:
    """Fit a small number of cells on the driver and return them with the training sample."""
    sample_size = SAMPLE_ROWS_PER_CELL * n_cells
    sample = _prepare_points(cells, collect_sample(df, n_rows, sample_size))
    cells = _add_kmeans_pp_centroids(cells, sample, n_cells)
    if len(cells) == n_cells:
        return _fit_until_converged(cells, sample), sample
    # The sample had too few distinct points. Resample from the rows that do not match an existing centroid.
    attempts = itertools.count(1)
    while len(cells) < n_cells and n_rows > sample_size:
        remaining_df = df.filter(_is_new_point(cells))
        n_rows = remaining_df.count()
        cells = _add_kmeans_pp_centroids(
            cells,
            _prepare_points(
                cells, collect_sample(remaining_df, n_rows, sample_size, next(attempts))
            ),
            n_cells,
        )
    return cells, sample


def _subdivide(coarse: Cells, quotas: np.ndarray, sample: DataFrame) -> Cells:
    """Split each coarse cell into its quota of cells on the executors, spreading large cells over several tasks."""
    n_parts = np.ceil(quotas / CELLS_PER_PROCESS).astype(int)
    empty_cells = Cells(coarse.centroids[:0], coarse.metric)

    def split_cell(group: pa.Table) -> pa.Table:
        cell = group["cell"][0].as_py()
        points = _prepare_points(empty_cells, group.sort_by(SAMPLE_HASH_COLUMN))
        fine = _fit_until_converged(
            _add_kmeans_pp_centroids(
                empty_cells, points, quotas[cell] // n_parts[cell]
            ),
            points,
        )
        return pa.table({"centroid": to_vectors(fine.centroids)})

    assigned_df = sample.select(
        "vector", SAMPLE_HASH_COLUMN, coarse.cell_of("vector").alias("cell")
    ).filter(col("cell").isNotNull())
    grouped = assigned_df.withColumn(
        "part", pmod(SAMPLE_HASH_COLUMN, lookup_by_position(n_parts, "cell"))
    ).groupBy("cell", "part")
    centroids = to_matrix(
        grouped.applyInArrow(split_cell, "centroid array<double>").toArrow()["centroid"]
    )
    # Deduplicate centroids: tasks that share a cell of duplicate points all produce the same one.
    _, unique_indices = np.unique(
        centroids.astype(np.float32), axis=0, return_index=True
    )
    return Cells(centroids[unique_indices], coarse.metric)


def _prepare_points(cells: Cells, sample: pa.Table) -> np.ndarray:
    return np.concatenate(
        [cells.centroids[:0], *(points for _, points in cells.points(sample["vector"]))]
    )


def _add_kmeans_pp_centroids(cells: Cells, points: np.ndarray, n_cells: int) -> Cells:
    """Add centroids by k-means++ sampling, weighted by squared distance to the nearest existing centroid."""
    if not len(points):
        return cells
    cells = cells if len(cells) else Cells(points[:1], cells.metric)
    rng = np.random.default_rng(0)
    centroids = [cells.centroids]
    sq_distances = cells.nearest(points)[1]
    n_remaining = n_cells - len(cells)
    while n_remaining and sq_distances.any():
        n_sampled = min(
            n_remaining,
            np.count_nonzero(sq_distances),
            max(1, n_cells // _SEEDING_STEPS),
        )
        sampled = points[
            rng.choice(
                len(points),
                n_sampled,
                replace=False,
                p=sq_distances / sq_distances.sum(),
            )
        ]
        sq_norms = row_dot_products(sampled, sampled)
        is_duplicate = np.tril(
            sq_norms[:, None] + sq_norms - 2 * sampled @ sampled.T
            <= SAME_POINT_TOLERANCE * sq_norms,
            -1,
        )
        centroids.append(sampled[~is_duplicate.any(axis=1)])
        sq_distances = np.minimum(
            sq_distances, Cells(centroids[-1], cells.metric).nearest(points)[1]
        )
        n_remaining -= len(centroids[-1])
    return Cells(np.concatenate(centroids), cells.metric)


def _fit_until_converged(cells: Cells, sample: np.ndarray) -> Cells:
    for _ in range(MAX_PASSES):
        cells, improvement = _update_centroids(
            cells, _compute_cell_stats(cells, sample)
        )
        if improvement <= TOLERANCE / 10:
            break
    return cells


def _compute_cell_stats(cells: Cells, points: np.ndarray) -> np.ndarray:
    """Return one row per cell: the vector sum, the point count and the sum of squared distances, in that order."""
    labels, sq_distances = cells.nearest(points)
    stats = np.zeros((len(cells), points.shape[1] + 2))
    nonempty_cells, sums = sum_by_label(labels, points)
    stats[nonempty_cells, :-2] = sums
    stats[:, -2] = np.bincount(labels, minlength=len(cells))
    stats[:, -1] = np.bincount(labels, sq_distances, minlength=len(cells))
    return stats


def _aggregate_cell_stats(df: DataFrame, cells: Cells) -> np.ndarray:
    broadcast_cells = df.sparkSession.sparkContext.broadcast(cells)
    shape = (len(cells), cells.dim + 2)

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        slices = broadcast_cells.value.points(batch["vector"])
        return sum(
            (
                _compute_cell_stats(broadcast_cells.value, points)
                for _, points in slices
            ),
            np.zeros(shape),
        )

    return tree_aggregate(df.select("vector"), compute_batch_stats, shape)


def _update_centroids(cells: Cells, stats: np.ndarray) -> tuple[Cells, float]:
    """Recompute each centroid as the mean of its points. Return the new cells and the relative cost reduction."""
    sums = stats[:, :-2]
    counts = stats[:, -2]
    cost = stats[:, -1].sum()
    old = cells.centroids
    if cells.metric is Metric.COSINE:
        new = np.where(sums.any(axis=1, keepdims=True), normalise_rows(sums), old)
    else:
        new = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], old)
    cost_reduction = 2 * row_dot_products(sums, new - old) + counts * (
        row_dot_products(old, old) - row_dot_products(new, new)
    )
    return Cells(new, cells.metric), cost_reduction.sum() / cost if cost else 0.0


def _is_new_point(cells: Cells) -> Column:
    def is_new(vectors: pa.Array) -> pa.Array:
        return pa.array(cells.locate(vectors)[1] > 0)

    return batch_udf(is_new, BooleanType())("vector")
