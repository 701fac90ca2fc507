"""Rewrite a collection to colocate similar vectors in size-bounded clusters."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    floor,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from pictolex.collection.spec import Field
from pictolex.collection.store import rewrite_collection, get_collection_spec
from pictolex.collection.upkeep import add_field
from pictolex.functions.matrices import to_vectors
from pictolex.functions.vectors import Metric
from pictolex.operators.joins import lookup_join
from pictolex.operators.vector.cells import Cells, count_rows_per_cell
from pictolex.operators.vector.kmeans import train_cells
from pictolex.runtime import materialize
from pictolex.sources.warehouse import Counts, Transaction

# Bounds on the number of clusters, and on a cluster's size as a multiple of the mean size.
MIN_CLUSTERS = 16
MAX_CLUSTERS = 10240
MIN_SIZE_RATIO = 0.01
MAX_SIZE_RATIO = 10

TARGET_CLUSTER_ROWS = 500_000
NO_CLUSTER = -1

_ROWS_PER_BUCKET = 20_000


def cluster(
    transaction: Transaction, name: str, target_rows: int = TARGET_CLUSTER_ROWS
) -> Counts:
    """Assign each row a ``cluster`` by cosine similarity and rewrite the data files grouped by cluster.

    Undersized k-means cells are merged into their neighbours. Oversized cells, such as those caused by duplicate
    vectors, are split evenly. Rows without a valid vector get ``NO_CLUSTER``. Cluster centroids and sizes are
    written to the table ``<name>.clusters``.
    """
    df = transaction.read(name).drop("cluster")
    dim = get_collection_spec(transaction, name).dim
    n_rows = df.count()
    # Clamp between 4x the minimum and half the maximum cluster count to leave headroom for merges and splits.
    n_cells = min(
        max(math.ceil(n_rows / target_rows), 4 * MIN_CLUSTERS), MAX_CLUSTERS // 2
    )
    cells, sizes = train_cells(
        df.select("id", "vector"), n_rows, n_cells, Metric.COSINE, dim
    )
    retained_mask = _retained_cell_mask(sizes)
    cells = Cells(cells.centroids[retained_mask], Metric.COSINE)

    assigned_df = materialize(df.withColumn("_cell", cells.cell_of("vector")))
    sizes = (
        sizes
        if retained_mask.all()
        else count_rows_per_cell(
            assigned_df.select(col("_cell").alias("cell")), len(cells)
        )
    )
    split_counts = _compute_splits_per_cell(sizes)
    if "cluster" not in transaction.table(name).schema.names:
        add_field(transaction, name, Field("cluster", "int"))
    unassigned_df = (
        assigned_df.filter(col("_cell").isNull())
        .withColumn("cluster", lit(NO_CLUSTER))
        .hint("rebalance")
    )
    rewrite_collection(
        transaction,
        name,
        _split_into_clusters(assigned_df, sizes, split_counts).unionByName(
            unassigned_df
        ),
    )
    summary_df = transaction.spark.createDataFrame(
        _summarize_clusters(cells, sizes, split_counts)
    )
    transaction.replace(f"{name}.clusters", summary_df.coalesce(1))
    return {
        "clusters": int(split_counts.sum()),
        "clustered": int(sizes.sum()),
        "left_out": n_rows - int(sizes.sum()),
    }


def _retained_cell_mask(sizes: np.ndarray) -> np.ndarray:
    """Return a mask of cells to retain, iterating because dropping cells raises the mean size and the threshold."""
    mask = sizes > 0
    while True:
        next_mask = mask & (
            sizes >= MIN_SIZE_RATIO * sizes.sum() / max(mask.sum(), MIN_CLUSTERS)
        )
        if (next_mask == mask).all():
            return mask
        mask = next_mask


def _compute_splits_per_cell(sizes: np.ndarray) -> np.ndarray:
    """Greedily subdivide the cell with the largest splits until there are enough clusters and none is oversized."""
    split_counts = np.ones(len(sizes), dtype=np.int64)
    n_rows = sizes.sum()
    while n_rows:
        too_few = split_counts.sum() < min(MIN_CLUSTERS, n_rows)
        too_large = (
            np.ceil(sizes / split_counts).max()
            > MAX_SIZE_RATIO * n_rows / split_counts.sum()
        )
        if not (too_few or too_large):
            break
        split_counts[np.argmax(sizes / split_counts)] += 1
    return split_counts


def _split_into_clusters(
    assigned_df: DataFrame, sizes: np.ndarray, split_counts: np.ndarray
) -> DataFrame:
    """Assign cluster ids by splitting each cell's row numbers into equal ranges.

    Rows are numbered within hash buckets of their cell, and bucket offsets are computed separately, so no
    single task sorts an entire cell.
    """
    split_plan = {
        "_cell": np.arange(len(sizes), dtype=np.int32),
        "_size": sizes,
        "_pieces": split_counts,
        "_first": np.cumsum(split_counts) - split_counts,
    }
    bucketed_df = assigned_df.join(
        broadcast(assigned_df.sparkSession.createDataFrame(pa.table(split_plan))),
        "_cell",
    ).withColumn("_slice", pmod(xxhash64("id"), ceil(col("_size") / _ROWS_PER_BUCKET)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("_cell").orderBy("_slice")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy("_cell", "_slice")
        .count()
        .select("_cell", "_slice", bucket_offset.alias("_offset"))
    )
    position = (
        col("_offset")
        + row_number().over(Window.partitionBy("_cell", "_slice").orderBy("id"))
        - 1
    )
    cluster_id = col("_first") + floor(position * col("_pieces") / col("_size"))
    joined_df = lookup_join(
        bucketed_df, offsets_df, ["_cell", "_slice"], "inner", row_key=["id"]
    )
    return joined_df.select(
        *assigned_df.columns, cluster_id.cast("int").alias("cluster")
    )


def _summarize_clusters(
    cells: Cells, sizes: np.ndarray, split_counts: np.ndarray
) -> pa.Table:
    cell_ids = np.repeat(np.arange(len(sizes)), split_counts)
    split_ids = (
        np.arange(len(cell_ids)) - (np.cumsum(split_counts) - split_counts)[cell_ids]
    )
    start, stop = (
        np.ceil(bound * sizes[cell_ids] / split_counts[cell_ids]).astype(np.int64)
        for bound in (split_ids, split_ids + 1)
    )
    cluster_ids = np.arange(len(cell_ids), dtype=np.int32)
    return pa.table(
        {
            "cluster": cluster_ids,
            "centre": to_vectors(cells.centroids[cell_ids]),
            "n_rows": stop - start,
        }
    )
