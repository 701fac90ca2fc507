"""Connected components, computed in NumPy for task-local edges and in Spark for an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, lit

from pictolex.runtime import materialize, materialize_with_metrics


class DisjointSets:
    """Vectorized union-find over ``range(size)``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        current = self._parents[members]
        while not np.array_equal(parents := self._parents[current], current):
            self._parents[current] = self._parents[parents]
            current = self._parents[current]
        self._parents[members] = current
        return current

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left, right = np.minimum(left[is_disjoint], right[is_disjoint]), np.maximum(
                left[is_disjoint], right[is_disjoint]
            )
            np.minimum.at(self._parents, right, left)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in a two-column edge list. A component's root is its smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star. The edge count
    never grows, and a chain of n nodes takes about log n steps. A node's neighbours are only aggregated to their
    minimum, map-side first, and joins run between checkpoints, so adaptive execution can split the skewed partitions
    of high-degree nodes.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        edges = materialize(edges.filter(col("node") != col("root")).distinct())
        min_neighbours, has_converged = _find_min_neighbours(edges)
        if has_converged:
            return edges
        edges = _small_star(materialize(_large_star(edges, min_neighbours)))


def _find_min_neighbours(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return (node, lowest) for nodes with a smaller neighbour, and whether all such nodes have degree 1."""
    incident_edges = edges.union(edges.select("root", lit(None)))
    nodes = incident_edges.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("degree")
    )
    nodes, metrics = materialize_with_metrics(
        nodes.dropna(), inner=count_if(col("degree") > 1)
    )
    return nodes.drop("degree"), not metrics["inner"]


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        min_neighbours.withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    rewired_edges = edges.join(min_neighbours, "node").select("root", "lowest")
    return min_neighbours.union(rewired_edges).toDF("node", "root")
