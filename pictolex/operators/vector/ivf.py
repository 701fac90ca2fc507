"""Inverted file (IVF) index: vectors are clustered into k-means cells, and a query probes only the nearest cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import ArrayType, IntegerType

from pictolex.functions.binding import isin_large
from pictolex.functions.matrices import row_slices, to_matrix
from pictolex.operators.vector.cells import Cells, count_rows_per_cell
from pictolex.operators.vector.exact import collect_if_small, scan_corpus
from pictolex.operators.vector.kmeans import train_cells
from pictolex.operators.vector.search import Search
from pictolex.operators.vector.sweep import sweep_corpus
from pictolex.operators.vector.tiles import Tiling, search_tiles
from pictolex.runtime import batch_udf, materialize, materialize_with_metrics

DEFAULT_CELLS = 128
DEFAULT_PROBES = 16


@dataclass(frozen=True)
class InvertedFile:
    """An IVF index: the corpus ``rows`` with their assigned ``cell``, the ``cells``, and the row count per cell."""

    rows: DataFrame
    cells: Cells
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        search: Search,
        n_cells: int = DEFAULT_CELLS,
        training_df: DataFrame | None = None,
    ) -> InvertedFile:
        """Build an index with ``n_cells`` fully trained cells, keeping all corpus columns.

        Training scans its input several times. If the corpus is expensive to compute, pass a table with similar
        vectors as ``training_df`` so that the corpus is computed only once.
        """
        points = (corpus if training_df is None else training_df).select(
            *search.key, "vector"
        )
        cells, sizes = train_cells(
            points, points.count(), n_cells, search.metric, search.dim
        )
        indexed_df = materialize(
            corpus.withColumn("cell", cells.cell_of("vector")).filter(
                col("cell").isNotNull()
            )
        )
        return (
            cls(indexed_df, cells, sizes)
            if training_df is None
            else cls.of(indexed_df, cells)
        )

    @classmethod
    def of(cls, df: DataFrame, cells: Cells) -> InvertedFile:
        """Create an index from rows that already have a ``cell`` column, excluding those where it is null."""
        return cls(
            df.filter(col("cell").isNotNull()),
            cells,
            count_rows_per_cell(df, len(cells)),
        )

    def route(
        self, queries: DataFrame, probes: int, reach: Column | str = "k"
    ) -> DataFrame:
        """Add a ``cells`` column with each query's ``probes`` nearest cells, extended to cover ``reach`` rows."""
        if probes < 1:
            raise ValueError(f"a search must probe at least one cell, not {probes}")
        if not len(self.cells):
            return queries.withColumn("cells", array().cast("array<int>"))
        broadcast_cells = queries.sparkSession.sparkContext.broadcast(
            (self.cells, self.sizes)
        )

        def find_nearest_cells(vectors: pa.Array, row_targets: pa.Array) -> pa.Array:
            cells, sizes = broadcast_cells.value
            points = cells.metric.prepare(to_matrix(vectors))
            min_rows = row_targets.to_numpy()
            probed_cells = [np.empty(0, int)]
            probe_counts = [[0]]
            for chunk in row_slices(len(points), len(cells)):
                order = get_probe_order(cells, points[chunk])
                probe_counts.append(
                    count_required_probes(order, sizes, min_rows[chunk]).clip(
                        min=min(probes, len(cells))
                    )
                )
                probed_cells.append(
                    order[np.arange(len(cells)) < probe_counts[-1][:, None]]
                )
            offsets = np.cumsum(np.concatenate(probe_counts), dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(probed_cells).astype(np.int32)
            )

        return queries.withColumn(
            "cells",
            batch_udf(find_nearest_cells, ArrayType(IntegerType()))("vector", reach),
        )

    def search(
        self, queries: DataFrame, search: Search, probes: int = DEFAULT_PROBES
    ) -> DataFrame:
        """Return each query's top-k rows from its ``probes`` nearest cells. Probing all cells gives exact results."""
        return self.search_routed(
            self.route(search.valid_queries(queries), probes), search
        )

    def search_routed(self, routed: DataFrame, search: Search) -> DataFrame:
        """Search the cells selected by ``route``, reading only those cells and never shuffling the index.

        Small query sets are broadcast. Larger ones are stored in blocks, once per query regardless of its probe count.
        """
        collected = collect_if_small(routed, search)
        if collected is None:
            routed, query_stats = materialize_with_metrics(routed, deepest=F.max("k"))
            corpus = self._rows_in(np.flatnonzero(self.count_visits(routed)), search)
            return search.reaching(query_stats["deepest"]).rank(
                sweep_corpus(routed, query_stats["n"], corpus, search)
            )
        corpus = self._rows_in(
            np.unique(collected["cells"].combine_chunks().flatten().to_numpy()), search
        )
        return search.reaching(pc.max(collected["k"]).as_py()).rank(
            scan_corpus(collected, corpus, search)
        )

    def search_by_tiles(
        self, routed: DataFrame, search: Search, query_counts: np.ndarray
    ) -> DataFrame:
        """Like ``search_routed``, but shuffle the index once, which pays off with about as many queries as rows.

        ``query_counts`` sizes each cell's tiles and may be an estimate, but must not be 0 for a probed cell.
        """
        probes = routed.withColumn("cell", explode("cells")).drop("cells")
        tiling = Tiling.plan(routed.sparkSession, query_counts, self.sizes, search.dim)
        return search.rank(
            search_tiles(
                probes, search.fitting_corpus(self.rows, "cell"), search, tiling
            )
        )

    def count_visits(self, routed: DataFrame) -> np.ndarray:
        return count_rows_per_cell(
            routed.select(explode("cells").alias("cell")), len(self.cells)
        )

    def _rows_in(self, cell_ids: np.ndarray, search: Search) -> DataFrame:
        return search.fitting_corpus(
            self.rows.filter(isin_large("cell", cell_ids.tolist())), "cell"
        )


def choose_cell_count(n_rows: int) -> int:
    """Return about ``sqrt(n_rows)``, at least ``DEFAULT_CELLS``, to balance routing cost against scan cost."""
    return max(DEFAULT_CELLS, math.isqrt(n_rows))


def get_probe_order(cells: Cells, points: np.ndarray) -> np.ndarray:
    """Return all cell IDs sorted from nearest to farthest for each prepared point."""
    return np.argsort(-cells.affinity(points), axis=1, kind="stable")


def count_required_probes(
    order: np.ndarray, sizes: np.ndarray, min_rows: np.ndarray
) -> np.ndarray:
    """Count the cells each probe order needs to cover ``min_rows`` rows, capped at the total number of cells."""
    return 1 + np.count_nonzero(
        np.cumsum(sizes[order[:, :-1]], axis=1) < min_rows[:, None], axis=1
    )
