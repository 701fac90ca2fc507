"""Tiled search for when neither the queries nor the corpus fit on one machine.

Both sides are hash-partitioned into blocks by key. A tile pairs one query block with one corpus block: it fits in
a task, is scored with one matrix multiplication and emits only each query's top ``k`` rows. Queries are compared
only with corpus rows in the same ``cell``. The number of tiles scales with the cell's size, so skew from a large
cell or a frequent query vector is distributed across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from pictolex.functions.binding import lookup_by_position
from pictolex.operators.vector.scoring import QueryBlock
from pictolex.operators.vector.search import Search
from pictolex.runtime import ship_package

# Vector values per side of a tile. The largest tile takes about ten times longer to score than to shuffle.
MAX_TILE_VALUES = 16384 * 512
MIN_TILE_ROWS = 512
MAX_TASKS = 200_000


@dataclass(frozen=True)
class Tiling:
    """The number of query and corpus blocks per cell, and the number of tasks that process the tiles."""

    query_blocks: np.ndarray
    corpus_blocks: np.ndarray
    n_tasks: int

    @classmethod
    def plan(
        cls,
        spark: SparkSession,
        queries_per_cell: np.ndarray,
        rows_per_cell: np.ndarray,
        dim: int,
    ) -> Tiling:
        """Choose the largest tile size that fits in a task, reducing it if cores would otherwise be idle."""
        n_cores = spark.sparkContext.defaultParallelism
        max_rows = MAX_TILE_VALUES // dim
        query_counts = queries_per_cell.astype(float)
        row_counts = rows_per_cell.astype(float)
        block_size = min(
            max_rows,
            max(MIN_TILE_ROWS, math.sqrt(query_counts @ row_counts / (2 * n_cores))),
        )
        query_blocks = np.ceil(query_counts / block_size)
        corpus_blocks = np.ceil(row_counts / block_size).clip(min=1)
        n_shuffled = query_counts @ corpus_blocks + row_counts @ query_blocks
        n_tasks = min(
            query_blocks @ corpus_blocks,
            MAX_TASKS,
            max(n_cores, math.ceil(n_shuffled / (2 * max_rows))),
        )
        return cls(
            query_blocks.astype(np.int64),
            corpus_blocks.astype(np.int64),
            max(1, int(n_tasks)),
        )

    def deal_queries(self, queries: DataFrame, key: Sequence[str]) -> GroupedData:
        """Group queries by tile, replicating each query block for every corpus block in its cell."""
        return self._deal(
            queries,
            _assign_block(key, self.query_blocks),
            _explode_blocks(self.corpus_blocks),
        )

    def deal_corpus(self, corpus: DataFrame, key: Sequence[str]) -> GroupedData:
        """Group corpus rows by tile, replicating each corpus block for every query block in its cell, if any."""
        return self._deal(
            corpus,
            _explode_blocks(self.query_blocks),
            _assign_block(key, self.corpus_blocks),
        )

    def _deal(
        self, rows: DataFrame, query_block: Column, corpus_block: Column
    ) -> GroupedData:
        with_blocks = rows.select(
            "*", query_block.alias("_row"), corpus_block.alias("_column")
        )
        tiles_per_cell = self.query_blocks * self.corpus_blocks
        offset_in_cell = col("_row") * lookup_by_position(
            self.corpus_blocks, "cell"
        ) + col("_column")
        tile_id = (
            lookup_by_position(np.cumsum(tiles_per_cell) - tiles_per_cell, "cell")
            + offset_in_cell
        )
        # Re-alias the columns to avoid ambiguous references when a table is searched against itself.
        with_tile = with_blocks.select(*rows.columns, tile_id).toDF(
            *rows.columns, "_tile"
        )
        # Assign tiles round-robin; hashing so few keys would leave some tasks idle and overload others.
        with_task = with_tile.withColumn(
            "_task", (col("_tile") % self.n_tasks).cast("int")
        )
        return with_task.repartitionById(self.n_tasks, col("_task")).groupBy(
            "_task", "_tile"
        )


def search_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    search: Search,
    tiling: Tiling,
    one_per: str | None = None,
) -> DataFrame:
    """Return each tile's unranked top candidates. Both inputs need a ``cell`` column that matches ``tiling``."""

    def score_tile(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        return QueryBlock(search, query_table).best_in(corpus_table, one_per=one_per)

    ship_package(queries.sparkSession)
    tiles = tiling.deal_queries(queries, search.query_key).cogroup(
        tiling.deal_corpus(corpus, search.key)
    )
    return tiles.applyInArrow(
        score_tile, search.candidate_schema(queries.schema, corpus.schema)
    )


def _assign_block(key: Sequence[str], blocks_per_cell: np.ndarray) -> Column:
    return pmod(xxhash64(*key), lookup_by_position(blocks_per_cell, "cell"))


def _explode_blocks(blocks_per_cell: np.ndarray) -> Column:
    n_blocks = lookup_by_position(blocks_per_cell, "cell")
    return explode(when(n_blocks > 0, sequence(lit(0), n_blocks - 1)))
