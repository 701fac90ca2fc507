"""Exact top-k search: score every query against every corpus row and emit only the top candidates from each task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pictolex.functions.binding import isin_large
from pictolex.operators.joins import filter_by_keys
from pictolex.operators.ranking import top_k_per_group
from pictolex.operators.unions import union_all
from pictolex.operators.vector.cells import count_rows_per_cell
from pictolex.operators.vector.scoring import QueryBlock
from pictolex.operators.vector.search import Search
from pictolex.operators.vector.sweep import queries_per_block, sweep_corpus
from pictolex.operators.vector.tiles import MAX_TILE_VALUES, Tiling, search_tiles
from pictolex.runtime import (
    get_broadcast_threshold,
    map_batches,
    materialize,
    materialize_with_metrics,
)

# Maximum number of distinct ``same`` values in the queries to push down as a filter on the corpus scan.
_MAX_PUSHED_VALUES = 32
# Tiles are built within hash buckets of the ``same`` column: the minimum bucket count and target queries per bucket.
_VALUE_BUCKETS = 1024
_QUERIES_PER_BUCKET = 1024
# A bucket is hot if its queries fill more than this fraction of a query block.
_HOT_BUCKET_SHARE = 0.25
# Broadcasting the queries avoids shuffling the whole corpus, so allow this multiple of the usual broadcast threshold.
_BROADCAST_FACTOR = 8
_SKIP_NULLS = {"ignoreNullFields": "true"}


def exact_search(queries: DataFrame, corpus: DataFrame, search: Search) -> DataFrame:
    """Return the exact top-k corpus rows for each query.

    If the queries fit in one task, they are broadcast and the corpus is scanned once without a shuffle. Otherwise,
    rows searched by few queries are shuffled into tiles with those queries, and rows searched by many are rescanned
    for each query block. The corpus should therefore be cheap to rescan.
    """
    candidates, max_k = _candidates(search.valid_queries(queries), corpus, search)
    return search.reaching(max_k).rank(candidates)


def bulk_exact_search(
    queries: DataFrame, corpus: DataFrame, search: Search
) -> DataFrame:
    """Run ``exact_search`` without broadcasting the queries, for a query table that is known to be large."""
    candidates, max_k = _tiled_candidates(search.valid_queries(queries), corpus, search)
    return search.reaching(max_k).rank(candidates)


def grouped_search(
    queries: DataFrame,
    corpus: DataFrame,
    search: Search,
    group_col: str,
    group_size: int | None,
) -> DataFrame:
    """Return each query's top ``k`` groups and the top ``group_size`` rows of each, with no minimum score.

    Groups are ranked by their best row. The first pass selects the groups and the second searches within them, so no
    task holds more than ``k`` rows per query, however large a group is. Rows with a null group are excluded. If
    ``group_size`` is None, it is read per query from the column of that name. The result has ``group_rank`` and
    ``rank_in_group`` instead of ``rank``.
    """
    key = list(search.query_key)
    group_search = replace(search, carry=(group_col,))
    sizes = queries.select(
        *key, col("group_size") if group_size is None else lit(group_size)
    ).toDF(*key, "k")
    queries = materialize(search.valid_queries(queries))
    corpus = corpus.filter(col(group_col).isNotNull())

    top_hits, max_k = _candidates(queries, corpus, group_search, one_per=group_col)
    top_hits = group_search.reaching(max_k).rank(
        top_k_per_group(top_hits, 1, [*key, group_col], search.best_first())
    )
    group_queries = top_hits.select(
        *key, col("rank").alias("group_rank"), group_col
    ).join(queries.drop("k"), key)

    # The scope key is the group, plus the ``same`` value for queries that specify one.
    group_scope = to_json(struct(group_col))
    same_scope = to_json(struct(group_col, *filter(None, [search.same])), _SKIP_NULLS)
    group_queries = materialize(
        group_queries.join(sizes, key).withColumn("_scope", same_scope)
    )
    scopes = explode(array_distinct(array(group_scope, same_scope)))
    scoped_corpus = filter_by_keys(corpus, group_queries, [group_col]).withColumn(
        "_scope", scopes
    )
    # Hashing fits several times as many scopes in a broadcast. Collisions are safe, as the search compares full scopes.
    hash_cols = {"_scope_hash": xxhash64("_scope")}
    filtered_corpus = filter_by_keys(
        scoped_corpus.withColumns(hash_cols),
        group_queries.withColumns(hash_cols),
        list(hash_cols),
    )
    scoped_search = replace(
        search, k=group_size, query_key=(*key, "group_rank", group_col), same="_scope"
    )
    return exact_search(
        group_queries, filtered_corpus, scoped_search
    ).withColumnRenamed("rank", "rank_in_group")


def collect_if_small(queries: DataFrame, search: Search) -> pa.Table | None:
    """Collect the queries if they fit the broadcast and tile limits, else return None. Fetch at most one extra row."""
    max_rows = (
        min(
            _BROADCAST_FACTOR * get_broadcast_threshold(queries.sparkSession) // 8,
            MAX_TILE_VALUES,
        )
        // search.dim
    )
    if max_rows < 1:
        return None
    collected = queries.limit(max_rows + 1).toArrow()
    return collected if collected.num_rows <= max_rows else None


def scan_corpus(
    queries: pa.Table,
    corpus: DataFrame,
    search: Search,
    one_per: str | None = None,
    read_vectors: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> DataFrame:
    """Broadcast the queries from ``collect_if_small`` and return each corpus partition's top candidates, unranked."""
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(queries)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in QueryBlock(search, broadcast_queries.value).best_across(
            batches, one_per, read_vectors
        ):
            yield from candidates.to_batches()

    return map_batches(
        corpus,
        score_partition,
        search.candidate_schema(from_arrow_schema(queries.schema), corpus.schema),
    )


def _candidates(
    queries: DataFrame, corpus: DataFrame, search: Search, one_per: str | None = None
) -> tuple[DataFrame, int | None]:
    """Return the top candidates of each block and the maximum ``k`` across the queries."""
    collected = collect_if_small(queries, search)
    if collected is None:
        return _tiled_candidates(queries, corpus, search, one_per)
    if search.same and collected[search.same].null_count == 0:
        filter_values = collected[search.same].unique().to_pylist()
        if len(filter_values) <= _MAX_PUSHED_VALUES:
            corpus = corpus.filter(col(search.same).isin(filter_values))
    return (
        scan_corpus(collected, search.fitting_corpus(corpus), search, one_per),
        pc.max(collected["k"]).as_py(),
    )


def _tiled_candidates(
    queries: DataFrame, corpus: DataFrame, search: Search, one_per: str | None = None
) -> tuple[DataFrame, int | None]:
    """Find candidates in the hash bucket of each query's ``same`` value, or in all buckets if it has none.

    Hot buckets use ``sweep_corpus``, since tiling would shuffle their rows once per query block.
    """
    queries, query_stats = materialize_with_metrics(queries, deepest=F.max("k"))
    n_buckets = (
        max(_VALUE_BUCKETS, query_stats["n"] // _QUERIES_PER_BUCKET)
        if search.same
        else 1
    )
    bucket = (
        pmod(F.hash(col(search.same).cast("string")), n_buckets)
        if search.same
        else lit(0)
    )
    corpus = corpus.withColumn("cell", bucket)
    # Count all rows to avoid reading vectors; the few with the wrong dimension only make the tiles slightly smaller.
    bucket_sizes = count_rows_per_cell(corpus, n_buckets)
    nonempty_buckets = lit(np.flatnonzero(bucket_sizes).tolist()).cast("array<int>")
    has_filter = col(search.same).isNotNull() if search.same else lit(False)
    probes = queries.withColumn(
        "cell", explode(when(has_filter, array(bucket)).otherwise(nonempty_buckets))
    )
    query_counts = count_rows_per_cell(probes, n_buckets)
    is_hot = query_counts > _HOT_BUCKET_SHARE * queries_per_block(search)

    candidate_dfs = []
    if hot_buckets := np.flatnonzero(is_hot).tolist():
        hot_queries = queries.filter(~has_filter | bucket.isin(hot_buckets))
        hot_corpus = search.fitting_corpus(
            corpus.filter(isin_large("cell", hot_buckets))
        )
        candidate_dfs.append(
            sweep_corpus(hot_queries, hot_queries.count(), hot_corpus, search, one_per)
        )
        query_counts[is_hot] = 0
    if not hot_buckets or bucket_sizes[query_counts > 0].any():
        tiling = Tiling.plan(
            corpus.sparkSession, query_counts, bucket_sizes, search.dim
        )
        probes = (
            probes.filter(~isin_large("cell", hot_buckets)) if hot_buckets else probes
        )
        candidate_dfs.append(
            search_tiles(
                probes, search.fitting_corpus(corpus, "cell"), search, tiling, one_per
            )
        )
    return union_all(candidate_dfs), query_stats["deepest"]
