"""Task-level scoring for vector search: score a block of queries against a block of the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pictolex.functions.matrices import row_slices, to_matrix
from pictolex.operators.ranking import TIE_SCALE
from pictolex.operators.vector.search import Search

# Lower than any real similarity, but higher than the -inf that marks an excluded pair.
_MIN_SCORE = np.finfo(float).min
# A query's ``k`` is unbounded, so a task flushes its buffered pairs once it has this many.
MAX_HELD_PAIRS = 1 << 21


class QueryBlock:
    """A bounded set of queries, prepared for matrix multiplication with corpus blocks.

    If the queries have a ``cells`` column, each is scored only against the corpus rows whose ``cell`` it lists.
    """

    def __init__(self, search: Search, queries: pa.Table):
        self._search = search
        self._queries = queries.drop_columns("vector").combine_chunks()
        self._matrix = search.metric.prepare(to_matrix(queries["vector"]))
        self._depths = queries["k"].to_numpy().astype(np.int64)

    def best_in(
        self,
        corpus: pa.Table,
        vectors: np.ndarray | None = None,
        one_per: str | None = None,
    ) -> pa.Table:
        """Return each query's top ``k`` rows from one corpus block.

        Args:
            vectors: The block's vectors, if they are not in its ``vector`` column.
            one_per: A corpus column to deduplicate on, keeping each query's best row per value.
        """
        vectors = to_matrix(corpus["vector"]) if vectors is None else vectors
        return self._candidates(
            self._best_pairs(
                corpus, vectors, one_per, np.full(len(self._queries), _MIN_SCORE)
            )
        )

    def best_across(
        self,
        blocks: Iterable[pa.Table | pa.RecordBatch],
        one_per: str | None = None,
        read_vectors: Callable[[pa.RecordBatch], np.ndarray] | None = None,
    ) -> Iterator[pa.Table]:
        """Like ``best_in``, but across a stream of corpus blocks, holding one block in memory at a time."""
        thresholds = np.full(len(self._queries), _MIN_SCORE)
        buffer = []
        for corpus in blocks:
            vectors = (
                read_vectors(corpus) if read_vectors else to_matrix(corpus["vector"])
            )
            if len(
                pairs := self._best_pairs(
                    pa.table(corpus), vectors, one_per, thresholds
                )
            ):
                buffer.append(pairs)
            # Merge only once the buffer has doubled, to keep the cost proportional to the number of new pairs.
            if buffer and sum(map(len, buffer)) >= 2 * len(buffer[0]):
                buffer = [self._merged(buffer, one_per, thresholds)]
            if buffer and len(buffer[0]) >= MAX_HELD_PAIRS:
                yield self._candidates(buffer.pop(0))
        if buffer:
            yield self._candidates(self._merged(buffer, one_per, thresholds))

    def _best_pairs(
        self,
        corpus: pa.Table,
        vectors: np.ndarray,
        one_per: str | None,
        thresholds: np.ndarray,
    ) -> pa.Table:
        """Return a block's top-k rows that meet ``thresholds``, each with its query index and similarity."""
        search = self._search
        # Sort by key so that breaking ties by the lowest column index selects the lowest key.
        order = pc.sort_indices(
            corpus, [(name, "ascending") for name in search.key]
        ).to_numpy()
        order = order[search.metric.admits_rows(vectors)[order]]
        corpus = corpus.select(
            [name for name in corpus.column_names if name != "vector"]
        ).take(order)
        groups = (
            _factorize_columns(corpus[one_per], corpus[one_per])[1] if one_per else None
        )

        candidates = self._contenders(corpus, vectors, order, groups, thresholds)
        pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0)), *candidates]
        query_idx, corpus_idx, similarity = map(np.concatenate, zip(*pairs))
        top_idx = self._winners(query_idx, corpus_idx, similarity, groups)
        hit_cols = {
            name: corpus[name].take(corpus_idx[top_idx])
            for name in (*search.key, *search.carry)
        }
        return pa.table(
            {
                **hit_cols,
                "_asker": query_idx[top_idx],
                "_closeness": similarity[top_idx],
            }
        )

    def _merged(
        self, found: list[pa.Table], one_per: str | None, thresholds: np.ndarray
    ) -> pa.Table:
        """Merge ``_best_pairs`` results into one top-k, raising ``thresholds`` in place for queries with ``k`` hits."""
        pairs = pa.concat_tables(found).sort_by(
            [(name, "ascending") for name in self._search.key]
        )
        query_idx = pairs["_asker"].to_numpy()
        similarity = pairs["_closeness"].to_numpy()
        groups = (
            _factorize_columns(pairs[one_per], pairs[one_per])[1] if one_per else None
        )
        top_idx = self._winners(query_idx, np.arange(len(pairs)), similarity, groups)
        hit_counts = np.bincount(query_idx[top_idx], minlength=len(thresholds))
        full_idx = np.flatnonzero(hit_counts == self._depths)
        kth_scores = similarity[top_idx[hit_counts.cumsum()[full_idx] - 1]]
        thresholds[full_idx] = np.maximum(
            thresholds[full_idx],
            np.minimum(kth_scores, (_quantize_scores(kth_scores) - 1) / TIE_SCALE),
        )
        return pairs.take(top_idx)

    def _candidates(self, pairs: pa.Table) -> pa.Table:
        search = self._search
        query_cols = {
            name: self._queries[name].take(pairs["_asker"])
            for name in (*search.query_key, "k")
        }
        hit_cols = {name: pairs[name] for name in (*search.key, *search.carry)}
        return pa.table(
            {
                **query_cols,
                **hit_cols,
                "score": search.metric.score(pairs["_closeness"].to_numpy()),
            }
        )

    def _contenders(
        self,
        corpus: pa.Table,
        vectors: np.ndarray,
        vector_rows: np.ndarray,
        groups: np.ndarray | None,
        thresholds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query indices, corpus indices and similarities of top-k candidates, one matrix product at a time.

        Once a query has ``k`` pairs, their lowest similarity becomes a threshold that cheaply prunes most later pairs.
        """
        metric = self._search.metric
        exclusion_codes = [
            _factorize_columns(self._queries[name], corpus[name])
            for name in self._search.different
        ]
        for query_idx, corpus_idx in self._meetings(corpus):
            for corpus_chunk in (
                _pieces(corpus_idx, vectors.shape[1]) if len(query_idx) else ()
            ):
                matrix = metric.prepare(vectors[vector_rows[corpus_chunk]])
                for query_chunk in _pieces(query_idx, max(matrix.shape)):
                    similarity = metric.closeness(self._matrix[query_chunk], matrix)
                    for query_codes, corpus_codes in exclusion_codes:
                        similarity[
                            query_codes[query_chunk, None] == corpus_codes[corpus_chunk]
                        ] = -np.inf
                    if groups is not None:
                        similarity[
                            ~_group_argmax_mask(
                                _quantize_scores(similarity), groups[corpus_chunk]
                            )
                        ] = -np.inf
                    mask, thresholds[query_chunk] = _apply_score_thresholds(
                        similarity, self._depths[query_chunk], thresholds[query_chunk]
                    )
                    rows, columns = np.divmod(np.flatnonzero(mask), len(corpus_chunk))
                    yield query_chunk[rows], corpus_chunk[columns], similarity[
                        rows, columns
                    ]

    def _winners(
        self,
        query_idx: np.ndarray,
        corpus_idx: np.ndarray,
        similarity: np.ndarray,
        groups: np.ndarray | None,
    ) -> np.ndarray:
        """Return the indices of each query's top ``k`` pairs, keeping at most one per group."""
        ranked = np.lexsort((corpus_idx, -_quantize_scores(similarity), query_idx))
        if groups is not None:
            _, first_idx = np.unique(
                query_idx[ranked] * len(groups) + groups[corpus_idx[ranked]],
                return_index=True,
            )
            ranked = ranked[np.sort(first_idx)]
        sorted_query_idx = query_idx[ranked]
        return ranked[
            np.arange(len(ranked)) - np.searchsorted(sorted_query_idx, sorted_query_idx)
            < self._depths[sorted_query_idx]
        ]

    def _meetings(self, corpus: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of query indices, each with the indices of the corpus rows those queries may match."""
        blocks = [(np.arange(len(self._queries)), np.arange(len(corpus)))]
        if "cells" in self._queries.column_names:
            probe_query_idx = pc.list_parent_indices(self._queries["cells"]).to_numpy()
            probed_cells = pc.list_flatten(self._queries["cells"]).to_numpy()
            blocks = [
                (probe_query_idx[probe_idx], corpus_idx)
                for probe_idx, corpus_idx in _matching_indices(
                    probed_cells, corpus["cell"].to_numpy()
                )
            ]
        if not self._search.same:
            yield from blocks
            return
        filter_values = self._queries[self._search.same]
        query_codes, corpus_codes = _factorize_columns(
            filter_values, corpus[self._search.same]
        )
        is_unfiltered = filter_values.is_null().to_numpy()
        for query_idx, corpus_idx in blocks:
            yield query_idx[is_unfiltered[query_idx]], corpus_idx
            for query_matches, corpus_matches in _matching_indices(
                query_codes[query_idx], corpus_codes[corpus_idx]
            ):
                yield query_idx[query_matches], corpus_idx[corpus_matches]


def _factorize_columns(
    asked: pa.ChunkedArray, offered: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode two columns as integer codes that match across columns exactly when the values do. Nulls never match."""
    values = pc.unique(offered).drop_null()
    return (
        pc.index_in(asked, values).fill_null(-1).to_numpy(),
        pc.index_in(offered, values).fill_null(-2).to_numpy(),
    )


def _matching_indices(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each value present in both arrays, yield its indices in ``left`` and in ``right``, in ascending order."""
    common_values = np.intersect1d(left, right)

    def find_indices(values: np.ndarray) -> Iterator[np.ndarray]:
        order = np.argsort(values, kind="stable")
        starts, stops = (
            np.searchsorted(values, common_values, side, order)
            for side in ("left", "right")
        )
        return (order[start:stop] for start, stop in zip(starts, stops))

    return zip(find_indices(left), find_indices(right))


def _pieces(rows: np.ndarray, n_columns: int) -> Iterator[np.ndarray]:
    return (rows[chunk] for chunk in row_slices(len(rows), n_columns))


def _quantize_scores(similarity: np.ndarray) -> np.ndarray:
    return np.rint(similarity * TIE_SCALE)


def _apply_score_thresholds(
    similarity: np.ndarray, k_values: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the entries meeting their row's threshold, and the thresholds, raised where too many pass."""
    mask = similarity >= thresholds[:, None]
    overflow_rows = np.flatnonzero(np.count_nonzero(mask, axis=1) > 2 * k_values)
    if len(overflow_rows):
        mask[overflow_rows], cutoffs = _top_k_mask(
            _quantize_scores(similarity[overflow_rows]), k_values[overflow_rows]
        )
        thresholds[overflow_rows] = (cutoffs - 1) / TIE_SCALE
    return mask, thresholds


def _top_k_mask(
    scores: np.ndarray, k_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-k mask and k-th highest score, breaking ties by the lowest column index."""
    max_k = k_values.max()
    top_scores = np.sort(np.partition(scores, -max_k, axis=1)[:, -max_k:], axis=1)
    cutoffs = np.take_along_axis(top_scores, max_k - k_values[:, None], axis=1)
    mask = scores >= cutoffs
    tied_rows = np.flatnonzero(np.count_nonzero(mask, axis=1) > k_values)
    above_cutoff = scores[tied_rows] > cutoffs[tied_rows]
    at_cutoff = mask[tied_rows] & ~above_cutoff
    n_remaining = k_values[tied_rows] - np.count_nonzero(above_cutoff, axis=1)
    mask[tied_rows] = above_cutoff | (
        at_cutoff
        & (np.cumsum(at_cutoff, axis=1, dtype=np.int32) <= n_remaining[:, None])
    )
    return mask, cutoffs[:, 0]


def _group_argmax_mask(scores: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of each row's highest-scoring column per group, breaking ties by the lowest column index."""
    order = np.argsort(groups, kind="stable")
    _, starts, sizes = np.unique(groups[order], return_index=True, return_counts=True)
    mask = np.zeros(scores.shape, dtype=bool)
    for size in np.unique(sizes):
        columns = order[starts[sizes == size, None] + np.arange(size)]
        argmax_columns = columns[
            np.arange(len(columns)), scores[:, columns].argmax(axis=2)
        ]
        np.put_along_axis(mask, argmax_columns, True, axis=1)
    return mask
