"""Tests for exact vector search against a brute-force reference."""

import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pictolex.functions import matrices
from pictolex.functions.vectors import Metric
from pictolex.operators.vector import tiles
from pictolex.operators.vector.exact import (
    bulk_exact_search,
    exact_search,
    grouped_search,
)
from pictolex.operators.vector.scoring import QueryBlock
from pictolex.operators.vector.search import Search
from pictolex.plans import images
from pictolex.sources.tables import read_table
from tests.brute_force import (
    GroundTruth,
    make_clustered_points,
    cosine_similarities,
    euclidean_distances,
)
from tests.support import make_df, get_physical_plan, collect_sorted_tuples

DIM = 8
INVALID_VECTORS = [None, [], [1.0], [math.nan] * DIM, [math.inf] * DIM, [None] * DIM]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from(Metric),
    st.booleans(),
    st.sampled_from([16, 64, 1 << 20]),
)
def test_query_block_returns_top_k_regardless_of_batch_size(
    seed, metric, one_per_group, max_batch_entries
):
    rng = np.random.default_rng(seed)
    # A small value range produces many ties, duplicates and zero vectors.
    query_vectors = rng.integers(1, 3, (9, 2)).astype(float)
    corpus_vectors = rng.integers(-2, 3, (70, 2)).astype(float)
    ids = rng.permutation(70)
    k_values = rng.choice([1, 2, 5, 2**31 - 1], 9)
    langs, groups = (rng.integers(0, n, 79) for n in (2, 9))
    query_langs = [None, *langs[1:9]]
    queries = {
        "query_id": range(9),
        "k": k_values,
        "lang": query_langs,
        "group": groups[:9],
        "vector": list(query_vectors),
    }
    corpus = {
        "id": ids,
        "lang": langs[9:],
        "group": groups[9:],
        "vector": list(corpus_vectors),
    }
    search_spec = Search(None, metric, 2, same="lang", different=("group",))
    with patch.object(matrices, "ENTRIES_AT_ONCE", max_batch_entries):
        block = QueryBlock(search_spec, pa.table(queries))
        hits = block.best_in(
            pa.table(corpus), one_per="group" if one_per_group else None
        )

    with np.errstate(invalid="ignore"):
        similarities = (
            cosine_similarities(query_vectors, corpus_vectors)
            if metric is Metric.COSINE
            else -euclidean_distances(query_vectors, corpus_vectors)
        )
    expected = []
    for query_id, scores in enumerate(similarities):
        is_candidate = (
            ~np.isnan(scores)
            & (groups[9:] != groups[query_id])
            & ((langs[9:] == langs[query_id]) | (query_id == 0))
        )
        best_id_by_group = {}
        for idx in filter(
            is_candidate.__getitem__, np.lexsort((ids, -scores.round(9)))
        ):
            best_id_by_group.setdefault(
                groups[9 + idx] if one_per_group else idx, ids[idx]
            )
        expected += [
            (query_id, hit_id)
            for hit_id in list(best_id_by_group.values())[: k_values[query_id]]
        ]
    assert sorted(zip(hits["query_id"].to_pylist(), hits["id"].to_pylist())) == sorted(
        expected
    )


@pytest.fixture
def points():
    """Return query and corpus vectors, where a third of the corpus duplicates the first query."""
    query_vectors = make_clustered_points(40, DIM)
    corpus_vectors = make_clustered_points(300, DIM, seed=1)
    corpus_vectors[::3] = query_vectors[0]
    return query_vectors, corpus_vectors


def tables(spark, query_vectors, corpus_vectors):
    queries = [
        (n, n % 13 - 1, vector)
        for n, vector in enumerate([*query_vectors.tolist(), *INVALID_VECTORS])
    ]
    corpus = [
        (n, n % 30 if n % 2 else 0, vector)
        for n, vector in enumerate([*corpus_vectors.tolist(), *INVALID_VECTORS])
    ]
    return (
        make_df(spark, "query_id int, k int, vector array<float>", queries),
        make_df(spark, "id int, article int, vector array<float>", corpus[::-1]),
    )


@pytest.mark.parametrize("metric", Metric)
def test_broadcast_and_tiled_search_match_brute_force(
    spark, points, metric, either_strategy, monkeypatch
):
    monkeypatch.setattr(tiles, "MAX_TILE_VALUES", 16 * DIM)
    hits = exact_search(*tables(spark, *points), Search(None, metric, DIM))
    assert ("FlatMapCoGroupsInArrow" in get_physical_plan(hits)) == (
        either_strategy == "shuffle"
    )
    assert "Join" not in get_physical_plan(
        hits
    ) and "Cartesian" not in get_physical_plan(hits)
    similarities = (
        cosine_similarities(*points)
        if metric is Metric.COSINE
        else -euclidean_distances(*points)
    )
    ground_truth = GroundTruth(
        np.arange(40), np.arange(300), similarities, np.arange(40) % 13 - 1
    )
    assert (
        collect_sorted_tuples(hits, "query_id", "rank", "id")
        == ground_truth.exact_hits()
    )


def test_grouped_search_handles_skewed_groups(spark, points, either_strategy):
    hits = grouped_search(
        *tables(spark, *points), Search(3, dim=DIM), "article", group_size=2
    )
    expected = []
    for query_id, scores in enumerate(cosine_similarities(*points)):
        ids_by_group = {}
        for hit_id in np.argsort(-scores.round(9), kind="stable"):
            ids_by_group.setdefault(hit_id % 30 if hit_id % 2 else 0, []).append(hit_id)
        for group_rank, hit_ids in enumerate(list(ids_by_group.values())[:3], 1):
            expected += [
                (query_id, group_rank, rank, hit_id)
                for rank, hit_id in enumerate(hit_ids[:2], 1)
            ]
    assert (
        collect_sorted_tuples(hits, "query_id", "group_rank", "rank_in_group", "id")
        == expected
    )


def test_returns_no_hits_when_queries_or_corpus_have_no_valid_vectors(
    spark, points, either_strategy
):
    queries, corpus = tables(spark, *points)
    assert exact_search(
        queries.filter("query_id >= 40"), corpus, Search(dim=DIM)
    ).isEmpty()
    assert exact_search(queries, corpus.filter("id >= 300"), Search(dim=DIM)).isEmpty()


def test_per_query_k_applies_partial_limit_before_final_shuffle(
    spark, points, either_strategy, monkeypatch
):
    monkeypatch.setattr(tiles, "MAX_TILE_VALUES", 16 * DIM)
    plan = get_physical_plan(
        exact_search(*tables(spark, *points), Search(None, dim=DIM))
    )
    assert plan.index("Exchange") < plan.index("11, Partial") < plan.index("InArrow")


def test_tiling_pairs_queries_only_with_same_language_rows(spark, monkeypatch):
    recorded_counts = []
    original_plan = tiles.Tiling.plan

    def spy_plan(session, query_counts, corpus_counts, dim):
        recorded_counts.append(
            sorted(
                zip(corpus_counts[corpus_counts > 0], query_counts[corpus_counts > 0])
            )
        )
        return original_plan(session, query_counts, corpus_counts, dim)

    monkeypatch.setattr(tiles.Tiling, "plan", spy_plan)
    corpus = make_df(
        spark,
        "id int, lang string, vector array<float>",
        [(n, "aab"[n % 3], [1.0]) for n in range(30)],
    )
    rows = [(n, lang, [1.0]) for n, lang in enumerate(["a", "a", "b", "c", None])]
    queries = make_df(spark, "query_id int, lang string, vector array<float>", rows)
    hits = bulk_exact_search(queries, corpus, Search(1, dim=1, same="lang"))
    assert collect_sorted_tuples(hits, "query_id", "id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (4, 0),
    ] and recorded_counts == [[(10, 2), (20, 3)]]
