"""Tests that searches with more queries than fit in one task return the same hits without shuffling the corpus."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pictolex.functions.vectors import Metric
from pictolex.operators.vector import scoring, sweep
from pictolex.operators.vector.exact import (
    bulk_exact_search,
    grouped_search,
    scan_corpus,
)
from pictolex.operators.vector.scoring import QueryBlock
from pictolex.operators.vector.search import Search
from tests import support
from tests.brute_force import (
    GroundTruth,
    make_clustered_points,
    cosine_similarities,
    euclidean_distances,
)
from tests.support import make_df, get_physical_plan, collect_sorted_tuples
from tests.test_exact_search import DIM, tables


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(sweep, "MAX_TILE_VALUES", 16 * DIM)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from(Metric),
    st.sampled_from([None, "group"]),
    st.sampled_from([1, 7, 30]),
)
def test_batched_top_k_matches_full_corpus_top_k(seed, metric, group_col, batch_size):
    def to_sorted_pairs(hit_tables):
        return sorted(
            (row["query_id"], row["id"])
            for table in hit_tables
            for row in table.to_pylist()
        )

    rng = np.random.default_rng(seed)
    # Use few distinct values to produce many ties, duplicates and zero vectors.
    query_vectors = rng.integers(1, 3, (9, 2)).astype(float)
    corpus_vectors = rng.integers(-2, 3, (70, 2)).astype(float)
    queries = pa.table(
        {
            "query_id": range(9),
            "k": rng.choice([1, 2, 5, 2**31 - 1], 9),
            "vector": list(query_vectors),
        }
    )
    corpus = pa.table(
        {
            "id": rng.permutation(70),
            "group": rng.integers(0, 9, 70),
            "vector": list(corpus_vectors),
        }
    )
    block = QueryBlock(Search(None, metric, 2, carry=("group",)), queries)
    batches = [corpus.slice(start, batch_size) for start in range(0, 70, batch_size)]
    expected = to_sorted_pairs([block.best_in(corpus, one_per=group_col)])
    assert to_sorted_pairs(block.best_across(batches, group_col)) == expected
    with patch.object(scoring, "MAX_HELD_PAIRS", 20):
        assert set(to_sorted_pairs(block.best_across(batches, group_col))) >= set(
            expected
        )


@pytest.mark.parametrize("metric", Metric)
def test_bulk_search_shuffles_candidates_but_not_corpus(spark, small_blocks, metric):
    query_vectors = make_clustered_points(40, DIM)
    corpus_vectors = make_clustered_points(300, DIM, seed=1)
    corpus_vectors[::3] = query_vectors[0]
    hits_df = bulk_exact_search(
        *tables(spark, query_vectors, corpus_vectors), Search(None, metric, DIM)
    )
    plan = get_physical_plan(hits_df)
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "Partial"
    ) < plan.index("InArrow")
    similarities = (
        cosine_similarities(query_vectors, corpus_vectors)
        if metric is Metric.COSINE
        else -euclidean_distances(query_vectors, corpus_vectors)
    )
    ground_truth = GroundTruth(
        np.arange(40), np.arange(300), similarities, np.arange(40) % 13 - 1
    )
    assert (
        collect_sorted_tuples(hits_df, "query_id", "rank", "id")
        == ground_truth.exact_hits()
    )


def test_bulk_search_uses_scan_for_common_language_and_tiling_for_rare_language(
    spark, small_blocks
):
    query_vectors = make_clustered_points(40, DIM)
    corpus_vectors = make_clustered_points(90, DIM, seed=1)
    query_langs = [None, None, "rare", "unknown", *["common"] * 36]
    corpus_langs = np.array(["common", "rare", None] * 30)
    queries_df = make_df(
        spark,
        "query_id int, lang string, vector array<float>",
        [*zip(range(40), query_langs, query_vectors.tolist())],
    )
    corpus_df = make_df(
        spark,
        "id int, lang string, vector array<float>",
        [*zip(range(90), corpus_langs, corpus_vectors.tolist())],
    )
    search = Search(4, dim=DIM, same="lang")
    hits_df = bulk_exact_search(queries_df, corpus_df, search)
    assert "MapInArrow" in get_physical_plan(
        hits_df
    ) and "FlatMapCoGroupsInArrow" in get_physical_plan(hits_df)
    lang_mask = np.stack(
        [(corpus_langs == lang) | (lang is None) for lang in query_langs]
    )
    ground_truth = GroundTruth(
        np.arange(40),
        np.arange(90),
        np.where(
            lang_mask, cosine_similarities(query_vectors, corpus_vectors), -np.inf
        ),
        4,
    )
    assert (
        collect_sorted_tuples(hits_df, "query_id", "rank", "id")
        == ground_truth.exact_hits()
    )
    assert bulk_exact_search(queries_df, corpus_df.limit(0), search).isEmpty()


def test_scan_emits_top_groups_once_per_task_regardless_of_batch_count(spark):
    queries_df, corpus_df = tables(
        spark, make_clustered_points(40, DIM), make_clustered_points(300, DIM, seed=1)
    )
    search = Search(3, dim=DIM, carry=("article",))
    query_table = search.valid_queries(queries_df).toArrow()
    valid_corpus_df = search.fitting_corpus(corpus_df).coalesce(1)
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert (
            scan_corpus(query_table, valid_corpus_df, search, one_per="article").count()
            == 40 * 3
        )


def test_grouped_search_returns_same_hits_with_broadcast_disabled(spark, small_blocks):
    def collect_hits():
        hits_df = grouped_search(
            queries_df, corpus_df, Search(3, dim=DIM), "article", group_size=2
        )
        return collect_sorted_tuples(
            hits_df, "query_id", "group_rank", "rank_in_group", "id"
        )

    queries_df, corpus_df = tables(
        spark, make_clustered_points(40, DIM), make_clustered_points(300, DIM, seed=1)
    )
    expected = collect_hits()
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_hits() == expected and len(expected) == 40 * 3 * 2
