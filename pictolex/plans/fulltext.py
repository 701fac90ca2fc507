"""Full-text search, hybrid search and reranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pictolex.collection.text_index import load_text_index
from pictolex.operators.rag.fusion import fuse_by_rank, fuse_by_score
from pictolex.operators.rag.rerank import Reranker, cosine_plus_term_share, rerank
from pictolex.operators.rag.retrieval import (
    HYBRID_WEIGHTS,
    QUESTION_KEY,
    TOP_K,
    index_for_questions,
    lexical_hits,
)
from pictolex.operators.text.bm25 import analyze
from pictolex.plans.common import (
    TEXT_INDEX,
    create_text_index_warehouse,
    read_tables,
    retrieve_candidates,
)


def analyzer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passage's terms with their frequencies and first positions, excluding its language's stop words."""
    passages, stop_words = read_tables(spark, data_dir, "passages", "stop_words")
    return analyze(passages, "id", stop_words)


def bm25_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist the full-text index, then return its term statistics."""
    return load_text_index(
        create_text_index_warehouse(spark, data_dir).snapshot(), TEXT_INDEX
    ).terms()


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 passages per question by BM25 score."""
    questions, passages, stop_words = _read_inputs(spark, data_dir)
    return lexical_hits(
        questions, index_for_questions(questions, passages, stop_words), stop_words
    ).drop("n_shared")


def hybrid_search_rrf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 passages per question by reciprocal rank fusion of vector and full-text candidates."""
    return fuse_by_rank(retrieve_candidates(spark, data_dir), QUESTION_KEY, TOP_K)


def hybrid_search_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 passages per question by a weighted sum of normalised vector and full-text scores."""
    return fuse_by_score(
        retrieve_candidates(spark, data_dir), HYBRID_WEIGHTS, QUESTION_KEY, TOP_K
    )


def rerank_candidates(
    spark: SparkSession, data_dir: str, reranker: Reranker = cosine_plus_term_share
) -> DataFrame:
    """Rerank each question's full-text candidates with ``reranker`` and return the top 5."""
    return rerank(*_read_inputs(spark, data_dir), reranker)


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "questions", "passages", "stop_words")
