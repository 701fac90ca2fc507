"""Two-stage retrieval: fetch candidates with a cheap search, then rerank them with a more expensive scorer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit
from pyspark.sql.types import DoubleType

from pictolex.functions.vectors import cosine
from pictolex.models.base import Model
from pictolex.operators.inference import apply_model
from pictolex.operators.joins import enrich_hits, lookup_join
from pictolex.operators.rag.retrieval import QUESTION_KEY, SHORTLIST
from pictolex.operators.ranking import top_k
from pictolex.operators.text.bm25 import TextIndex, analyze
from pictolex.runtime import materialize

# Adds a ``score`` column to ``enrich_pairs`` output that also has ``first_rank`` and ``term_share``.
Reranker = Callable[[DataFrame], DataFrame]


def cosine_plus_term_share(pairs: DataFrame) -> DataFrame:
    """Score pairs by cosine similarity (0 if either vector is invalid) plus the fraction of question terms matched."""
    return pairs.withColumn(
        "score",
        coalesce(cosine("question_vector", "vector"), lit(0.0)) + col("term_share"),
    )


def model_reranker(model: Model) -> Reranker:
    """Return a reranker that scores ``[question text, passage text]`` with ``model``. Failed pairs rank last."""
    texts = array("question_text", "text")
    return lambda pairs: apply_model(
        pairs, [QUESTION_KEY, "id", "first_rank"], texts, model, "score", DoubleType()
    )


def enrich_pairs(
    pairs: DataFrame, questions: DataFrame, passages: DataFrame
) -> DataFrame:
    """Join each side's text, language and vector onto ``(question_id, id)`` pairs, dropping unmatched pairs."""
    question_lookup = questions.select(QUESTION_KEY, "text", "lang", "text_vector")
    question_lookup = question_lookup.toDF(
        QUESTION_KEY, "question_text", "question_lang", "question_vector"
    )
    with_passage = enrich_hits(
        pairs, passages.select("id", "text", "lang", "vector"), ["id"]
    )
    return lookup_join(with_passage, question_lookup, [QUESTION_KEY], "inner")


def rerank(
    questions: DataFrame,
    passages: DataFrame,
    stop_words: DataFrame,
    reranker: Reranker = cosine_plus_term_share,
    k: int = 5,
    index: TextIndex | None = None,
) -> DataFrame:
    """Rerank BM25 candidates and return the top ``k`` per question as ``(question_id, rank, id, score, first_rank)``."""
    terms = analyze(questions, QUESTION_KEY, stop_words)
    hits = (index or TextIndex.for_terms(passages, stop_words, terms)).search(
        terms, QUESTION_KEY, SHORTLIST
    )
    candidates = hits.join(terms.groupBy(QUESTION_KEY).count(), QUESTION_KEY).select(
        QUESTION_KEY,
        "id",
        col("rank").alias("first_rank"),
        (col("n_shared") / col("count")).alias("term_share"),
    )
    scored = reranker(enrich_pairs(materialize(candidates), questions, passages))
    top_hits = top_k(
        scored.select(QUESTION_KEY, "id", "score", "first_rank"), k, [QUESTION_KEY]
    )
    return top_hits.select(QUESTION_KEY, "rank", "id", "score", "first_rank")
