"""Dense, lexical and hybrid retrieval of passages and images for a DataFrame of questions.

A question has a ``question_id`` and any of ``text``, ``lang``, ``text_vector`` and ``image_vector``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from pictolex.functions.text import tokens
from pictolex.functions.vectors import Metric, is_usable, sum_unit_vectors
from pictolex.operators.joins import lookup_join, filter_by_keys
from pictolex.operators.rag.fusion import fuse_by_rank
from pictolex.operators.ranking import top_k_per_group
from pictolex.operators.text.bm25 import TextIndex, analyze
from pictolex.operators.vector.corpus import Corpus, nearest
from pictolex.operators.vector.search import Search
from pictolex.runtime import run_concurrently, materialize

QUESTION_KEY = "question_id"
# Number of hits per question, and number of candidates per list for fusion or reranking.
TOP_K = 10
SHORTLIST = 50
HYBRID_WEIGHTS = {"dense": 0.7, "lexical": 0.3}


def question_search(
    k: int = TOP_K, carry: Sequence[str] = (), **settings: Any
) -> Search:
    """Build a ``Search`` whose queries are keyed by ``question_id``."""
    return Search(k, query_key=(QUESTION_KEY,), carry=tuple(carry), **settings)


def by_text(questions: DataFrame) -> DataFrame:
    """Use each question's text vector as its query ``vector``."""
    return questions.withColumnRenamed("text_vector", "vector")


def by_image(questions: DataFrame) -> DataFrame:
    """Use each question's image vector as its query ``vector``."""
    return questions.withColumnRenamed("image_vector", "vector")


def by_text_and_image(questions: DataFrame) -> DataFrame:
    """Return ``(question_id, mode, vector)`` queries that weight the text and image vectors equally."""
    has_text = is_usable("text_vector")
    has_image = is_usable("image_vector")
    mode = (
        when(has_text & has_image, "both")
        .when(has_text, "text")
        .when(has_image, "image")
    )
    combined = sum_unit_vectors("text_vector", "image_vector")
    return questions.select(QUESTION_KEY, mode.alias("mode"), combined.alias("vector"))


def dense_hits(
    questions: DataFrame, passages: Corpus, k: int = TOP_K, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` passages nearest to each question's text vector."""
    return nearest(by_text(questions), passages, question_search(k, carry))


def image_hits(
    questions: DataFrame, images: Corpus, k: int = TOP_K, metric: Metric = Metric.COSINE
) -> DataFrame:
    """Return the ``k`` images nearest to each question's image vector, including their ``path``."""
    return nearest(
        by_image(questions), images, question_search(k, ["path"], metric=metric)
    )


def lexical_hits(
    questions: DataFrame, index: TextIndex, stop_words: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` passages for each question by BM25 score."""
    return index.search(analyze(questions, QUESTION_KEY, stop_words), QUESTION_KEY, k)


def index_for_questions(
    questions: DataFrame, passages: DataFrame, stop_words: DataFrame
) -> TextIndex:
    """Build a partial full-text index covering the questions' terms, for use when no stored index exists."""
    return TextIndex.for_terms(
        passages, stop_words, questions.select(explode(tokens("text")).alias("term"))
    )


def hybrid_lists(
    questions: DataFrame, passages: Corpus, stop_words: DataFrame, index: TextIndex
) -> dict[str, DataFrame]:
    """Return each question's 'dense' and 'lexical' candidate lists for fusion."""
    dense, lexical = run_concurrently(
        questions.sparkSession,
        lambda: dense_hits(questions, passages, SHORTLIST),
        lambda: lexical_hits(questions, index, stop_words, SHORTLIST),
    )
    return {"dense": dense, "lexical": lexical}


def article_hits(
    questions: DataFrame,
    passages: DataFrame,
    images: DataFrame,
    article_images: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """Rank articles by fusing the ranks of their best passage hit and their best image hit.

    ``article_images`` holds the ``(article_id, path)`` of the images on each page.
    """
    passage_hits = dense_hits(questions, passages, SHORTLIST, ["article_id"]).filter(
        col("article_id").isNotNull()
    )
    text_ranks, top_images = run_concurrently(
        questions.sparkSession,
        lambda: materialize(
            passage_hits.groupBy(QUESTION_KEY, "article_id").agg(
                F.min("rank").alias("rank")
            )
        ),
        lambda: materialize(
            image_hits(questions, images, SHORTLIST).select(
                QUESTION_KEY, "path", "rank"
            )
        ),
    )
    article_images = materialize(
        filter_by_keys(
            article_images.select("article_id", "path"), top_images, ["path"]
        ).distinct()
    )

    # Limit join fan-out: an icon may appear on a third of all pages. Among articles matched only by that image, only
    # the k lowest ids can reach the top k, so join just those and the articles with a passage hit to the questions.
    image_candidates = top_images.join(
        top_k_per_group(article_images, k, ["path"], ["article_id"], "place").drop(
            "place"
        ),
        "path",
    )
    text_hit_images = lookup_join(
        text_ranks.drop("rank"), article_images, ["article_id"], "inner"
    )
    image_ranks = text_hit_images.join(top_images, [QUESTION_KEY, "path"]).unionByName(
        image_candidates
    )
    return fuse_by_rank(
        {"text": text_ranks, "image": image_ranks}, QUESTION_KEY, k, key="article_id"
    )
