"""Evaluate search results against relevance judgments, graded from 0 (irrelevant) to 3 (fully answers the question)."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log2,
    when,
)

from pictolex.operators.joins import filter_by_keys
from pictolex.operators.rag.fusion import fuse_by_rank, fuse_by_score
from pictolex.operators.rag.retrieval import (
    HYBRID_WEIGHTS,
    QUESTION_KEY,
    TOP_K,
    dense_hits,
)
from pictolex.operators.ranking import top_k_per_group
from pictolex.operators.unions import union_with_label
from pictolex.runtime import run_concurrently, materialize

RELEVANT_GRADE = 2


def pair_grades(judgments: DataFrame) -> DataFrame:
    """Return ``(question_id, id, grade)`` with each judged pair's highest grade, clamping negative grades to 0."""
    graded = judgments.filter(col("grade").isNotNull()).withColumnRenamed(
        "passage_id", "id"
    )
    return graded.groupBy(QUESTION_KEY, "id").agg(
        greatest(F.max("grade"), lit(0)).alias("grade")
    )


def known_grades(judgments: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``pair_grades`` restricted to ids that exist in ``passages``."""
    judged_ids = filter_by_keys(
        passages.select("id"), judgments.select(col("passage_id").alias("id")), ["id"]
    )
    return materialize(pair_grades(judgments).join(judged_ids, "id", "left_semi"))


def is_relevant() -> Column:
    """Return whether a row's ``grade`` meets the relevance threshold, or null if it is unjudged."""
    return col("grade") >= RELEVANT_GRADE


def score_questions(
    results: Mapping[str, DataFrame],
    grades: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """Compute recall, reciprocal rank and nDCG at ``k`` for each ``method`` and each question with a relevant passage.

    ``results`` holds each method's ranked hits. Unjudged hits count as grade 0; questions with no hits score 0.
    """
    gain = col("grade") / log2(col("rank") + 1)
    relevant_counts = (
        grades.filter(is_relevant())
        .groupBy(QUESTION_KEY)
        .agg(count("*").alias("n_relevant"))
    )
    ideal_dcg = (
        top_k_per_group(grades, k, [QUESTION_KEY], [desc("grade")])
        .groupBy(QUESTION_KEY)
        .agg(F.sum(gain).alias("ideal_gain"))
    )
    targets = relevant_counts.join(ideal_dcg, QUESTION_KEY).join(
        questions.select(QUESTION_KEY), QUESTION_KEY, "left_semi"
    )

    hits = union_with_label(
        {
            method: df.select(QUESTION_KEY, "rank", "id")
            for method, df in results.items()
        },
        "method",
    )
    hit_metrics = (
        hits.filter(col("rank") <= k)
        .join(grades, [QUESTION_KEY, "id"], "left")
        .groupBy("method", QUESTION_KEY)
        .agg(
            count("*").alias("n_hits"),
            count_if(is_relevant()).alias("n_found"),
            F.max(when(is_relevant(), 1.0 / col("rank"))).alias("reciprocal_rank"),
            F.sum(gain).alias("gain"),
        )
    )
    scored = targets.withColumn("method", explode(lit(list(results)))).join(
        hit_metrics, ["method", QUESTION_KEY], "left"
    )
    return scored.fillna(0).select(
        "method",
        QUESTION_KEY,
        "n_hits",
        "n_relevant",
        (col("n_found") / col("n_relevant")).alias("recall"),
        "reciprocal_rank",
        (col("gain") / col("ideal_gain")).alias("ndcg"),
    )


def compare_methods(
    results: Mapping[str, DataFrame], grades: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return the unweighted means of ``score_questions`` per method; they are null if no questions are scored."""
    methods = questions.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(results))).alias("method")
    )
    return (
        score_questions(results, grades, questions)
        .unionByName(methods, allowMissingColumns=True)
        .groupBy("method")
        .agg(
            count(QUESTION_KEY).alias("n_questions"),
            count_if(col("n_hits") > 0).alias("n_answered"),
            avg("recall").alias("mean_recall"),
            avg("reciprocal_rank").alias("mrr"),
            avg("ndcg").alias("mean_ndcg"),
        )
    )


def compare_retrievers(
    candidates: Mapping[str, DataFrame], grades: DataFrame, questions: DataFrame
) -> DataFrame:
    """Run ``compare_methods`` on the 'dense' and 'lexical' candidates and on their RRF and weighted score fusions."""
    searches = [functools.partial(materialize, hits) for hits in candidates.values()]
    rankings = dict(
        zip(candidates, run_concurrently(questions.sparkSession, *searches))
    )
    results = {
        "dense": rankings["dense"],
        "bm25": rankings["lexical"],
        "rrf": fuse_by_rank(rankings, QUESTION_KEY, TOP_K),
        "weighted": fuse_by_score(rankings, HYBRID_WEIGHTS, QUESTION_KEY, TOP_K),
    }
    return compare_methods(results, grades, questions)


def mine_hard_negatives(
    questions: DataFrame,
    passages: DataFrame,
    grades: DataFrame,
    first_rank: int = 3,
    last_rank: int = 30,
) -> DataFrame:
    """For questions with a relevant passage, return the dense hits in the rank range that are not judged relevant.

    The top-ranked hits are excluded because unjudged ones are likely to be false negatives.
    """
    answerable = filter_by_keys(questions, grades.filter(is_relevant()), [QUESTION_KEY])
    candidates = dense_hits(answerable, passages, last_rank).filter(
        col("rank") >= first_rank
    )
    negatives = candidates.join(grades, [QUESTION_KEY, "id"], "left").filter(
        ~is_relevant().eqNullSafe(True)
    )
    return negatives.select(
        QUESTION_KEY,
        "rank",
        col("id").alias("negative_id"),
        "score",
        col("grade").isNotNull().alias("judged"),
    )
