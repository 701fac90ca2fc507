"""Hybrid search: fuse several ranked lists of hits for the same queries into a single ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from pictolex.operators.ranking import quantize_score, top_k
from pictolex.operators.unions import union_with_label

# Smoothing constant for reciprocal rank fusion (RRF); limits the influence of the top ranks.
RANK_OFFSET = 60


def fuse_by_rank(
    rankings: Mapping[str, DataFrame],
    query_key: str,
    k: int,
    key: str = "id",
    scores_of: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` items per query by reciprocal rank fusion: the sum of 1 / (60 + rank) across rankings.

    An item's best rank in each ranking is used and returned as ``<name>_rank``. For rankings listed in
    ``scores_of``, its original score is also returned as ``<name>_score``.
    """
    scores = {
        name: col("score") if name in scores_of else lit(0.0).alias("score")
        for name in rankings
    }
    hits = union_with_label(
        {
            name: df.select(query_key, key, "rank", scores[name])
            for name, df in rankings.items()
        },
        "list",
    )
    source_scores = {
        f"{name}_score": F.max(when(col("list") == name, col("score")))
        for name in scores_of
    }
    rank_cols = [f"{name}_rank" for name in rankings]
    best_ranks = [
        F.min(when(col("list") == name, col("rank"))).alias(rank)
        for name, rank in zip(rankings, rank_cols)
    ]
    # The rankings are short, so a single shuffle by query serves both the aggregation and the top-k.
    grouped_hits = hits.repartition(query_key).groupBy(query_key, key)
    items = grouped_hits.agg(
        *best_ranks, *[column.alias(name) for name, column in source_scores.items()]
    )
    rrf_score = sum(
        coalesce(1.0 / (RANK_OFFSET + col(rank)), lit(0.0)) for rank in rank_cols
    )
    top_items = top_k(items.withColumn("score", rrf_score), k, [query_key], ties=[key])
    return top_items.select(query_key, "rank", key, "score", *rank_cols, *source_scores)


def fuse_by_score(
    rankings: Mapping[str, DataFrame],
    weights: Mapping[str, float],
    query_key: str,
    k: int,
) -> DataFrame:
    """Return the top ``k`` hits per query by the weighted sum of their scores, min-max normalised per ranking."""
    weighted = {
        name: rankings[name].select(
            query_key, "id", "score", lit(weights[name]).alias("w")
        )
        for name in rankings
    }
    ranking_window = Window.partitionBy(query_key, "list")
    min_score = F.min("score").over(ranking_window)
    max_score = F.max("score").over(ranking_window)
    normalised_score = when(
        quantize_score(min_score) == quantize_score(max_score), 1.0
    ).otherwise(try_divide(col("score") - min_score, max_score - min_score))
    hits = (
        union_with_label(weighted, "list")
        .repartition(query_key)
        .withColumn("share", col("w") * normalised_score)
    )
    items = hits.groupBy(query_key, "id").agg(F.sum("share").alias("score"))
    return top_k(items, k, [query_key]).select(query_key, "rank", "id", "score")
