"""Summarizers: transformations from ``(article_id, text)`` to ``(article_id, n_sentences, summary)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    avg,
    col,
    collect_list,
    count,
    explode,
    lag,
    posexplode,
    sort_array,
    transform,
)
from pyspark.sql.types import StringType

from pictolex.functions.binding import let
from pictolex.functions.text import fill_template, has_token, split_sentences, tokens
from pictolex.models.base import Model
from pictolex.operators.inference import apply_model
from pictolex.operators.joins import lookup_join
from pictolex.operators.ranking import top_k
from pictolex.operators.text.bm25 import idf
from pictolex.runtime import materialize_with_metrics, repartition_by_key

Summarizer = Callable[[DataFrame], DataFrame]

SUMMARY_SENTENCES = 3
SUMMARY_TEMPLATE = "Article:\n{text}\nSummary in three sentences:"


def extract_summaries(
    articles: DataFrame, length: int = SUMMARY_SENTENCES
) -> DataFrame:
    """Build an extractive summary from each article's top-scoring sentences, in their original order.

    A sentence's score is the mean TF-IDF of its distinct tokens, favouring words frequent in this article and rare
    in others. Sentences are deduplicated, and ``n_sentences`` is the number that were scored.
    """
    articles, metrics = materialize_with_metrics(
        articles.select("article_id", "text").filter(has_token("text"))
    )
    article_tokens = articles.select(
        explode(array_distinct(tokens("text"))).alias("token")
    )
    token_idf = article_tokens.groupBy("token").agg(
        idf(metrics["n"], count("*")).alias("idf")
    )
    scores = (
        lookup_join(_sentence_tokens(articles), token_idf, ["token"], "inner")
        .groupBy("article_id", "place")
        .agg(avg(col("tf") * col("idf")).alias("score"))
        .withColumn(
            "n_sentences", count("*").over(Window.partitionBy("article_id")).cast("int")
        )
    )
    top_sentences = top_k(scores, length, ["article_id"], ties=["place"])
    top_positions = top_sentences.groupBy("article_id", "n_sentences").agg(
        sort_array(collect_list("place")).alias("places")
    )
    summary = array_join(
        let(
            split_sentences("text"),
            lambda sentences: transform("places", lambda pos: sentences[pos]),
        ),
        " ",
    )
    return top_positions.join(articles, "article_id").select(
        "article_id", "n_sentences", summary.alias("summary")
    )


def model_summarizer(
    language_model: Model, template: str = SUMMARY_TEMPLATE
) -> Summarizer:
    """Return a summarizer backed by a text-to-text model. Failures are reported in the ``error`` column."""

    def summarize(articles: DataFrame) -> DataFrame:
        n_sentences = array_size(
            array_distinct(F.filter(split_sentences("text"), has_token))
        )
        with_sentence_count = articles.filter(has_token("text")).withColumn(
            "n_sentences", n_sentences
        )
        prompt = fill_template(template, text=col("text"))
        return apply_model(
            with_sentence_count,
            ["article_id", "n_sentences"],
            prompt,
            language_model,
            "summary",
            StringType(),
        )

    return summarize


def _sentence_tokens(articles: DataFrame) -> DataFrame:
    """Return ``(article_id, place, token, tf)`` for the distinct tokens in the first occurrence of each sentence."""
    occurrences = (
        repartition_by_key(articles, "article_id")
        .select(
            "article_id", posexplode(split_sentences("text")).alias("place", "sentence")
        )
        .groupBy("article_id", "sentence")
        .agg(F.min("place").alias("place"), count("*").alias("copies"))
        .select(
            "article_id", "place", "copies", explode(tokens("sentence")).alias("token")
        )
    )
    token_window = Window.partitionBy("article_id", "token").orderBy("place")
    tf = F.sum("copies").over(
        token_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_duplicate = lag("place").over(token_window).eqNullSafe(col("place"))
    with_tf = occurrences.withColumns({"tf": tf, "is_repeat": is_duplicate})
    return with_tf.filter(~col("is_repeat")).select(
        "article_id", "place", "token", "tf"
    )
