"""Synthetic fine-tuning data: passage and image queries, hard negatives, and leakage-free dataset splits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    element_at,
    lit,
    nullif,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from pictolex.functions import html
from pictolex.functions.binding import select_once
from pictolex.functions.text import (
    SENTENCE_BREAK,
    collapse_whitespace,
    fill_template,
    has_token,
    extract_first_sentence,
    md5_bucket,
)
from pictolex.functions.vectors import is_usable
from pictolex.models.base import Model
from pictolex.operators.inference import apply_model
from pictolex.operators.joins import enrich_hits, lookup_join
from pictolex.operators.text.pages import page_images, page_titles
from pictolex.operators.vector.approximate import index_for_bulk_search, search_within
from pictolex.operators.vector.search import Search

# Exclusive upper bound of each split's hash bucket range, out of 100 buckets.
SPLITS = {"train": 80, "validation": 90, "test": 100}

# Target fraction of negatives that are the true nearest neighbour; the next nearest is just as useful for training.
NEGATIVE_RECALL = 0.9

QUESTION_TEMPLATE = "What does {title} say about {lead}?"
QUESTION_PROMPT = (
    "Article: {title}\nPassage: {text}\nA question that this passage answers:"
)
ANSWER_PROMPT = "Article: {title}\nPassage: {text}\nQuestion: {query}\nAnswer:"

# Adds ``query`` and ``answer`` columns to passages that have a ``text``, a ``title`` and a ``lead`` sentence.
QuestionWriter = Callable[[DataFrame], DataFrame]


def assign_split(key: str) -> Column:
    """Assign a ``split`` by hashing the ``key`` column, so it is stable across runs and independent of other rows."""
    bucket = md5_bucket(col(key), 100)
    return coalesce(
        *[when(bucket < upper_bound, split) for split, upper_bound in SPLITS.items()]
    ).alias("split")


def template_writer(passages: DataFrame) -> DataFrame:
    """Generate a templated question from each passage's first sentence, with any remaining sentences as the answer."""
    query = fill_template(QUESTION_TEMPLATE, title=col("title"), lead=col("lead"))
    answer = element_at(F.split(collapse_whitespace("text"), SENTENCE_BREAK, 2), -1)
    return passages.withColumns({"query": query, "answer": answer})


def model_writer(
    language_model: Model,
    template: str = QUESTION_PROMPT,
    answer_template: str = ANSWER_PROMPT,
) -> QuestionWriter:
    """Return a writer that generates questions and answers with a text-to-text model, dropping rows that fail."""

    def generate_column(
        df: DataFrame, output_col: str, prompt_template: str
    ) -> DataFrame:
        prompt = fill_template(
            prompt_template, **{name: col(name) for name in df.columns}
        )
        generated = apply_model(
            df, df.columns, prompt, language_model, output_col, StringType()
        )
        return generated.filter(col(output_col).isNotNull()).drop("error")

    return lambda passages: generate_column(
        generate_column(passages, "query", template), "answer", answer_template
    )


def text_pairs(
    passages: DataFrame, pages: DataFrame, writer: QuestionWriter = template_writer
) -> DataFrame:
    """Generate a ``query`` for each passage whose article has a title and whose first sentence contains a token."""
    titles = page_titles(pages).filter(col("title") != "")
    with_lead = select_once(passages, "*", lead=extract_first_sentence("text")).filter(
        has_token("lead")
    )
    return writer(
        lookup_join(with_lead, titles, ["article_id"], "inner", row_key=["id"])
    )


def caption_pairs(pages: DataFrame, images: DataFrame) -> DataFrame:
    """Return ``(path, query, positive_id, n_articles, article_id)`` for captions of images with a valid vector."""
    positives = (
        images.filter(is_usable("vector"))
        .groupBy("path")
        .agg(F.min("id").alias("positive_id"))
    )
    pairs = lookup_join(extract_captions(pages), positives, ["path"], "inner")
    return pairs.select("path", "query", "positive_id", "n_articles", "article_id")


def extract_captions(pages: DataFrame) -> DataFrame:
    """Return ``(path, query, n_articles, article_id)``: each caption with its article count and lowest article id.

    The query is the image's alt text, falling back to the page title.
    """
    images = page_images(
        select_once(pages, "article_id", "markup", title=html.title("markup")), "title"
    )
    return (
        select_once(
            images,
            "article_id",
            "path",
            query=coalesce(nullif(col("alt"), lit("")), "title"),
        )
        .filter(col("query") != "")
        .groupBy("path", "query")
        .agg(
            count_distinct("article_id").alias("n_articles"),
            F.min("article_id").alias("article_id"),
        )
    )


def training_triples(pairs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the ``text_pairs`` of ``passages`` that have a valid vector, with a ``split`` and a hard negative if any.

    The negative is the most similar passage in the same split with a different article and text. Vectors are
    stored once, in their IVF cells, and text is fetched only for the selected negatives.
    """
    derived_cols = assign_split("article_id"), xxhash64("text").alias("text_hash")
    candidates = pairs.select(
        "id", "query", "answer", "text", "vector", "article_id", *derived_cols
    )
    search = Search(
        1,
        query_key=("positive_id",),
        same="split",
        different=("article_id", "text_hash"),
    )
    index = index_for_bulk_search(candidates, search, like=passages)
    hits = enrich_hits(
        search_within(index, search, NEGATIVE_RECALL),
        index.file.rows.select("id", "text"),
        ["id"],
    )
    negatives = hits.select(
        "positive_id",
        *[col(name).alias(f"negative_{name}") for name in ("id", "text", "score")],
    )
    positives = index.file.rows.select("id", "query", "answer", "text", "split")
    return positives.toDF(
        "positive_id", "query", "answer", "positive_text", "split"
    ).join(negatives, "positive_id", "left")
