"""Jobs that query collections: text and image search, question answering and summarisation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pictolex.collection.reader import Collection
from pictolex.models.base import Encoder
from pictolex.operators.inference import embed_images, embed_texts
from pictolex.operators.joins import enrich_hits, lookup_join, filter_by_keys
from pictolex.operators.rag.answers import Answerer
from pictolex.operators.rag.fusion import fuse_by_rank
from pictolex.operators.rag.prompts import (
    PROMPT_TEMPLATE,
    assemble_contexts,
    fill_prompts,
    render_prompts,
)
from pictolex.operators.rag.retrieval import QUESTION_KEY, TOP_K, question_search
from pictolex.operators.ranking import top_k_per_group
from pictolex.operators.text.pages import latest_pages, page_texts
from pictolex.operators.text.summaries import Summarizer, extract_summaries
from pictolex.operators.vector.corpus import Corpus
from pictolex.operators.vector.search import Search
from pictolex.runtime import run_concurrently, materialize
from pictolex.sources.warehouse import Counts, Warehouse


class UploadSearchResult(NamedTuple):
    """Search ``hits`` for uploaded images, and the key and ``error`` of each ``failed`` upload."""

    hits: DataFrame
    failed: DataFrame


class EmbeddingSpace(NamedTuple):
    """A collection and the encoder that produced its embeddings."""

    collection: Collection
    encoder: Encoder


def search_texts(
    collection: Collection,
    questions_df: DataFrame,
    encoder: Encoder,
    search: Search,
    probes: int | None = None,
) -> DataFrame:
    """Embed each question's ``text`` with the collection's encoder and run a vector search."""
    collection.spec.require_encoder(encoder)
    return collection.search(
        embed_texts(questions_df, search.query_key, encoder), search, probes
    )


def search_uploads(
    collection: Collection,
    questions_df: DataFrame,
    encoder: Encoder,
    search: Search,
    probes: int | None = None,
) -> UploadSearchResult:
    """Embed each question's uploaded ``image`` with the collection's encoder and run a vector search."""
    collection.spec.require_encoder(encoder)
    uploads_df = questions_df.filter(col("image").isNotNull())
    embedded_df = materialize(
        embed_images(uploads_df, search.query_key, encoder, col("image"))
    )
    failed_df = embedded_df.filter(col("vector").isNull()).select(
        *search.query_key, "error"
    )
    return UploadSearchResult(collection.search(embedded_df, search, probes), failed_df)


def build_prompts_via_pages(
    questions_df: DataFrame,
    chunk_space: EmbeddingSpace,
    image_space: EmbeddingSpace,
    page_images_df: DataFrame,
    probes: int | None = None,
) -> DataFrame:
    """Build prompts with ``fill_prompts`` from separate text and image embedding spaces linked by ``page_images_df``.

    Question text retrieves chunks directly. An upload is matched to the most similar image on a page with text, and
    retrieves the first chunks of the page where that image appears earliest. A question without an upload uses the
    first image on its top-ranked chunk's page.
    """
    chunks_df = chunk_space.collection.rows
    image_search = question_search(key=("path",))
    stored_images_df = filter_by_keys(
        page_images_df.select("article_id", "image_no", "path"),
        image_space.collection.rows,
        ["path"],
    )
    text_hits_df, upload_result, page_images_df = run_concurrently(
        questions_df.sparkSession,
        lambda: search_texts(
            chunk_space.collection,
            questions_df,
            chunk_space.encoder,
            question_search(),
            probes,
        ),
        lambda: search_uploads(
            image_space.collection,
            questions_df,
            image_space.encoder,
            image_search,
            probes,
        ),
        lambda: materialize(
            filter_by_keys(stored_images_df, chunks_df, ["article_id"])
        ),
    )
    primary_pages_df = top_k_per_group(
        page_images_df, 1, ["path"], ["image_no", "article_id"]
    ).select("path", "article_id")
    matched_df = lookup_join(upload_result.hits, primary_pages_df, ["path"], "inner")
    matched_df = materialize(
        top_k_per_group(matched_df, 1, [QUESTION_KEY], ["rank"], "place").select(
            QUESTION_KEY, "path", "article_id"
        )
    )
    first_chunks_df = chunks_df.filter(col("chunk_no") < TOP_K).select(
        "article_id", "id", (col("chunk_no") + 1).alias("rank")
    )
    rankings = {
        "text": text_hits_df.filter(col("score") > 0),
        "picture": enrich_hits(matched_df, first_chunks_df, ["article_id"]),
    }
    hits_df = materialize(
        fuse_by_rank(rankings, QUESTION_KEY, TOP_K).select(QUESTION_KEY, "rank", "id")
    )
    hits_df = materialize(
        enrich_hits(hits_df, chunks_df.select("id", "article_id", "text"), ["id"])
    )

    first_images_df = top_k_per_group(
        page_images_df, 1, ["article_id"], ["image_no"]
    ).select("article_id", "path")
    unmatched_df = hits_df.filter(col("rank") == 1).join(
        matched_df, QUESTION_KEY, "left_anti"
    )
    fallback_images_df = lookup_join(
        unmatched_df, first_images_df, ["article_id"], "inner"
    ).select(*matched_df.columns)
    return fill_prompts(
        questions_df, assemble_contexts(hits_df), matched_df.union(fallback_images_df)
    )


def embed_questions(
    questions_df: DataFrame, encoder: Encoder, *collections: Collection
) -> DataFrame:
    """Embed each question's text and image with the collections' multimodal encoder."""
    for collection in collections:
        collection.spec.require_encoder(encoder)
    passthrough_cols = [QUESTION_KEY, "text", "lang"]
    image_embedded_df = embed_images(
        questions_df, passthrough_cols, encoder, col("image")
    ).withColumnRenamed("vector", "image_vector")
    embedded_df = embed_texts(
        image_embedded_df, [*passthrough_cols, "image_vector"], encoder
    ).withColumnRenamed("vector", "text_vector")
    return materialize(embedded_df.drop("error"))


def write_answers(
    warehouse: Warehouse,
    table_name: str,
    questions_df: DataFrame,
    passages: Corpus,
    images: Corpus,
    answerer: Answerer,
    template: str = PROMPT_TEMPLATE,
) -> Counts:
    """Answer each question from its retrieved passages and image, and overwrite ``table_name`` with the results.

    Each row has the ``prompt`` and the ``answer`` with its sources, or the ``error`` if generation failed.
    """
    answers_df = answerer(
        questions_df, render_prompts(questions_df, passages, images, template)
    )
    return {"questions": warehouse.replace(table_name, answers_df)}


def write_summaries(
    warehouse: Warehouse,
    table_name: str,
    revisions_df: DataFrame,
    summarizer: Summarizer = extract_summaries,
) -> Counts:
    """Summarise the latest revision of each non-empty article and overwrite ``table_name`` with the results."""
    texts_df = page_texts(latest_pages(revisions_df)).select("article_id", "text")
    return {"summaries": warehouse.replace(table_name, summarizer(texts_df))}
