"""Text extraction, cleaning, chunking and embedding for HTML pages and plain-text documents."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pictolex.jobs.articles import CHUNK_KEY, ArticleIngest
from pictolex.models.base import Encoder
from pictolex.models.encoders import HashingEncoder
from pictolex.operators.inference import nonzero_weights
from pictolex.operators.joins import lookup_join
from pictolex.operators.text.chunks import chunk_texts, clean_documents
from pictolex.operators.text.pages import (
    latest_pages,
    page_images,
    page_links,
    page_texts,
)
from pictolex.plans.common import RUN_TIME, run_article_ingest, read_tables, log_counts
from pictolex.runtime import spread
from pictolex.sources.tables import read_table
from pictolex.sources.warehouse import Warehouse

LANGUAGES = ("en", "de", "fr")
MIN_WORDS = 5
LAST_FULL_INGEST = datetime(2026, 3, 29, tzinfo=UTC)


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and plain text of each article's latest revision."""
    texts = page_texts(latest_pages(read_table(spark, data_dir, "articles")))
    return texts.select("article_id", "revision_id", "lang", "title", "text")


def article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's links in order and resolve them to their target articles."""
    revisions = read_table(spark, data_dir, "articles")
    return page_links(latest_pages(revisions), revisions)


def article_image_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's image references, with their alt text and whether the file exists in the dataset."""
    revisions, files = read_tables(spark, data_dir, "articles", "image_files")
    refs = lookup_join(
        page_images(latest_pages(revisions)),
        files.select("path", lit(1).alias("found")),
        ["path"],
    )
    return refs.select(
        "article_id",
        "image_no",
        "path",
        "alt",
        col("found").isNotNull().alias("stored"),
    )


def article_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the articles into an empty warehouse and return every stored chunk with its vector and id."""
    job = run_article_ingest(spark, data_dir)
    return job.warehouse.read(job.collection).select(
        *CHUNK_KEY, "revision_id", "title", "text", "vector", "id"
    )


def article_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revisions fetched since the last full ingest and return each chunk's change type."""
    job = ArticleIngest(Warehouse.scratch(spark))
    revisions = read_table(spark, data_dir, "articles")
    is_old = col("fetched_at") < LAST_FULL_INGEST
    log_counts("full ingest", job.rebuild(revisions.filter(is_old), LAST_FULL_INGEST))
    old_chunks = job.warehouse.read(job.collection).select(
        *CHUNK_KEY, col("text").alias("old_text")
    )
    log_counts("refresh", job.refresh(revisions.filter(~is_old), RUN_TIME))
    action = (
        when(col("old_text").isNull(), "added")
        .when(col("text").isNull(), "removed")
        .when(col("text") != col("old_text"), "changed")
        .otherwise("kept")
    )
    joined = job.warehouse.read(job.collection).join(
        old_chunks, list(CHUNK_KEY), "full"
    )
    return joined.select(*CHUNK_KEY, action.alias("action"), "revision_id", "text")


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the documents in ``LANGUAGES`` and drop those too short to be worth chunking."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    return clean_documents(documents, LANGUAGES, MIN_WORDS)


def text_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into 50-word chunks with a 10-word overlap."""
    return chunk_texts(spread(read_table(spark, data_dir, "documents")), ["doc_id"])


def text_embed(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Return the non-zero values of each document's embedding, before they are rounded for storage."""
    return nonzero_weights(
        spread(read_table(spark, data_dir, "documents")), "doc_id", encoder
    )
