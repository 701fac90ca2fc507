"""Streaming ingestion of images, article revisions and change events into collections and the full-text index.

These streams use no watermark: applied changes are tracked in tables, so late-arriving rows are always processed.
"""

from __future__ import annotations

import functools
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pictolex.collection.writes import apply_changes, apply_changes_to_index
from pictolex.jobs.articles import ArticleIngest
from pictolex.jobs.images import ImageIngest
from pictolex.sources.folders import read_skipped_images, stream_image_folder
from pictolex.sources.warehouse import Counts, Transaction, Warehouse
from pictolex.streaming.runner import Progress, publish_batches


def ingest_images(
    files: DataFrame, job: ImageIngest, progress: Progress
) -> StreamingQuery:
    """Embed each incoming image once and add it to the metadata log and the collection."""
    process_batch = functools.partial(_add_images, job)
    return publish_batches(
        files,
        job.warehouse,
        progress,
        process_batch,
        lambda: job.update_catalog(datetime.now(UTC)),
    )


def ingest_image_folder(
    folder: str,
    job: ImageIngest,
    progress: Progress,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest every image file that arrives in ``folder``, as in ``ingest_images``.

    Spark's file source skips empty and hidden files, so those are backfilled at startup and after each batch.
    """
    spark = job.warehouse.spark

    def backfill_and_sync() -> None:
        if (skipped_df := read_skipped_images(spark, folder)) is not None:
            job.add_unseen(skipped_df, datetime.now(UTC))
        if job.metadata in job.warehouse.snapshot():
            job.update_catalog(datetime.now(UTC))

    files = stream_image_folder(spark, folder, files_per_batch)
    backfill_and_sync()
    return publish_batches(
        files,
        job.warehouse,
        progress,
        functools.partial(_add_images, job),
        backfill_and_sync,
    )


def ingest_articles(
    revisions: DataFrame, job: ArticleIngest, progress: Progress
) -> StreamingQuery:
    """Replace an article's chunks whenever a revision newer than all previous ones arrives."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> Counts:
        return job.merge(transaction, batch, datetime.now(UTC))

    return publish_batches(revisions, job.warehouse, progress, process_batch)


def merge_changes(
    changes: DataFrame, warehouse: Warehouse, collection: str, progress: Progress
) -> StreamingQuery:
    """Apply inserts, upserts and deletes to a collection using last-write-wins, regardless of arrival order."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> Counts:
        return apply_changes(transaction, collection, batch)

    return publish_batches(changes, warehouse, progress, process_batch)


def index_changes(
    changes: DataFrame, warehouse: Warehouse, index: str, progress: Progress
) -> StreamingQuery:
    """Apply inserts, upserts and deletes to a stored full-text index and its statistics."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> Counts:
        return apply_changes_to_index(transaction, index, batch)

    return publish_batches(changes, warehouse, progress, process_batch)


def _add_images(job: ImageIngest, transaction: Transaction, batch: DataFrame) -> Counts:
    return job.add(transaction, batch, datetime.now(UTC))
