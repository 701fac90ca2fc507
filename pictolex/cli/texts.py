"""Commands for article ingestion and full-text indexing."""

from __future__ import annotations

from argparse import Namespace

from pictolex.cli.command import (
    RUN_TIME_OPTION,
    STREAM_OPTIONS,
    TEXT_INDEX_OPTION,
    Option,
    CommandResult,
    cells_option,
    collection_option,
    command,
    encoder_option,
    progress,
    read_source,
    await_stream,
    source_option,
)
from pictolex.collection import text_index
from pictolex.collection.spec import Index
from pictolex.jobs.articles import ArticleIngest
from pictolex.sources.tables import stream_files
from pictolex.sources.warehouse import Warehouse
from pictolex.streaming import ingest

JOB_OPTIONS = (collection_option("chunks"), encoder_option("hashing"), cells_option(0))


@command(
    source_option("articles"),
    RUN_TIME_OPTION,
    *JOB_OPTIONS,
    Option(
        "--incremental",
        "merge the revisions into the collection instead of replacing it",
        action="store_true",
    ),
)
def ingest_articles(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Clean fetched pages, split them into overlapping chunks and embed the chunks."""
    job = _build_ingest_job(warehouse, options)
    ingest_fn = job.refresh if options.incremental else job.rebuild
    return ingest_fn(read_source(warehouse, options, "articles"), options.run_time)


@command(*STREAM_OPTIONS, *JOB_OPTIONS)
def stream_articles(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Stream page revision files from a directory and update the chunk collection."""
    revisions = stream_files(
        warehouse.spark, options.folder, "articles", options.files_per_batch
    )
    return await_stream(
        ingest.ingest_articles(
            revisions, _build_ingest_job(warehouse, options), progress(options)
        )
    )


@command(collection_option("passages"), source_option("stop_words"), TEXT_INDEX_OPTION)
def build_text_index(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Build a BM25 full-text index that stays in sync with subsequent writes to the collection."""
    stop_words = read_source(warehouse, options, "stop_words")
    with warehouse.transaction() as transaction:
        return text_index.index_collection_texts(
            transaction, options.collection, options.text_index, stop_words
        )


@command(*STREAM_OPTIONS, TEXT_INDEX_OPTION)
def stream_text_index(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Stream change files from a directory into the full-text index and its source collection."""
    changes = stream_files(
        warehouse.spark, options.folder, "passage_changes", options.files_per_batch
    )
    return await_stream(
        ingest.index_changes(changes, warehouse, options.text_index, progress(options))
    )


@command(TEXT_INDEX_OPTION)
def compact_text_index(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Merge streamed changes into the full-text index's base tables."""
    with warehouse.transaction() as transaction:
        return text_index.compact_text_index(transaction, options.text_index)


def _build_ingest_job(warehouse: Warehouse, options: Namespace) -> ArticleIngest:
    return ArticleIngest(
        warehouse, options.encoder, Index(n_cells=options.cells), options.collection
    )
