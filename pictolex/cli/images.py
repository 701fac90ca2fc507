"""Commands for ingesting, auditing and embedding images."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql.functions import col

from pictolex.cli.command import (
    METRIC_OPTION,
    RUN_TIME_OPTION,
    STREAM_OPTIONS,
    Option,
    CommandResult,
    cells_option,
    collection_option,
    command,
    encoder_option,
    output_option,
    progress,
    read_source,
    await_stream,
    source_option,
)
from pictolex.collection.spec import Index
from pictolex.jobs import corpus
from pictolex.jobs.images import ImageIngest
from pictolex.jobs.retry import MAX_RETRIES, RETRY_DELAY, with_retries
from pictolex.operators import image_audit
from pictolex.operators.vector.ivf import DEFAULT_CELLS
from pictolex.sources.catalog import CatalogTable
from pictolex.sources.folders import read_image_folder
from pictolex.sources.warehouse import Counts, Warehouse
from pictolex.streaming import ingest

FOLDER_OPTION = Option("--folder", "the folder with the pictures, subfolders included")
SINK_OPTIONS = (
    collection_option("image_vectors"),
    Option("--metadata", "the log's name", default="image_metadata"),
)
JOB_OPTIONS = (
    *SINK_OPTIONS,
    encoder_option("thumbnail"),
    METRIC_OPTION,
    cells_option(DEFAULT_CELLS),
    Option(
        "--catalog",
        "a Spark catalog that also receives the log, for SQL clients",
        default=None,
    ),
    Option("--database", "the database in that catalog", default="db"),
    Option(
        "--table-format",
        "the format of the catalog's table, such as iceberg",
        default="parquet",
    ),
)


@command(
    FOLDER_OPTION,
    RUN_TIME_OPTION,
    *JOB_OPTIONS,
    Option(
        "--incremental",
        "embed only new and changed pictures instead of all",
        action="store_true",
    ),
    Option(
        "--require-pictures", "fail if the folder has no picture", action="store_true"
    ),
    Option(
        "--retries", "further attempts after a failure", type=int, default=MAX_RETRIES
    ),
    Option(
        "--retry-delay",
        "seconds before each of them",
        type=float,
        default=RETRY_DELAY.total_seconds(),
    ),
)
def ingest_images(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Embed and index the images in a directory as of the run time, and log their metadata."""
    job = _build_ingest_job(warehouse, options)
    ingest_fn = job.refresh if options.incremental else job.rebuild

    def run_ingest() -> Counts:
        files = read_image_folder(warehouse.spark, options.folder)
        input_files = (
            files
            if options.incremental
            else files.filter(col("modification_time") <= options.run_time)
        )
        return ingest_fn(input_files, options.run_time, options.require_pictures)

    return with_retries(
        run_ingest, options.retries, timedelta(seconds=options.retry_delay)
    )


@command(*STREAM_OPTIONS, *JOB_OPTIONS)
def stream_images(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Stream images from a directory, ingesting each one once."""
    job = _build_ingest_job(warehouse, options)
    return await_stream(
        ingest.ingest_image_folder(
            options.folder, job, progress(options), options.files_per_batch
        )
    )


@command(FOLDER_OPTION, *SINK_OPTIONS, output_option("image_audit"))
def audit_images(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Reconcile the source directory, metadata log and collection, and summarize the log by path and by run."""
    files = read_image_folder(warehouse.spark, options.folder, suffix="")
    with warehouse.transaction() as transaction:
        metadata_log = transaction.read(options.metadata)
        vectors = transaction.read(options.collection)
        transaction.replace(
            options.output, image_audit.reconcile(files, metadata_log, vectors)
        )
        transaction.replace(
            f"{options.output}.paths", image_audit.summarize_log_by_path(metadata_log)
        )
        transaction.replace(
            f"{options.output}.runs", image_audit.summarize_runs(metadata_log)
        )
    return dict(warehouse.read(options.output).groupBy("status").count().collect())


@command(
    FOLDER_OPTION,
    source_option("passages"),
    collection_option("corpus"),
    encoder_option("pretrained"),
    cells_option(0),
)
def embed_corpus(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Embed all images and passages into one collection with a multimodal model."""
    files = read_image_folder(warehouse.spark, options.folder)
    passages = read_source(warehouse, options, "passages")
    index = Index(n_cells=options.cells)
    return corpus.embed_corpus(
        warehouse, options.collection, files, passages, options.encoder, index
    )


def _build_ingest_job(warehouse: Warehouse, options: Namespace) -> ImageIngest:
    catalog_table = None
    if options.catalog:
        catalog_table = CatalogTable(
            options.metadata, options.database, options.catalog, options.table_format
        )
    index = Index(options.metric, options.cells)
    return ImageIngest(
        warehouse,
        options.encoder,
        index,
        options.collection,
        options.metadata,
        catalog_table,
    )
