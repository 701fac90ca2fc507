"""Image decoding, preprocessing, ingest job variants and sink audits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, when

from pictolex.collection.spec import Index
from pictolex.functions.vectors import Metric
from pictolex.jobs.corpus import SOURCE_KEY, embed_corpus
from pictolex.jobs.images import ImageIngest
from pictolex.jobs.shared_space import learn_shared_space
from pictolex.models.base import Encoder
from pictolex.models.encoders import CropEncoder
from pictolex.models.shared_space import SharedSpaceEncoder
from pictolex.operators import image_audit, pictures
from pictolex.operators.unions import union_with_label
from pictolex.operators.vector.ivf import DEFAULT_CELLS
from pictolex.plans.common import (
    DATASET_ENCODER,
    RUN_TIME,
    create_job_with_existing_sinks,
    read_tables,
    log_counts,
    read_sink_states,
)
from pictolex.runtime import new_scratch_path
from pictolex.sources.catalog import CatalogTable
from pictolex.sources.tables import read_table, get_table_path
from pictolex.sources.warehouse import Warehouse


def image_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean colour of each decodable image, regardless of its actual format or colour mode."""
    return pictures.describe_pictures(read_table(spark, data_dir, "image_files"))


def image_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize, crop and normalise each image for a vision model and return its per-channel means."""
    return pictures.describe_crops(read_table(spark, data_dir, "image_files"))


def image_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image files that cannot be ingested, with the rejection reason."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "rejects",
        pictures.find_rejects(read_table(spark, data_dir, "image_files")).hint(
            "rebalance"
        ),
    )
    return warehouse.read("rejects")


def image_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest on empty sinks and return each stored image's id, vector and processing timestamp."""
    job = ImageIngest(
        Warehouse.scratch(spark),
        catalog_table=CatalogTable.scratch(spark, "image_metadata"),
    )
    job.rebuild(read_table(spark, data_dir, "image_files"), RUN_TIME)
    return _read_stored_images(job)


def image_ingest_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest image crops as 2048-dimensional convolutional features with an L2 index, requiring non-empty input."""
    table = CatalogTable.scratch(spark, "image_metadata")
    job = ImageIngest(
        Warehouse.scratch(spark),
        CropEncoder(),
        Index(Metric.L2, DEFAULT_CELLS),
        catalog_table=table,
    )
    job.rebuild(
        read_table(spark, data_dir, "image_files"), RUN_TIME, require_pictures=True
    )
    return _read_stored_images(job)


def image_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest and return its stored report: file and byte counts by outcome for all source files."""
    job = ImageIngest(Warehouse.scratch(spark))
    job.rebuild(read_table(spark, data_dir, "image_files"), RUN_TIME)
    return job.warehouse.read(f"{job.metadata}.reports").select(
        "outcome", "n_files", "n_bytes"
    )


def image_ingest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full loads on two consecutive days and return the state of both sinks.

    Each run appends to the metadata log and overwrites the collection.
    """
    job = create_job_with_existing_sinks(spark, data_dir)
    files = read_table(spark, data_dir, "image_files")
    for run_time in (RUN_TIME - timedelta(days=1), RUN_TIME):
        job.rebuild(files.filter(col("modification_time") <= run_time), run_time)
    return read_sink_states(job, job.warehouse.snapshot()).select(
        "path", "n_logged", "last_processed_at", "n_vectors"
    )


def image_ingest_incremental(
    spark: SparkSession, data_dir: str, encoder: Encoder = DATASET_ENCODER
) -> DataFrame:
    """Run an incremental load and return the action taken for each path with a vector before or after the run.

    ``encoder`` is the encoder that produced the stored vectors. With the default placeholder this is only a dry run.
    """
    job = create_job_with_existing_sinks(spark, data_dir, encoder=encoder)
    before = read_sink_states(job, job.warehouse.snapshot())
    job.refresh(read_table(spark, data_dir, "image_files"), RUN_TIME)
    states = union_with_label(
        {"before": before, "after": read_sink_states(job, job.warehouse.snapshot())},
        "phase",
    )
    counts = states.groupBy("path").agg(
        *[
            F.sum(when(col("phase") == phase, col(count_col)).otherwise(0)).alias(
                f"{count_col}_{phase}"
            )
            for phase in ("before", "after")
            for count_col in ("n_vectors", "n_logged")
        ]
    )
    had_vector = col("n_vectors_before") > 0
    has_vector = col("n_vectors_after") > 0
    action = (
        when(~had_vector, "added")
        .when(~has_vector, "removed")
        .when(col("n_logged_after") > col("n_logged_before"), "replaced")
        .otherwise("kept")
    )
    changes = counts.filter(had_vector | has_vector).select(
        "path", action, "n_vectors_after", "n_logged_after"
    )
    return changes.toDF("path", "action", "n_vectors", "n_logged")


def embed_in_shared_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed images and passages in a shared space trained on alt text, returning the vectors and encoder name."""
    revisions, files, passages = read_tables(
        spark, data_dir, "articles", "image_files", "passages"
    )
    warehouse = Warehouse.scratch(spark)
    model_dir = new_scratch_path(spark, "model")
    learn_shared_space(revisions, files, model_dir)
    encoder = SharedSpaceEncoder.read(spark, model_dir)
    log_counts("embedding", embed_corpus(warehouse, "corpus", files, passages, encoder))
    return warehouse.read("corpus").select(
        *SOURCE_KEY, "vector", lit(encoder.name).alias("encoder")
    )


def image_sink_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source files, metadata log and vector collection by image path."""
    return image_audit.reconcile(
        *read_tables(spark, data_dir, "image_files", "image_metadata", "image_vectors")
    )


def image_metadata_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the metadata log into a separate table with one row per image, leaving the log unchanged."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "image_history",
        image_audit.summarize_log_by_path(
            read_table(spark, data_dir, "image_metadata")
        ),
    )
    return warehouse.read("image_history")


def image_metadata_runs(
    spark: SparkSession, data_dir: str, table: CatalogTable | None = None
) -> DataFrame:
    """Count the paths logged, added and removed in each run recorded in a catalog table.

    ``table`` defaults to a scratch table over the dataset's metadata log.
    """
    if table is None:
        table = CatalogTable.scratch(spark, "image_metadata")
        schema = read_table(spark, data_dir, "image_metadata").schema
        table.create_if_absent(
            spark, schema, get_table_path(data_dir, "image_metadata")
        )
    return image_audit.summarize_runs(table.read(spark))


def _read_stored_images(job: ImageIngest) -> DataFrame:
    metadata = job.catalog_table.read(job.warehouse.spark)
    images = job.warehouse.read(job.collection).join(metadata, "path")
    return images.select(
        "path", "id", "vector", array_size("vector").alias("dim"), "processed_at"
    )
