"""Shared helpers for the built-in queries: a fixed run timestamp and warehouse initialisation."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pictolex.collection.spec import PASSAGES_SPEC, Index
from pictolex.collection.store import (
    add_rows,
    register_parquet_collection,
    create_collection,
)
from pictolex.collection.text_index import build_text_index
from pictolex.functions.vectors import Metric, norm
from pictolex.jobs.articles import ArticleIngest
from pictolex.jobs.images import ImageIngest
from pictolex.models.base import Encoder
from pictolex.models.encoders import PlaceholderEncoder
from pictolex.operators.image_audit import get_path_states
from pictolex.operators.rag.retrieval import hybrid_lists, index_for_questions
from pictolex.operators.vector.ivf import DEFAULT_CELLS
from pictolex.sources.tables import read_table, get_table_path
from pictolex.sources.warehouse import Counts, Snapshot, Warehouse

logger = logging.getLogger("pictolex.plans")

# Jobs take the run timestamp as an argument instead of reading the system clock, so reruns are deterministic.
RUN_TIME = datetime(2026, 4, 2, tzinfo=UTC)

TEXT_INDEX = "passage_terms"
COSINE_IVF_INDEX = Index(Metric.COSINE, DEFAULT_CELLS)
# The model that produced the image embeddings is not shipped with the dataset.
DATASET_ENCODER = PlaceholderEncoder("the-datasets-model")


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def create_passage_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the dataset's passages registered as the 'passages' collection."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        register_parquet_collection(
            transaction, "passages", PASSAGES_SPEC, get_table_path(data_dir, "passages")
        )
    return warehouse


def create_partitioned_passage_warehouse(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    """Create a scratch warehouse with the dataset's passages partitioned by language."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        create_collection(
            transaction, "passages", replace(PASSAGES_SPEC, partition_key="lang")
        )
        add_rows(transaction, "passages", read_table(spark, data_dir, "passages"))
    return warehouse


def read_stored_passages(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Read columns from the text collection; 'norm' computes the vector's L2 norm as an integrity check."""
    select_exprs = [
        norm("vector").alias(name) if name == "norm" else name for name in columns
    ]
    return warehouse.read("passages").select(*select_exprs)


def create_text_index_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with a full-text index of the dataset's passages."""
    warehouse = Warehouse.scratch(spark)
    passages, stop_words = read_tables(spark, data_dir, "passages", "stop_words")
    with warehouse.transaction() as transaction:
        log_counts(
            "text index",
            build_text_index(transaction, TEXT_INDEX, passages, stop_words),
        )
    return warehouse


def retrieve_candidates(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Retrieve exact vector and full-text search candidates for each question, without a persisted index."""
    inputs = read_tables(spark, data_dir, "questions", "passages", "stop_words")
    return hybrid_lists(*inputs, index_for_questions(*inputs))


def run_article_ingest(spark: SparkSession, data_dir: str) -> ArticleIngest:
    """Ingest all of the dataset's articles into a scratch warehouse and return the job."""
    job = ArticleIngest(Warehouse.scratch(spark))
    log_counts(
        "article ingest", job.rebuild(read_table(spark, data_dir, "articles"), RUN_TIME)
    )
    return job


def create_job_with_existing_sinks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    encoder: Encoder = DATASET_ENCODER,
) -> ImageIngest:
    """Create an image ingest job with sinks seeded from the dataset's ``image_metadata`` and ``image_vectors``.

    ``encoder`` is the encoder that produced the existing vectors.
    """
    job = ImageIngest(warehouse or Warehouse.scratch(spark), encoder)
    sink_paths = get_table_path(data_dir, "image_metadata"), get_table_path(
        data_dir, "image_vectors"
    )
    job.adopt(*sink_paths, encoder.name, index_now=False)
    return job


def read_sink_states(job: ImageIngest, snapshot: Snapshot) -> DataFrame:
    """Return the state of each path in the metadata and vector sinks as of ``snapshot``."""
    return get_path_states(
        None, snapshot.read(job.metadata), snapshot.read(job.collection)
    )


def log_counts(step: str, counts: Counts) -> None:
    """Log the counts that a job returned."""
    logger.info(
        "%s: %s", step, ", ".join(f"{name} {count}" for name, count in counts.items())
    )
