"""Approximate vector search: inverted-file (IVF) indexes, scalar quantization and k-NN joins."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from pictolex.collection.reader import Collection
from pictolex.collection.spec import CollectionSpec, Field, Index
from pictolex.collection.store import add_rows, create_collection
from pictolex.collection.upkeep import extend_index, rebuild_index
from pictolex.functions.dynamic import string_field
from pictolex.functions.vectors import DIMENSION, Metric, is_usable
from pictolex.operators.rag.retrieval import (
    QUESTION_KEY,
    by_image,
    by_text,
    question_search,
)
from pictolex.operators.vector.approximate import (
    approximate_search,
    approximate_self_search,
)
from pictolex.operators.vector.ivf import DEFAULT_CELLS, DEFAULT_PROBES, InvertedFile
from pictolex.operators.vector.quantize import Quantizer, refined_search
from pictolex.operators.vector.recall import recall_curve
from pictolex.operators.vector.requests import LOGGED_SEARCH, distinct_queries
from pictolex.operators.vector.search import Search
from pictolex.operators.vector.sums import mean_directions
from pictolex.plans.common import (
    COSINE_IVF_INDEX,
    create_job_with_existing_sinks,
    create_passage_warehouse,
    read_tables,
    log_counts,
)
from pictolex.sources.tables import read_table
from pictolex.sources.warehouse import Warehouse

INDEX_TRAINED_AT = datetime(2026, 3, 1, tzinfo=UTC)
PROBE_SETTINGS = (1, 2, 4, 8, 16, 32, 64, 128)


def ivf_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 128-cell IVF index on the image collection and return each cell's centroid and vector count."""
    return _count_rows_per_cell(
        _create_indexed_image_collection(spark, data_dir, COSINE_IVF_INDEX),
        n_rows=lit(True),
    )


def ivf_index_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an IVF index on older passages, append newer ones without retraining, and return per-cell counts."""
    passages = read_table(spark, data_dir, "passages").select(
        "id", "vector", "processed_at"
    )
    is_old = (col("processed_at") < INDEX_TRAINED_AT).eqNullSafe(True)
    old_rows = passages.filter(is_old)
    new_rows = passages.filter(~is_old)
    spec = CollectionSpec(
        (Field.vector(DIMENSION), Field("processed_at", "timestamp")),
        COSINE_IVF_INDEX,
        dynamic=False,
    )
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        create_collection(transaction, "passage_index", spec)
        n_old = add_rows(
            transaction,
            "passage_index",
            old_rows.filter(is_usable("vector")),
            old_rows.count(),
        ).result()
    if n_old:
        with warehouse.transaction() as transaction:
            log_counts(
                "extend",
                extend_index(
                    transaction, "passage_index", new_rows.filter(is_usable("vector"))
                ),
            )
    return _count_rows_per_cell(
        Collection(warehouse.snapshot(), "passage_index"), n_old=is_old, n_new=~is_old
    )


def ivf_search(
    spark: SparkSession, data_dir: str, probes: int = DEFAULT_PROBES
) -> DataFrame:
    """Return the top 10 images for each question's image, probing the nearest 16 of 128 IVF cells by default."""
    questions = by_image(read_table(spark, data_dir, "questions"))
    return _create_indexed_image_collection(spark, data_dir, COSINE_IVF_INDEX).search(
        questions, question_search(carry=["path"]), probes
    )


def ivf_search_l2(
    spark: SparkSession, data_dir: str, probes: int = DEFAULT_PROBES
) -> DataFrame:
    """Run the same search as ``ivf_search`` using Euclidean (L2) distance."""
    collection = _create_indexed_image_collection(
        spark, data_dir, Index(Metric.L2, DEFAULT_CELLS)
    )
    hits = collection.search(
        by_image(read_table(spark, data_dir, "questions")), question_search(), probes
    )
    return hits.select(QUESTION_KEY, "rank", "id", col("score").alias("distance"))


def ivf_search_filtered(
    spark: SparkSession, data_dir: str, probes: int = DEFAULT_PROBES
) -> DataFrame:
    """Return the top 10 'good' or 'featured' passages per question from the probed cells of a stored IVF index."""
    warehouse = create_passage_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        log_counts("index", rebuild_index(transaction, "passages", COSINE_IVF_INDEX))
    questions = by_text(read_table(spark, data_dir, "questions"))
    quality_filter = string_field("meta", "quality").isin("good", "featured")
    return Collection(warehouse.snapshot(), "passages").search(
        questions, question_search(), probes, where=quality_filter
    )


def ivf_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure passage search recall and scan cost at each probe count, for tuning the number of probes."""
    questions, passages = read_tables(spark, data_dir, "questions", "passages")
    search = question_search()
    index = InvertedFile.build(passages.select("id", "vector"), search)
    return recall_curve(index, by_text(questions), search, PROBE_SETTINGS)


def vector_quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each usable passage vector to one byte per dimension."""
    return _create_quantized_passage_warehouse(spark, data_dir).read("codes")


def search_quantized_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve 45 passages per question using quantized vectors, rescore at full precision and return the top 10."""
    questions, passages = read_tables(spark, data_dir, "questions", "passages")
    warehouse = _create_quantized_passage_warehouse(spark, data_dir)
    quantizer = Quantizer.from_frame(warehouse.read("codes.ranges"))
    return refined_search(
        by_text(questions),
        warehouse.read("codes"),
        passages,
        quantizer,
        question_search(),
    )


def search_batch_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate search for each logged query, using its own top-k and language filter."""
    query_log, passages = read_tables(spark, data_dir, "search_queries", "passages")
    return approximate_search(distinct_queries(query_log), passages, LOGGED_SEARCH)


def related_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5 approximate nearest neighbours for each stored image, excluding those with the same path."""
    images = read_table(spark, data_dir, "image_vectors")
    search = Search(5, query_key=("id",), key=("neighbor_id",), different=("path",))
    return approximate_self_search(
        images.withColumnRenamed("id", "neighbor_id"), search
    )


def article_illustrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 images per article, using the mean direction of its passage vectors as the query."""
    passages, images = read_tables(spark, data_dir, "passages", "image_vectors")
    search = Search(3, query_key=("article_id",), carry=("path",))
    return approximate_search(mean_directions(passages, "article_id"), images, search)


def _create_indexed_image_collection(
    spark: SparkSession, data_dir: str, index: Index
) -> Collection:
    job = create_job_with_existing_sinks(spark, data_dir)
    with job.warehouse.transaction() as transaction:
        log_counts("index", rebuild_index(transaction, job.collection, index))
    return Collection(job.warehouse.snapshot(), job.collection)


def _create_quantized_passage_warehouse(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    usable_passages = read_table(spark, data_dir, "passages").filter(
        is_usable("vector")
    )
    quantizer = Quantizer.fit(usable_passages)
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        transaction.replace(
            "codes",
            usable_passages.select("id", quantizer.encode("vector").alias("codes")),
        )
        transaction.replace("codes.ranges", quantizer.to_frame(spark).coalesce(1))
    return warehouse


def _count_rows_per_cell(collection: Collection, **conditions: Column) -> DataFrame:
    """Return each IVF cell with its centroid and a count of matching rows for each named condition."""
    counts = collection.rows.groupBy("cell").agg(
        *[count_if(cond).alias(name) for name, cond in conditions.items()]
    )
    return collection.centroids().join(counts, "cell", "left").fillna(0)
