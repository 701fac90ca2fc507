"""Fine-tuning jobs: export synthetic training triples and fine-tune the query encoder on synthetic pairs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from pictolex.learning.contrastive import EPOCHS, TuningResult, tune_projection
from pictolex.learning.linear_map import LinearMap
from pictolex.models.base import Encoder
from pictolex.models.encoders import ProjectedEncoder
from pictolex.operators.inference import embed_texts
from pictolex.operators.joins import lookup_join, filter_by_keys
from pictolex.operators.pictures import embed_files
from pictolex.operators.rag import synthetic
from pictolex.operators.rag.synthetic import SPLITS, QuestionWriter, template_writer
from pictolex.operators.text.pages import latest_pages
from pictolex.runtime import materialize, spread, repartition_by_key
from pictolex.sources.warehouse import PARTITION, Counts, Snapshot, Warehouse

_METRICS_SCHEMA = pa.schema(
    {"split": pa.string(), "n_pairs": pa.int64()}
    | dict.fromkeys(
        ["loss_before", "loss_after", "accuracy_before", "accuracy_after"], pa.float64()
    )
)


def export_training_set(
    warehouse: Warehouse,
    name: str,
    passages: DataFrame,
    revisions: DataFrame,
    writer: QuestionWriter = template_writer,
) -> Counts:
    """Overwrite the table ``name`` with one triple per eligible passage, partitioned by split; return split counts.

    Splits are assigned per article and negatives are drawn from the same split to prevent data leakage.
    """
    pairs = synthetic.text_pairs(spread(passages), latest_pages(revisions), writer)
    triples = synthetic.training_triples(pairs, passages)
    with warehouse.transaction() as transaction:
        transaction.create(name, triples.schema, partitions=list(SPLITS))
        transaction.append(
            name,
            triples.withColumn(PARTITION, col("split")).hint("rebalance", PARTITION),
        )
    return dict.fromkeys(SPLITS, 0) | dict(
        warehouse.read(name).groupBy(PARTITION).count().collect()
    )


def build_passage_examples(
    passages: DataFrame,
    pages: DataFrame,
    encoder: Encoder,
    writer: QuestionWriter = template_writer,
) -> DataFrame:
    """Return ``(split, target, query, vector)`` rows pairing a synthetic question with its passage's embedding."""
    pairs = synthetic.text_pairs(
        passages.select("id", "article_id", "text"), pages, writer
    )
    examples = pairs.select(
        synthetic.assign_split("article_id"),
        xxhash64("text").alias("target"),
        "query",
        "text",
    )
    return embed_texts(
        repartition_by_key(examples.distinct(), "target"),
        ["split", "target", "query"],
        encoder,
    )


def build_image_examples(
    files: DataFrame, pages: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return ``(split, target, query, vector)`` rows pairing each caption with its image's embedding.

    Splits are assigned by image content, so duplicates of a held-out image cannot leak into the training set.
    """
    captions = materialize(synthetic.extract_captions(pages).select("path", "query"))
    images = embed_files(filter_by_keys(files, captions, ["path"]), encoder).filter(
        col("reason").isNull()
    )
    targets = images.select("path", xxhash64("vector").alias("target"), "vector")
    pairs = lookup_join(captions, targets, ["path"], "inner")
    return pairs.select(
        synthetic.assign_split("target"), "target", "query", "vector"
    ).distinct()


def tune_encoder(
    warehouse: Warehouse,
    name: str,
    examples: DataFrame,
    encoder: Encoder,
    target_encoder: Encoder,
    epochs: int = EPOCHS,
) -> Counts:
    """Train a projection on the text ``encoder`` that maps each query to its vector from ``target_encoder``.

    Writes the projection to the table ``name`` and per-split metrics before and after tuning to ``<name>.quality``.
    Only query embeddings change, so existing collections do not need to be re-embedded.
    """
    targets = examples.filter(col("vector").isNotNull()).withColumnRenamed(
        "vector", "target_vector"
    )
    targets = targets.withColumn("pair", xxhash64("query", "target"))
    embedded = embed_texts(
        targets, ["split", "pair", "target", "target_vector"], encoder, col("query")
    )
    pairs = (
        embedded.filter(col("vector").isNotNull())
        .withColumnRenamed("vector", "query_vector")
        .drop("error")
    )
    result = tune_projection(pairs, encoder.dim, target_encoder.dim, epochs)
    with warehouse.transaction() as transaction:
        properties = {"encoder": encoder.name, "space": target_encoder.name}
        transaction.replace(
            name, result.projection.to_frame(warehouse.spark), properties=properties
        )
        transaction.replace(
            f"{name}.quality",
            warehouse.spark.createDataFrame(_build_metrics_table(result)).coalesce(1),
        )
    return {split: metrics.n_pairs for split, metrics in result.after.items()}


def load_tuned_encoder(
    snapshot: Snapshot, name: str, encoder: Encoder
) -> ProjectedEncoder:
    """Load the query encoder that ``tune_encoder`` trained on top of ``encoder``."""
    properties = snapshot.table(name).properties
    if properties["encoder"] != encoder.name:
        raise ValueError(
            f"{name!r} was tuned on top of {properties['encoder']!r}, not {encoder.name!r}"
        )
    return ProjectedEncoder.of(
        encoder, LinearMap.from_frame(snapshot.read(name)).matrix, properties["space"]
    )


def _build_metrics_table(result: TuningResult) -> pa.Table:
    rows = [
        (
            split,
            baseline.n_pairs,
            baseline.loss,
            result.after[split].loss,
            baseline.accuracy,
            result.after[split].accuracy,
        )
        for split, baseline in result.before.items()
    ]
    return pa.Table.from_pylist(
        [dict(zip(_METRICS_SCHEMA.names, row)) for row in rows], _METRICS_SCHEMA
    )
