"""Embed images and passages with one multimodal model, so that a single search covers both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from pictolex.collection.spec import CollectionSpec, Field, Index
from pictolex.collection.store import add_rows, create_collection
from pictolex.functions.images import is_image_path
from pictolex.functions.text import has_token
from pictolex.models.base import Encoder
from pictolex.operators.inference import embed_texts
from pictolex.operators.keys import with_generated_ids
from pictolex.operators.pictures import embed_files
from pictolex.runtime import materialize_with_metrics, spread
from pictolex.sources.warehouse import Counts, Warehouse

# ``modality`` is 'image' or 'text'; ``source`` is the image path or the passage id.
SOURCE_KEY = ("modality", "source")


def embed_corpus(
    warehouse: Warehouse,
    name: str,
    files: DataFrame,
    passages: DataFrame,
    encoder: Encoder,
    index: Index = Index(),
) -> Counts:
    """Overwrite the collection ``name`` with an embedding of each image and of each passage's full text.

    Inputs that cannot be embedded are written to ``<name>.rejected_sources`` with the rejection reason.
    """
    embedded, metrics = materialize_with_metrics(
        _embed_corpus_images(files, encoder).unionByName(
            _embed_corpus_passages(passages, encoder)
        ),
        rejected=count("reason"),
    )
    accepted = with_generated_ids(embedded.filter(col("reason").isNull()), SOURCE_KEY)
    fields = (
        Field.vector(encoder.dim),
        *[Field(column, "string", nullable=False) for column in SOURCE_KEY],
    )
    with warehouse.transaction() as transaction:
        create_collection(
            transaction,
            name,
            CollectionSpec(fields, index, SOURCE_KEY, encoder=encoder.name),
        )
        transaction.log(
            f"{name}.rejected_sources",
            embedded.filter(col("reason").isNotNull()).drop("vector"),
        )
        inserted = add_rows(
            transaction, name, accepted, n_rows=metrics["n"] - metrics["rejected"]
        )
        return {"inserted": inserted.result(), "rejected": metrics["rejected"]}


def _embed_corpus_images(files: DataFrame, encoder: Encoder) -> DataFrame:
    embedded = embed_files(files.filter(is_image_path()), encoder)
    key_columns = lit("image").alias("modality"), col("path").alias("source")
    return embedded.select(*key_columns, "vector", "reason", "detail")


def _embed_corpus_passages(passages: DataFrame, encoder: Encoder) -> DataFrame:
    embedded = embed_texts(
        spread(passages), ["id"], encoder, when(has_token("text"), col("text"))
    )
    reason = when(col("error").isNotNull(), "no_vector").when(
        col("vector").isNull(), "no_token"
    )
    key_columns = lit("text").alias("modality"), col("id").cast("string").alias(
        "source"
    )
    return embedded.select(
        *key_columns, "vector", reason.alias("reason"), col("error").alias("detail")
    )
