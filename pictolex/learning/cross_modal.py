"""Align text embeddings with image embeddings, using articles and their images as training pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from pictolex.functions.vectors import cosine, is_usable
from pictolex.learning.linear_map import fit_alignment
from pictolex.operators.joins import lookup_join
from pictolex.operators.rag.synthetic import assign_split
from pictolex.operators.ranking import top_k_per_group
from pictolex.operators.text.pages import page_images
from pictolex.operators.vector.sums import mean_directions
from pictolex.runtime import materialize, spread
from pictolex.sources.warehouse import Warehouse


def build_text_image_pairs(
    pages: DataFrame, passages: DataFrame, images: DataFrame
) -> DataFrame:
    """Return ``(article_id, path, split, text_vector, image_vector)`` per article-image pair that has both vectors."""
    image_refs = spread(page_images(pages).select("article_id", "path").distinct())
    deduplicated = top_k_per_group(
        images.filter(is_usable("vector")), 1, ["path"], ["id"]
    )
    article_images = lookup_join(
        image_refs,
        deduplicated.select("path", col("vector").alias("image_vector")),
        ["path"],
        "inner",
    )
    article_vectors = mean_directions(passages, "article_id").withColumnRenamed(
        "vector", "text_vector"
    )
    return lookup_join(article_images, article_vectors, ["article_id"], "inner").select(
        "*", assign_split("article_id")
    )


def train_cross_modal_adapter(
    warehouse: Warehouse, name: str, pairs: DataFrame
) -> DataFrame:
    """Fit a linear map from text to image vectors on the 'train' split of ``build_text_image_pairs``.

    Writes the matrix to the table ``name`` and the mean scores per split to ``<name>.quality``. Returns each
    pair's cosine similarity before and after alignment.
    """
    pairs = materialize(pairs)
    adapter = fit_alignment(
        pairs.filter(col("split") == "train"), "text_vector", "image_vector"
    )
    before = cosine("text_vector", "image_vector")
    after = cosine(adapter.apply("text_vector"), "image_vector")
    scored = materialize(
        pairs.select(
            "article_id",
            "path",
            "split",
            before.alias("score_before"),
            after.alias("score_after"),
        )
    )
    metrics = scored.groupBy("split").agg(
        count("*").alias("n_pairs"),
        avg("score_before").alias("mean_before"),
        avg("score_after").alias("mean_after"),
    )
    with warehouse.transaction() as transaction:
        transaction.replace(name, adapter.to_frame(warehouse.spark))
        transaction.replace(f"{name}.quality", metrics)
    return scored
