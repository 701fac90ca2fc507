"""Train and save a shared text-image embedding space from pages and their images, and embed pairs with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pictolex.learning.shared_space import build_caption_pairs, train_shared_space
from pictolex.models.shared_space import SharedSpaceEncoder
from pictolex.operators.inference import embed_images, embed_texts
from pictolex.operators.joins import lookup_join, filter_by_keys
from pictolex.operators.text.pages import latest_pages
from pictolex.runtime import spread


def learn_shared_space(
    revisions: DataFrame, files: DataFrame, model_dir: str
) -> DataFrame:
    """Train and save both encoders; return ``(path, alt, split)`` for all pairs, including held-out ones."""
    pairs = build_caption_pairs(latest_pages(revisions), files)
    train_shared_space(pairs).save(files.sparkSession, model_dir)
    return pairs.select("path", "alt", "split")


def embed_pairs(pairs: DataFrame, files: DataFrame, model_dir: str) -> DataFrame:
    """Use the saved model to add each pair's ``text_vector`` (from its alt text) and ``image_vector``."""
    encoder = SharedSpaceEncoder.read(files.sparkSession, model_dir)
    texts = embed_texts(pairs, pairs.columns, encoder, col("alt")).withColumnRenamed(
        "vector", "text_vector"
    )
    images = embed_images(
        spread(filter_by_keys(files, pairs, ["path"])),
        ["path"],
        encoder,
        col("content"),
    )
    images = images.select("path", col("vector").alias("image_vector"))
    return lookup_join(texts.drop("error"), images, ["path"], "inner")
