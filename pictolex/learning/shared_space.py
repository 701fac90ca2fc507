"""Train a shared text-image embedding space from images and their alt texts, in two passes over all pairs.

The first pass runs PCA whitening on the images' colour features; the principal components span the space. The second
embeds each word as the mean of the images it describes, shrunk towards zero for rare words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, conv, count, inline, md5, substring, when

from pictolex.functions.matrices import to_matrix
from pictolex.models.shared_space import (
    PICTURE_FEATURES,
    TEXT_FEATURES,
    SharedSpaceEncoder,
    Tower,
)
from pictolex.operators.inference import embed_images
from pictolex.operators.joins import lookup_join, filter_by_keys
from pictolex.operators.pictures import filter_storable_paths
from pictolex.operators.text.pages import page_images
from pictolex.operators.vector.sums import tree_aggregate, sum_vectors
from pictolex.runtime import materialize, spread

# Hold out one in every N distinct images, by content digest, for testing.
TEST_EVERY = 5
N_COMPONENTS = 64
# Smoothing pseudo-count: each word gets half an observation as the entire caption of the mean image.
WORD_PRIOR = 0.5


def build_caption_pairs(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``(path, alt, split, digest, features)`` for each distinct alt text of a storable image in ``pages``.

    The train/test split is based on the content ``digest``, so duplicates of a test image cannot leak into training.
    """
    captions = materialize(
        page_images(pages).filter(col("alt") != "").select("path", "alt").distinct()
    )
    captioned_files = spread(
        filter_by_keys(filter_storable_paths(files), captions, ["path"])
    ).withColumn("digest", md5("content"))
    images = embed_images(
        captioned_files, ["path", "digest"], PICTURE_FEATURES, col("content")
    ).filter("decoded")
    is_test = conv(substring("digest", 1, 8), 16, 10).cast("bigint") % TEST_EVERY == 0
    split = when(is_test, "test").otherwise("train").alias("split")
    image_features = images.select(
        "path", split, "digest", col("vector").alias("features")
    )
    return materialize(
        lookup_join(captions, image_features, ["path"], "inner", row_key=["alt"])
    )


def train_shared_space(pairs: DataFrame) -> SharedSpaceEncoder:
    """Fit both towers on the 'train' split of ``build_caption_pairs``.

    Each digest has the same total weight, so an icon with thousands of alt texts counts no more than any other image.
    """
    train_df = pairs.filter(col("split") == "train")
    weights = train_df.groupBy("digest").agg((1 / count("*")).alias("weight"))
    weighted_pairs = materialize(
        lookup_join(train_df, weights, ["digest"], "inner", row_key=["path", "alt"])
    )
    image_tower = _picture_tower(weighted_pairs)
    return SharedSpaceEncoder.of(_text_tower(weighted_pairs, image_tower), image_tower)


def _picture_tower(pairs: DataFrame) -> Tower:
    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        design_matrix = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch["features"])]
        )
        return (design_matrix.T * batch["weight"].to_numpy()) @ design_matrix

    moments = tree_aggregate(
        pairs.select("weight", "features"),
        compute_moments,
        (1 + PICTURE_FEATURES.dim,) * 2,
    )
    moments = moments / (moments[0, 0] or 1.0)
    mean = moments[0, 1:]
    variances, components = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    # Add the mean variance to avoid amplifying low-variance components, which are mostly noise.
    projection = (
        components / np.sqrt(variances.clip(min=0) + max(variances.mean(), 1e-9))
    )[:, -N_COMPONENTS:]
    return Tower(projection, -mean @ projection)


def _text_tower(pairs: DataFrame, image_tower: Tower) -> Tower:
    def compute_weighted_embeddings(batch: pa.RecordBatch) -> np.ndarray:
        embeddings = (
            to_matrix(batch["features"]) @ image_tower.matrix + image_tower.offset
        )
        term_weights = batch["share"].to_numpy()
        return (
            np.column_stack([embeddings, term_weights])
            * (batch["weight"].to_numpy() * term_weights)[:, None]
        )

    word_features = inline(TEXT_FEATURES.sparse_vector(col("alt"))).alias(
        "slot", "share"
    )
    slot_sums = sum_vectors(
        pairs.select("weight", "features", word_features),
        "slot",
        compute_weighted_embeddings,
    ).toArrow()
    sums = np.zeros((TEXT_FEATURES.dim, N_COMPONENTS + 1))
    sums[slot_sums["slot"].to_numpy()] = to_matrix(slot_sums["vector"]).reshape(
        -1, N_COMPONENTS + 1
    )
    return Tower(sums[:, :-1] / (sums[:, -1:] + WORD_PRIOR), np.zeros(N_COMPONENTS))
