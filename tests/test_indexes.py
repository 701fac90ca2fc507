"""Tests for training and extending IVF indexes and for clustering a collection."""

import numpy as np
import pytest

from pictolex.collection.clustering import cluster
from pictolex.collection.spec import Index
from pictolex.collection.upkeep import rebuild_index
from pictolex.functions.vectors import Metric
from pictolex.operators.vector.kmeans import seed_cells, train_cells
from pictolex.plans import collections, indexes
from tests.brute_force import (
    make_clustered_points,
    cosine_similarities,
    load_vectors,
    l2_normalize,
)
from tests.support import make_df, load_table, collect_sorted_tuples

DIM = 8


def make_vector_df(spark, vectors, first_id=0):
    return make_df(
        spark, "id bigint, vector array<float>", list(enumerate(vectors, first_id))
    )


def count_by_nearest_centroid(centroids, vectors):
    return np.bincount(
        cosine_similarities(vectors, centroids).argmax(axis=1), minlength=len(centroids)
    )


def assert_trained(centroids, cell_sizes, vectors, n_cells=128):
    points = l2_normalize(vectors)
    assert len(centroids) == min(n_cells, len(np.unique(points.round(9), axis=0)))
    np.testing.assert_allclose(np.linalg.norm(centroids, axis=1), 1)
    np.testing.assert_array_equal(
        cell_sizes, count_by_nearest_centroid(centroids, vectors)
    )
    assert np.mean(cell_sizes == 0) <= 0.1
    similarities = points @ centroids.T
    sums = np.zeros_like(centroids)
    np.add.at(sums, similarities.argmax(axis=1), points)
    cost = 1 - similarities.max(axis=1).mean()
    cost_after_update = 1 - np.linalg.norm(sums, axis=1).sum() / len(points)
    assert cost - cost_after_update <= 0.05 * cost + 1e-6


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def fit_kmeans_labels(points, n_clusters):
    labels = np.random.default_rng(0).integers(n_clusters, size=len(points))
    for _ in range(100):
        centroids = np.stack(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
        labels = (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
    return labels


def assert_cluster_sizes_bounded(labels):
    sizes = np.bincount(labels)
    assert len(sizes) >= min(16, len(labels))
    assert 0.01 * sizes.mean() <= sizes.min() and sizes.max() <= 10 * sizes.mean()


def test_ivf_index_build_trains_on_image_vectors(spark, data_dir):
    cells = (
        indexes.ivf_index_build(spark, data_dir).toArrow().sort_by("cell").to_pandas()
    )
    assert list(cells["cell"]) == list(range(len(cells)))
    assert_trained(
        np.stack(cells["centroid"]),
        cells["n_rows"],
        load_vectors(data_dir, "image_vectors")[1],
    )


def test_ivf_index_extend_assigns_new_passages_to_existing_cells(spark, data_dir):
    passages, vectors = load_vectors(data_dir, "passages")
    is_old = (passages["processed_at"] < indexes.INDEX_TRAINED_AT).to_numpy()
    cells = (
        indexes.ivf_index_extend(spark, data_dir).toArrow().sort_by("cell").to_pandas()
    )
    assert_trained(np.stack(cells["centroid"]), cells["n_old"], vectors[is_old])
    np.testing.assert_array_equal(
        cells["n_new"],
        count_by_nearest_centroid(np.stack(cells["centroid"]), vectors[~is_old]),
    )


@pytest.mark.parametrize("n_rare", [0, 3, 60])
def test_training_finds_rare_directions_among_duplicates_and_zero_vectors(
    spark, n_rare
):
    points = make_clustered_points(1 + n_rare, DIM)
    vectors = np.concatenate(
        [points[:1] * 2.0 ** (np.arange(3000) % 5)[:, None], points[1:]]
    )
    df = make_vector_df(spark, [*vectors.tolist(), *[[0.0] * DIM] * 3000, None])
    cells, cell_sizes = train_cells(df, df.count(), 8, Metric.COSINE, DIM)
    assert_trained(cells.centroids, cell_sizes, vectors, n_cells=8)


@pytest.mark.parametrize("spread", [0.0, 0.001])
def test_distributed_seeding_splits_dense_cluster_of_near_duplicates(spark, spread):
    dense_cluster = 1 + spread * np.random.default_rng(0).normal(size=(12_000, DIM))
    vectors = np.concatenate([dense_cluster, make_clustered_points(12_000, DIM)])
    cells = seed_cells(
        make_vector_df(spark, [*vectors.tolist(), None]),
        len(vectors),
        400,
        Metric.COSINE,
        DIM,
    )
    cell_sizes = np.sort(count_by_nearest_centroid(cells.centroids, vectors))
    assert 180 <= len(cells) <= 400 and cell_sizes[0] > 0
    assert cell_sizes[-1 if spread else -2] < 300


def test_cluster_layout_produces_compact_clusters_of_bounded_size(spark, data_dir):
    passages, vectors = load_vectors(data_dir, "passages")
    layout = (
        collections.collection_cluster_layout(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("id")["cluster"]
    )
    assert sorted(layout.index) == sorted(load_table(data_dir, "passages")["id"])
    assert (layout.drop(passages["id"]) == -1).all()
    labels = layout[passages["id"]].to_numpy()
    points = l2_normalize(vectors)
    assert_cluster_sizes_bounded(labels)
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= 1.1 * within_cluster_sum_of_squares(points, fit_kmeans_labels(points, 16))
