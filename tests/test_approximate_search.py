"""Tests that approximate search returns exact scores and complete top-k lists with high recall."""

import json
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from pictolex.operators.vector import sweep
from pictolex.operators.vector.ivf import InvertedFile
from pictolex.operators.vector.quantize import Quantizer
from pictolex.operators.vector.search import Search
from pictolex.plans import indexes
from tests.brute_force import (
    GroundTruth,
    make_clustered_points,
    cosine_similarities,
    euclidean_distances,
    load_vectors,
    build_query_log_ground_truth,
    l2_normalize,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

DIM = 8


def build_question_ground_truth(data_dir, table_name, vector_col):
    (questions, query_vectors), (corpus, corpus_vectors) = load_vectors(
        data_dir, "questions", vector_col
    ), load_vectors(data_dir, table_name)
    return GroundTruth(
        questions["question_id"],
        corpus["id"],
        cosine_similarities(query_vectors, corpus_vectors),
        10,
    )


def test_ivf_search_pushes_down_cell_filter_and_has_high_recall(spark, data_dir):
    hits = indexes.ivf_search(spark, data_dir).drop("path")
    assert re.search(
        r"FileScan parquet.*PushedFilters: \[[^\]]*In\(cell", get_physical_plan(hits)
    )
    assert (
        build_question_ground_truth(data_dir, "image_vectors", "image_vector").recall(
            hits
        )
        >= 0.9
    )


def test_filtered_search_on_stored_index_has_high_recall(spark, data_dir):
    def is_high_quality(meta):
        try:
            return json.loads(meta)["quality"] in ("good", "featured")
        except (KeyError, TypeError, ValueError):
            return False

    hits = indexes.ivf_search_filtered(spark, data_dir)
    ground_truth = build_question_ground_truth(data_dir, "passages", "text_vector")
    ground_truth.closeness[
        :, ~load_vectors(data_dir, "passages")[0]["meta"].map(is_high_quality)
    ] = -np.inf
    assert ground_truth.recall(hits) >= 0.9


def test_ivf_l2_search_has_high_recall(spark, data_dir):
    questions, query_vectors = load_vectors(
        data_dir, "questions", "image_vector", zeros=True
    )
    images, image_vectors = load_vectors(data_dir, "image_vectors", zeros=True)
    hits = indexes.ivf_search_l2(spark, data_dir).withColumn(
        "distance", -col("distance")
    )
    assert (
        GroundTruth(
            questions["question_id"],
            images["id"],
            -euclidean_distances(query_vectors, image_vectors),
            10,
        ).recall(hits)
        >= 0.9
    )


def test_recall_and_scan_cost_increase_with_nprobe(spark, data_dir):
    curve = (
        indexes.ivf_recall_curve(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("nprobe")
        .sort_index()
    )
    assert list(curve.index) == list(indexes.PROBE_SETTINGS)
    assert (
        curve["n_exact"]
        == 10 * len(load_vectors(data_dir, "questions", "text_vector")[0])
    ).all()
    assert (
        curve["recall"].is_monotonic_increasing
        and curve["scanned_share"].is_monotonic_increasing
    )
    assert curve.loc[16, "recall"] >= 0.9 and curve.loc[16, "scanned_share"] < 0.5
    assert curve.loc[128, "recall"] == curve.loc[128, "scanned_share"] == 1


def test_quantized_search_with_refinement_has_high_recall(
    spark, data_dir, either_strategy
):
    hits = indexes.search_quantized_refine(spark, data_dir)
    assert (
        build_question_ground_truth(data_dir, "passages", "text_vector").recall(hits)
        >= 0.98
    )


def test_quantization_error_is_at_most_half_a_step(spark):
    vectors = np.column_stack([make_clustered_points(200, DIM - 1), np.full(200, 3.0)])
    df = make_df(
        spark, "id int, vector array<float>", list(enumerate(vectors.tolist()))
    )
    quantizer = Quantizer.from_frame(Quantizer.fit(df, DIM).to_frame(spark))
    decoded_df = df.select(
        "id", quantizer.decode(quantizer.encode("vector")).alias("vector")
    )
    errors = np.abs(
        np.array([values for _, values in collect_sorted_tuples(decoded_df)]) - vectors
    )
    assert (errors <= np.ptp(vectors, axis=0) / 510 + 1e-6).all()


def test_batch_search_has_high_recall_on_query_log(spark, data_dir):
    assert (
        build_query_log_ground_truth(data_dir).recall(
            indexes.search_batch_approximate(spark, data_dir)
        )
        >= 0.9
    )


def test_related_images_exclude_same_path(spark, data_dir):
    images, vectors = load_vectors(data_dir, "image_vectors")
    paths = images["path"].to_numpy()
    similarities = np.where(
        paths[:, None] != paths, cosine_similarities(vectors, vectors), -np.inf
    )
    assert (
        GroundTruth(images["id"], images["id"], similarities, 5).recall(
            indexes.related_images(spark, data_dir)
        )
        >= 0.9
    )


def test_article_illustrations_use_mean_of_normalized_passage_vectors(spark, data_dir):
    passages, passage_vectors = load_vectors(data_dir, "passages")
    images, image_vectors = load_vectors(data_dir, "image_vectors")
    indices_by_article = passages.groupby("article_id").indices
    centroids = np.stack(
        [
            l2_normalize(passage_vectors[indices]).mean(axis=0)
            for indices in indices_by_article.values()
        ]
    )
    hits = indexes.article_illustrations(spark, data_dir).drop("path")
    assert (
        GroundTruth(
            list(indices_by_article),
            images["id"],
            cosine_similarities(centroids, image_vectors),
            3,
        ).recall(hits)
        >= 0.9
    )


def test_bulk_search_returns_same_hits_without_shuffling_index(spark, monkeypatch):
    monkeypatch.setattr(sweep, "MAX_TILE_VALUES", 128 * DIM)
    corpus = make_df(
        spark,
        "id int, vector array<float>",
        list(enumerate(make_clustered_points(300, DIM).tolist())),
    )
    queries = corpus.withColumnRenamed("id", "query_id")
    search_spec = Search(5, dim=DIM)
    index = InvertedFile.build(corpus, search_spec, n_cells=32)
    expected = index.search(queries, search_spec, probes=3).toArrow()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        hits = index.search(queries, search_spec, probes=3)
        plan = get_physical_plan(hits)
        assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
            "Partial"
        ) < plan.index("InArrow")
        assert_same_rows(hits.toArrow(), expected)
