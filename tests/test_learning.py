"""Tests for fine-tuning data and trained models, using NumPy reference implementations and held-out pairs."""

import hashlib
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from pictolex.jobs.finetuning import tune_encoder
from pictolex.learning.pairs import is_held_out
from pictolex.learning.reranker import train_reranker
from pictolex.learning.shared_space import train_shared_space
from pictolex.plans import articles_sql, training, training_sql
from tests.brute_force import (
    make_clustered_points,
    cosine_similarities,
    load_vectors,
    l2_normalize,
)
from tests.pictures import load_files, make_random_pixels
from tests.support import make_df, load_table, run_sql, settings, collect_sorted_tuples


def load_judged_pairs(data_dir):
    """Return labels and L2-normalized vectors for the judged pairs in which both vectors are valid."""
    questions, query_vectors = load_vectors(data_dir, "questions", "text_vector")
    passages, passage_vectors = load_vectors(data_dir, "passages")
    grades = (
        load_table(data_dir, "judgments")
        .groupby(["question_id", "passage_id"])["grade"]
        .max()
        .dropna()
    )
    return (
        (grades >= 2)
        .astype(int)
        .reset_index(name="label")
        .merge(
            pd.DataFrame(
                {
                    "question_id": questions["question_id"],
                    "asked": list(l2_normalize(query_vectors)),
                }
            )
        )
        .merge(
            pd.DataFrame(
                {
                    "passage_id": passages["id"],
                    "offered": list(l2_normalize(passage_vectors)),
                }
            )
        )
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def roc_auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    n_positives = labels.sum()
    return (ranks[labels == 1].mean() - (n_positives + 1) / 2) / (
        len(labels) - n_positives
    )


def contrastive_loss(query_vector, pairs):
    weights = np.exp(20 * np.stack(pairs["offered"]) @ query_vector)
    return -np.log(weights / weights.sum())[pairs["label"] == 1].mean()


@pytest.fixture
def made_up_pairs(spark):
    """Return synthetic pairs of 10 questions with 12 passages each, labeling the more similar half as relevant."""
    query_vectors = make_clustered_points(10, 512, 3)
    passage_vectors = make_clustered_points(12, 512, 3, seed=1)
    similarities = cosine_similarities(query_vectors, passage_vectors)
    rows = [
        (
            q,
            p,
            int(similarities[q, p] > np.median(similarities[q])),
            None,
            None,
            query_vectors[q].tolist(),
            "",
            "en",
            passage_vectors[p].tolist(),
        )
        for q, p in np.ndindex(similarities.shape)
    ]
    column_defs = [
        f"{prefix}text string, {prefix}lang string, {prefix}vector array<float>"
        for prefix in ("question_", "")
    ]
    return make_df(
        spark,
        ", ".join(["question_id bigint, id bigint, label int", *column_defs]),
        rows,
    )


def flip_held_out_labels(pairs_df):
    return pairs_df.withColumn(
        "label", when(is_held_out(), 1 - col("label")).otherwise(col("label"))
    )


def test_reranker_outperforms_baseline_on_held_out_questions(spark, data_dir):
    pairs = load_judged_pairs(data_dir)
    is_test = pairs["question_id"] % 5 == 0
    predictions = training.reranker_train(spark, data_dir).toArrow().to_pandas()
    held_out = pairs[is_test].merge(predictions)
    assert len(held_out) == len(predictions) == is_test.sum() >= 100
    labels = held_out["label"].to_numpy()
    probabilities = held_out["probability"].to_numpy()
    assert ((probabilities > 0) & (probabilities < 1)).all()
    assert log_loss(labels, probabilities) <= 0.95 * log_loss(
        labels, pairs.loc[~is_test, "label"].mean()
    )


def test_reranker_outperforms_cosine_similarity_with_enough_labels(
    spark, large_data_dir
):
    predictions = training.reranker_train(spark, large_data_dir).toArrow().to_pandas()
    held_out = load_judged_pairs(large_data_dir).merge(predictions)
    labels = held_out["label"].to_numpy()
    similarities = (np.stack(held_out["asked"]) * np.stack(held_out["offered"])).sum(
        axis=1
    )
    assert len(held_out) >= 1000
    assert roc_auc(labels, held_out["probability"].to_numpy()) > roc_auc(
        labels, similarities
    )


def test_query_adapter_loss_matches_reference_and_decreases_on_train_split(
    spark, data_dir
):
    pairs_by_question = {
        key: group
        for key, group in load_judged_pairs(data_dir).groupby("question_id")
        if group["label"].any()
    }
    result = training.query_adapter_train(spark, data_dir).toArrow().to_pandas()
    assert sorted(result["question_id"]) == sorted(pairs_by_question)
    np.testing.assert_allclose(np.linalg.norm(np.stack(result["adapted"]), axis=1), 1)
    for row in result.itertuples():
        pairs = pairs_by_question[row.question_id]
        assert row.split == ("test" if row.question_id % 5 == 0 else "train")
        assert row.loss_before == pytest.approx(
            contrastive_loss(pairs["asked"].iloc[0], pairs), abs=1e-9
        )
        assert row.loss_after == pytest.approx(
            contrastive_loss(row.adapted, pairs), abs=1e-9
        )
    train_result = result[result["split"] == "train"]
    assert train_result["loss_after"].mean() <= train_result["loss_before"].mean() - 0.1


def test_cross_modal_adapter_matches_ridge_regression(spark, data_dir):
    passages, passage_vectors = load_vectors(data_dir, "passages")
    images, image_vectors = load_vectors(data_dir, "image_vectors")
    indices_by_article = passages.groupby("article_id").indices
    article_vectors = {
        key: l2_normalize(l2_normalize(passage_vectors[indices]).mean(axis=0))
        for key, indices in indices_by_article.items()
    }
    target_vectors = {
        path: l2_normalize(image_vectors[index])
        for path, index in images.groupby("path")["id"].idxmin().items()
    }
    page_images = (
        run_sql(articles_sql.PAGE_IMAGES, data_dir)
        .to_pandas()[["article_id", "path"]]
        .drop_duplicates()
    )
    splits = (
        run_sql(training_sql.PASSAGE_SPLITS, data_dir)
        .to_pandas()[["article_id", "split"]]
        .drop_duplicates()
    )
    pairs = page_images[
        page_images["article_id"].isin(article_vectors)
        & page_images["path"].isin(target_vectors)
    ].merge(splits)

    result = training.cross_modal_adapter_train(spark, data_dir).toArrow().to_pandas()
    assert len(result) == len(pairs) == len(result.merge(pairs))
    text_matrix = np.stack(result["article_id"].map(article_vectors))
    image_matrix = np.stack(result["path"].map(target_vectors))
    is_train = (result["split"] == "train").to_numpy()
    weights = np.linalg.lstsq(
        np.vstack([text_matrix[is_train], np.eye(512)]),
        np.vstack([image_matrix[is_train], np.eye(512)]),
    )[0]
    np.testing.assert_allclose(
        result["score_before"], (text_matrix * image_matrix).sum(axis=1), atol=1e-9
    )
    np.testing.assert_allclose(
        result["score_after"],
        (l2_normalize(text_matrix @ weights) * image_matrix).sum(axis=1),
        atol=1e-9,
    )


def test_solve_symmetric_does_not_hang_as_first_computation_after_fork():
    script = (
        "import os, numpy; from pictolex.functions.matrices import solve_symmetric\n"
        "os.wait() if os.fork() else os._exit(0)\n"
        "solve_symmetric(numpy.eye(512) + 0.001, numpy.eye(512))"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=60,
    )


def test_export_mines_hard_negatives_from_same_split(spark, data_dir):
    passages, _ = load_vectors(data_dir, "passages")
    questions = (
        run_sql(training_sql.TEMPLATE_QUESTIONS, data_dir)
        .to_pandas()
        .rename(columns={"positive_id": "id"})
    )
    splits = run_sql(training_sql.PASSAGE_SPLITS, data_dir).to_pandas()
    pool = (
        questions.merge(splits)
        .merge(passages[["id", "text", "vector"]])
        .sort_values("id", ignore_index=True)
    )
    triples = (
        training.training_set_export(spark, data_dir)
        .toArrow()
        .sort_by("positive_id")
        .to_pandas()
    )
    assert (
        triples[["positive_id", "query", "split"]].values.tolist()
        == pool[["id", "query", "split"]].values.tolist()
    )

    def pairwise_not_equal(column):
        return pool[column].to_numpy()[:, None] != pool[column].to_numpy()

    vectors = np.stack(pool["vector"]).astype(float)
    is_candidate = (
        ~pairwise_not_equal("split")
        & pairwise_not_equal("article_id")
        & pairwise_not_equal("text")
    )
    similarities = np.where(
        is_candidate, cosine_similarities(vectors, vectors), -np.inf
    )
    negative_scores = similarities[
        np.arange(len(pool)), np.searchsorted(pool["id"], triples["negative_id"])
    ]
    np.testing.assert_allclose(triples["negative_score"], negative_scores, atol=1e-9)
    assert (
        np.mean((similarities > negative_scores[:, None] + 1e-9).sum(axis=1) < 5) >= 0.9
    )


def test_finetuning_does_not_increase_validation_loss(spark, data_dir):
    metrics = (
        training.finetune_on_synthetic_data(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(["split", "target"])
    )
    assert len(metrics) == 6 and metrics.index.is_unique
    assert (
        metrics.loc["validation", "loss_after"]
        <= metrics.loc["validation", "loss_before"]
    ).all()
    assert (
        metrics.loc[("train", "passages"), "loss_after"]
        < metrics.loc[("train", "passages"), "loss_before"]
    )


def test_finetuning_reduces_test_loss(spark, large_data_dir):
    metrics_df = training.finetune_on_synthetic_data(spark, large_data_dir).filter(
        "split = 'test'"
    )
    assert [
        after < before
        for before, after in collect_sorted_tuples(
            metrics_df, "loss_before", "loss_after"
        )
    ] == [True, True]


def test_shared_space_retrieves_held_out_images_by_text(spark, large_data_dir):
    files = load_files(large_data_dir).query("outcome == 'written'")
    page_images = (
        run_sql(articles_sql.PAGE_IMAGES, large_data_dir)
        .to_pandas()
        .dropna(subset="alt")
        .query("alt != ''")
    )
    pairs = training.shared_space_train(spark, large_data_dir).toArrow().to_pandas()
    expected = {
        pair
        for pair in zip(page_images["path"], page_images["alt"])
        if pair[0] in files.index
    }
    assert sorted(zip(pairs["path"], pairs["alt"])) == sorted(expected)
    pairs["digest"] = [
        hashlib.md5(content).hexdigest()
        for content in files.loc[pairs["path"], "content"]
    ]
    assert (
        (pairs["split"] == "test")
        == pairs["digest"].map(lambda digest: int(digest[:8], 16) % 5 == 0)
    ).all()
    for source_col, vector_col in (("alt", "text_vector"), ("digest", "image_vector")):
        np.testing.assert_allclose(
            np.linalg.norm(np.stack(pairs[vector_col]), axis=1), 1, atol=1e-6
        )
        assert (
            pairs[vector_col]
            .map(np.ndarray.tobytes)
            .groupby(pairs[source_col])
            .nunique()
            == 1
        ).all()
    for _, split_pairs in pairs.groupby("split"):
        _, unique_indices, image_ids = np.unique(
            split_pairs["digest"], return_index=True, return_inverse=True
        )
        similarities = (
            np.stack(split_pairs["text_vector"])
            @ np.stack(split_pairs["image_vector"])[unique_indices].T
        )
        percentile_ranks = (
            similarities < similarities[np.arange(len(split_pairs)), image_ids, None]
        ).sum(axis=1) / (len(unique_indices) - 1)
        assert pd.Series(percentile_ranks).groupby(image_ids).mean().mean() >= 0.75


def test_shared_space_training_ignores_test_pairs_and_handles_empty_input(spark):
    def train_and_encode(rows):
        pairs_df = make_df(
            spark,
            "path string, alt string, split string, digest string, features array<float>",
            rows,
        )
        encode = train_shared_space(pairs_df).load()
        return np.vstack(
            [encode(["w1", "unknown", "?"]), encode([make_random_pixels(0)])]
        )

    features = np.random.default_rng(0).random((90, 250)).tolist()
    rows = [
        (str(n), f"w{n % 7}", ["train", "test"][n >= 80], str(n), vector)
        for n, vector in enumerate(features)
    ]
    with_test = train_and_encode(rows)
    train_only = train_and_encode(rows[:80])
    np.testing.assert_allclose(
        with_test @ with_test.T, train_only @ train_only.T, atol=1e-5
    )
    np.testing.assert_allclose(np.linalg.norm(train_and_encode([]), axis=1), 1)


def test_export_checkpoints_vectors_once(spark, small_data_dir, monkeypatch):
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    n_triples = training.training_set_export(spark, small_data_dir).count()
    assert (
        sum(df.count() for df in checkpointed_dfs if "vector" in df.columns)
        < 1.5 * n_triples
    )
