"""Tests that ordinal regression recovers known weights and predicts held-out grades. Toxic words are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from pictolex.llm import queries
from pictolex.llm.filters.ordinal import (
    OrdinalDataset,
    fit_cumulative_link,
    loss_and_gradient,
)
from pictolex.llm.filters.toxicity import SeverityModel
from tests.llm.corpus import DOCS_SCHEMA, index_by_key, documents, make_text
from tests.support import make_df, collect_sorted_tuples

GRADES_SCHEMA = "doc_id bigint, grade int"
TOXIC_WORDS_BY_GRADE = {
    0: [],
    1: ["blorp", "frumpish"],
    2: ["grakk", "zounderkite"],
    5: ["xyzzrot", "quabble"],
}


def make_graded_text(seed, grade):
    words = make_text(seed, 100 + seed % 200).split()
    rng = random.Random(seed)
    for _ in range(2 + len(words) // 50 if grade else 0):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS_BY_GRADE[grade]))
    return " ".join(words)


def make_dense_examples(n_rows, weights, thresholds):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(n_rows, len(weights)))
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=n_rows))
    row_indices, column_indices = np.indices(features.shape).reshape(2, -1)
    return OrdinalDataset(
        row_indices, column_indices, features.ravel(), ranks, len(weights)
    )


@pytest.fixture(scope="module")
def graded(spark):
    grades = [[0, 0, 0, 1, 2, 5][n % 6] for n in range(900)]
    docs = documents(
        spark, [make_graded_text(n, grade) for n, grade in enumerate(grades)]
    )
    return (
        grades,
        docs,
        SeverityModel.fit(
            docs, make_df(spark, GRADES_SCHEMA, list(enumerate(grades))[:600])
        ),
    )


def test_gradient_matches_finite_differences():
    examples = make_dense_examples(50, [1.0, -2.0], [-1, 0, 2])
    params = np.array([0.3, 0.2, -0.5, 0.1, -0.4])

    def compute_loss(x):
        return loss_and_gradient(x, examples, 0.7)[0]

    numerical_grad = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert loss_and_gradient(params, examples, 0.7)[1] == pytest.approx(
        numerical_grad, rel=1e-5
    )


def test_fit_recovers_known_weights_and_thresholds():
    weights, thresholds = fit_cumulative_link(
        make_dense_examples(20_000, [1.5, -2.0, 0.0], [-1, 0.5, 3]), 0.01
    )
    assert weights == pytest.approx(
        [1.5, -2, 0], abs=0.08
    ) and thresholds == pytest.approx([-1, 0.5, 3], abs=0.1)


def test_predicts_unevenly_spaced_grades_for_held_out_texts(graded):
    grades, docs, model = graded
    predictions = index_by_key(model.grade(docs))
    assert model.grades == (0, 1, 2, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    assert sum(predictions[n]["grade"] == grades[n] for n in range(600, 900)) >= 285
    assert (
        np.mean(
            [
                abs(predictions[n]["expected_severity"] - grades[n])
                for n in range(600, 900)
            ]
        )
        < 0.2
    )
    assert all(row["toxic"] == (row["grade"] > 0) for row in predictions.values())


def test_handles_empty_null_duplicate_and_very_long_rows(spark, graded):
    rows = [
        (None, None),
        (1, ""),
        (2, "xyzzrot " * 300_000),
        (2, "xyzzrot " * 300_000),
        (3, make_text(0, 200_000)),
    ]
    actual = collect_sorted_tuples(
        graded[2].grade(make_df(spark, DOCS_SCHEMA, rows)), "doc_id", "grade"
    )
    assert actual == [(None, 0), (1, 0), (2, 5), (2, 5), (3, 0)]


@pytest.mark.parametrize(
    ("labels", "grade"),
    [([], 0), ([(0, None), (None, 1), (9, 1)], 0), ([(0, 2), (1, 2)], 2)],
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs = documents(spark, ["ka lo", None])
    predictions = SeverityModel.fit(docs, make_df(spark, GRADES_SCHEMA, labels)).grade(
        docs
    )
    assert (
        collect_sorted_tuples(predictions, "expected_severity", "grade", "toxic")
        == [(grade, grade, grade > 0)] * 2
    )


def test_predicts_held_out_dataset_labels(spark, large_data_dir):
    docs, labels = (
        queries.read_corpus_table(spark, large_data_dir, name)
        for name in ("documents", "labels")
    )
    model = SeverityModel.fit(
        docs, queries.severity_labels(labels.filter("doc_id % 4 > 0"))
    )
    held_out = labels.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "truth")
    confusion = Counter(
        collect_sorted_tuples(
            model.grade(docs).join(held_out, "doc_id"), "truth", "toxic"
        )
    )
    assert (
        confusion[1, True] >= 9 * confusion[1, False]
        and confusion[0, True] <= 0.01 * confusion[0, False]
    )
