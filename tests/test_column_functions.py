"""Tests for column expressions on vectors and dynamic JSON fields."""

import math

import numpy as np
import pytest

from pictolex.functions import dynamic, vectors
from pictolex.functions.vectors import Metric
from tests.support import evaluate_column

# Each case is (vector, is_well_formed, is_usable, L2 norm), with an expected dimension of 2.
VECTOR_CASES = [
    ([3.0, -4.0], True, True, 5.0),
    ([0.0, -2.0], True, True, 2.0),
    ([0.0, -0.0], True, False, 0.0),
    ([1.0], False, False, 1.0),
    ([], False, False, 0.0),
    (None, False, False, None),
    ([1.0, None], False, False, None),
    ([None, None], False, False, None),
    ([1.0, math.nan], False, False, None),
    ([math.inf, 1.0], False, False, None),
    ([1.0, -math.inf], False, False, None),
]


@pytest.mark.parametrize("kind", ["array<float>", "array<double>"])
def test_vector_expressions_handle_valid_and_malformed_input(spark, kind):
    values, well_formed, usable, norms = map(list, zip(*VECTOR_CASES))
    assert (
        evaluate_column(spark, vectors.is_well_formed("value", 2), values, kind)
        == well_formed
    )
    assert evaluate_column(spark, vectors.is_usable("value", 2), values, kind) == usable
    assert evaluate_column(spark, vectors.norm("value"), values, kind) == norms
    assert evaluate_column(spark, vectors.count_nonzero("value"), values, kind) == [
        2,
        1,
        0,
        1,
        0,
        None,
        1,
        0,
        2,
        2,
        2,
    ]
    assert evaluate_column(
        spark, vectors.cosine("value", "value", 2), values, kind
    ) == [1.0 if is_usable else None for is_usable in usable]


def test_numpy_validation_matches_column_expressions():
    cases_2d = [case for case in VECTOR_CASES if len(case[0] or ()) == 2]
    matrix = np.array([case[0] for case in cases_2d], dtype=np.float32)
    assert list(Metric.L2.admits_rows(matrix)) == [case[1] for case in cases_2d]
    assert list(Metric.COSINE.admits_rows(matrix)) == [case[2] for case in cases_2d]
    assert Metric.COSINE.admits_rows(
        np.array([[3e38, 3e38], [1e-45, 0]], dtype=np.float32)
    ).all()


def test_l2_distance_preserves_precision_for_near_neighbours():
    points = np.array([[1e6, 1e6], [1e6, 1e6 + 0.125]])
    assert Metric.L2.closeness(points, points).tolist() == [
        [0.0, -0.125],
        [-0.125, 0.0],
    ]


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"a": 1e999}']
    # Intentionally malformed or non-object inputs.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        "{} {}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        "{}]",
    ]
    actual = evaluate_column(spark, dynamic.is_json_object("value"), valid + invalid)
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_json_accessors_do_not_coerce_mismatched_types(spark):
    literals = ['"7"', "7", "7.0", "1e2", "true", "null", "[7]", "9" * 19]
    values = [f'{{"k": {value}}}' for value in literals] + ['{"K": 7}']
    field = dynamic.json_fields("value", "k")["k"]

    def extract_non_null(accessor):
        return {
            n: value
            for n, value in enumerate(evaluate_column(spark, accessor(field), values))
            if value is not None
        }

    assert extract_non_null(dynamic.as_string) == {0: "7"}
    assert extract_non_null(dynamic.as_integer) == {1: 7}
    assert extract_non_null(dynamic.as_number) == {1: 7.0, 2: 7.0, 3: 100.0, 7: 1e19}
    assert extract_non_null(dynamic.as_boolean) == {4: True}


def test_numbers_field_accepts_only_numeric_arrays(spark):
    literals = [
        "[1, 2.5]",
        "[1, null]",
        '[1, "2"]',
        '[1, "NaN"]',
        "[1, true]",
        "[[1], 2]",
        '[{"k": [1]}, 2]',
        "3",
        '""',
    ]
    actual = evaluate_column(
        spark,
        dynamic.numbers_field("value", "k"),
        [f'{{"k": {literal}}}' for literal in literals],
    )
    assert actual == [[1.0, 2.5], [1.0, None], *[None] * 7]
