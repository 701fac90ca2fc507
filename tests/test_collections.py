"""Tests for collection definitions, writes and maintenance."""

import math
from dataclasses import replace

import pytest
from pictolex.collection.spec import PASSAGES_SPEC, CollectionSpec, Field
from tests.support import day, collect_sorted_tuples, vector

PASSAGES_BY_LANGUAGE = replace(PASSAGES_SPEC, partition_key="lang")


def change(change_id, op, key, day_offset, **overrides):
    payload = (
        {"vector": vector(1), "text": f"change {change_id}"} if op != "delete" else {}
    )
    return {
        "change_id": change_id,
        "op": op,
        "id": key,
        "changed_at": day(day_offset),
        **payload,
        **overrides,
    }


@pytest.mark.parametrize(
    "define",
    [
        lambda: Field.vector(32769),
        lambda: Field("x" * 256, "int"),
        lambda: Field("no-dash", "int"),
        lambda: CollectionSpec((Field("text", "string"),)),
        lambda: CollectionSpec(
            (Field.vector(2), *[Field(f"f{n}", "int") for n in range(62)])
        ),
        lambda: CollectionSpec(
            (Field.vector(2), *[Field.vector(2, f"v{n}") for n in range(10)])
        ),
        lambda: CollectionSpec((Field.vector(2),), partition_key="lang"),
        lambda: PASSAGES_SPEC.with_field(Field("TEXT", "string")),
    ],
)
def test_rejects_invalid_field_and_collection_definitions(define):
    with pytest.raises(ValueError):
        define()
