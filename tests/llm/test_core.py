"""Test the core helpers against pure-Python reference implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from pictolex.llm.core import batches, counting
from pictolex.llm.core.bloom import flag_bloom_candidates
from pictolex.llm.core.components import DisjointSets, connected_components
from pictolex.llm.core.examples import sample_labels
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lowercase, split_lowercase_words
from tests.support import make_df, collect_sorted_tuples


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(
                labels[labels[left]], labels[labels[right]]
            )
    return labels


def test_words_split_on_ascii_whitespace_only():
    words = batches.Words.between_spaces(
        pa.array([ascii_lowercase(text) for text in EDGE_CASE_TEXTS])
    )
    expected = [
        (text_index, word)
        for text_index, text in enumerate(EDGE_CASE_TEXTS)
        for word in split_lowercase_words(text)
    ]
    assert list(zip(words.owners.tolist(), words.values.to_pylist())) == expected


def test_ngrams_respect_text_boundaries_and_word_order():
    bigrams, starts = batches.ngrams(
        batches.Words.between_spaces(pa.array(["a b a b", "a", "", "b a"])).hashed(), 2
    )
    assert starts.tolist() == [0, 1, 2, 5] and bigrams.owners.tolist() == [0, 0, 0, 3]
    assert bigrams.keys[0] == bigrams.keys[2] != bigrams.keys[1] == bigrams.keys[3]


@pytest.mark.parametrize("order", [0, 2, 6])
def test_byte_ngrams_are_independent_of_slice_boundaries(monkeypatch, order):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    padded = [b"\xff" * order + text.encode() + b"\xff" for text in texts]
    expected = [
        (int.from_bytes(content[start : start + order + 1], "little"), text_index)
        for text_index, content in enumerate(padded)
        for start in range(len(content) - order)
    ]
    assert [
        pair
        for tokens in batches.byte_grams(pa.array(texts), order)
        for pair in zip(*tokens)
    ] == expected


def test_token_count_buffer_preserves_counts_on_overflow(monkeypatch):
    monkeypatch.setattr(counting, "PENDING_COUNTS", 64)
    keys = np.random.default_rng(0).integers(-50, 50, (40, 30))
    buffer = counting._TokenCountBuffer(0)
    totals = Counter()
    for batch in [
        *(batch for row in keys for batch in buffer.add(row)),
        *buffer.drain(),
    ]:
        totals.update(dict(zip(batch["token"].to_pylist(), batch["n"].to_pylist())))
    assert totals == Counter(keys.ravel().tolist())


def test_most_frequent_respects_row_limit(spark):
    counts = make_df(
        spark, "token int, n bigint", list(enumerate([100, 50, 7, 7, 7, 1]))
    )
    assert [
        len(collect_sorted_tuples(counting.most_frequent(counts, limit)))
        for limit in (0, 2, 4, 5, 9)
    ] == [0, 2, 2, 5, 6]


def test_kth_largest_is_exact_with_ties_and_close_values(spark):
    values = [-1e6, 3.0, 3.0, 3.0, 3.0 + 1e-12, 3.0 + 2e-12, 1e6]
    df = make_df(spark, "value double", [(value,) for value in values])
    assert [
        counting.kth_largest(df, "value", k, -1e6, 1e6) for k in (1, 3, 5, 7)
    ] == values[::-2]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(110_000).withColumn("key", xxhash64("id"))
    candidates = flag_bloom_candidates(
        df, df.filter("id < 10000"), "key", 10_000
    ).filter("is_suspect")
    assert (
        candidates.filter("id < 10000").count() == 10_000
        and candidates.filter("id >= 10000").count() < 1000
    )


def test_label_sample_is_bounded_and_ignores_nulls_and_partitioning(spark):
    labels = make_df(
        spark,
        "doc_id bigint, grade int",
        [*((n, n % 2) for n in range(300)), (None, 1), (7, None), (0, 5)],
    )
    all_labels = dict(collect_sorted_tuples(sample_labels(labels, col("grade"), 1000)))
    assert len(all_labels) == 300 and all_labels[0] == 5 and all_labels[7] == 1
    sample, repartitioned_sample = (
        collect_sorted_tuples(sample_labels(labels.repartition(n), col("grade"), 100))
        for n in (1, 5)
    )
    assert sample == repartitioned_sample and 70 < len(sample) <= 100


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_disjoint_set_root_is_smallest_member(edges):
    sets = DisjointSets(31)
    for batch in np.array_split(np.array(edges), 3):
        sets.unite(batch[:, 0], batch[:, 1])
    expected = reference_connected_components(edges)
    assert sets.roots(np.arange(31)).tolist() == [
        expected.get(node, node) for node in range(31)
    ]


def test_connected_components_handles_long_chain_hub_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    expected = sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )
    assert (
        collect_sorted_tuples(
            connected_components(make_df(spark, "left bigint, right bigint", edges))
        )
        == expected
    )
