"""Test SimHash fingerprints, the vantage-point tree and connected components against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pictolex.llm import queries
from pictolex.llm.core.components import connected_components
from pictolex.llm.dedup import simhash
from pictolex.llm.dedup.hamming_join import find_spanning_edges
from pictolex.llm.dedup.vantage import HammingIndex, VantageTree
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    make_text,
)
from tests.llm.test_core import reference_connected_components
from tests.support import make_df, load_table, collect_sorted_tuples


def reference_fingerprint(text, width=4):
    words = split_lowercase_words(text)
    shingles = (
        [
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)
    ) & np.uint64(1)
    return sum(1 << bit for bit in range(64) if 2 * bits[:, bit].sum() > len(hashes))


def find_pairs_within_distance(points, distance):
    return {
        (a, b)
        for a, b in np.argwhere(
            np.bitwise_count(points[:, None] ^ points) <= distance
        ).tolist()
        if a < b
    }


def make_clustered_fingerprints(seed):
    """Generate random fingerprints, neighbors at small Hamming distances and one dense cluster."""
    rng = np.random.default_rng(seed)
    centers = rng.integers(0, 1 << 64, 400, dtype=np.uint64)

    def flip_random_bits(point, n_bits, bit_width):
        return int(point) ^ sum(
            1 << int(bit) for bit in rng.choice(bit_width, n_bits, replace=False)
        )

    neighbors = [
        flip_random_bits(center, rng.integers(1, 8), 64)
        for center in centers
        for _ in range(3)
    ]
    dense_cluster = [
        flip_random_bits(centers[0], rng.integers(1, 9), 24) for _ in range(600)
    ]
    return np.unique(
        np.array(
            [*centers.tolist(), *neighbors, *dense_cluster, 0, (1 << 64) - 1], np.uint64
        )
    )


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_reference(monkeypatch, width):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 50)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a b c d",
        "a b c d e",
        "a a a a a a b",
        make_text(1, 400),
    ]
    for batch in (texts, [""], [" ", ""]):
        actual = (
            simhash.fingerprints(pa.array(batch), width)
            .to_numpy()
            .view(np.uint64)
            .tolist()
        )
        assert actual == [reference_fingerprint(text, width) for text in batch]


@pytest.mark.parametrize(
    ("distance", "leaf_size"), [(0, 8), (1, 1), (4, 1), (4, 64), (7, 8)]
)
def test_hamming_index_pairs_match_brute_force(distance, leaf_size):
    points = make_clustered_fingerprints(distance)
    batches = HammingIndex(points, leaf_size=leaf_size).pairs(
        points, np.zeros_like(points), distance
    )
    actual = {
        (min(a, b), max(a, b))
        for left, right in batches
        for a, b in zip(left.tolist(), right.tolist())
        if a != b
    }
    assert actual == find_pairs_within_distance(points, distance)


def test_triangle_inequality_pruning_improves_with_tree_size():
    def measure_visited_fraction(n_points):
        points = np.random.default_rng(0).integers(
            0, 1 << 64, n_points, dtype=np.uint64
        )
        tree, leaves = VantageTree.build(points, 16)
        visits = sum(
            len(batch.nodes)
            for batch in tree.reach(points[:500], np.zeros(500, np.uint64), 4)
        )
        return visits / 500 / len(np.unique(leaves))

    assert (
        measure_visited_fraction(200_000) < 0.02
        and measure_visited_fraction(200_000) < measure_visited_fraction(20_000) / 3
    )


@pytest.mark.parametrize("shard_size", [40, 1 << 20])
def test_spanning_edges_preserve_components_across_shards_without_all_pairs(
    spark, shard_size
):
    points = make_clustered_fingerprints(9)
    signed_points = points.view(np.int64).tolist()
    pairs = [
        (signed_points[a], signed_points[b])
        for a, b in find_pairs_within_distance(points, 4)
    ]
    edges = find_spanning_edges(
        make_df(spark, "fingerprint bigint", [(point,) for point in signed_points * 2]),
        4,
        shard_size,
    )
    expected = sorted(
        (node, root)
        for node, root in reference_connected_components(pairs).items()
        if node != root
    )
    assert (
        collect_sorted_tuples(connected_components(edges)) == expected
        and edges.count() < len(pairs) / 2
    )


def test_query_matches_brute_force(spark, data_dir, either_strategy):
    docs = load_table(data_dir, "documents")
    ids = docs["doc_id"].tolist()
    points = np.array([reference_fingerprint(text) for text in docs["text"]], np.uint64)
    labels = reference_connected_components(
        [(ids[a], ids[b]) for a, b in find_pairs_within_distance(points, 4)]
    )
    expected = sorted(
        (n, f"{point:016x}", labels.get(n, n)) for n, point in zip(ids, points.tolist())
    )
    assert (
        collect_sorted_tuples(
            queries.simhash_components(spark, data_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_empty_texts_share_a_component_and_null_ids_rank_last(spark):
    long_text = make_text(1, 200_000)
    rows = [
        (None, ""),
        (5, None),
        (6, " \n"),
        (1, long_text),
        (2, long_text + " edited"),
        (3, "twice"),
        (3, "twice"),
    ]
    result = simhash.find_near_duplicates(make_df(spark, DOCS_SCHEMA, rows))
    assert collect_sorted_tuples(
        result, "doc_id", "component_id", "group_size", "kept"
    ) == [
        (None, 5, 3, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 2, True),
        (3, 3, 2, True),
        (5, 5, 3, True),
        (6, 5, 3, False),
    ]
