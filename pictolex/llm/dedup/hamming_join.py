"""Link all fingerprints within a Hamming distance using a distributed vantage-point tree.

The top of the tree is broadcast as a routing tree whose leaves are shards. Each fingerprint is indexed in one shard and
probes the shards whose boundary its search radius overlaps. A task builds the subtree for its shard, keeps only the
indexed points in memory, and streams the probes. The routing tree is fitted to a sample, which affects shard balance
but not the matches found.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pictolex.llm.core.components import DisjointSets
from pictolex.llm.core.examples import deterministic_uniform
from pictolex.llm.dedup.vantage import HammingIndex, QueryFrontier, VantageTree
from pictolex.runtime import map_batches, materialize_with_metrics

SHARD_SIZE = 1 << 20
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 1 << 22
# Probes are buffered up to this count, then grouped by shard and shuffled as arrays.
MAX_BUFFERED_PROBES = 1 << 18
SHARD_BATCH_SCHEMA = (
    "shard int, is_visit boolean, points array<bigint>, bounds array<bigint>"
)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (left, right) that connect two ``fingerprint`` values if and only if a chain of close pairs does.

    Every pair within ``max_distance`` is found, but each shard emits only a spanning forest of its pairs, so a dense
    cluster yields about as many edges as it has members.
    """
    points, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct()
    )
    sc = points.sparkSession.sparkContext
    n_shards = max(math.ceil(metrics["n"] / shard_size), sc.defaultParallelism)
    top = sc.broadcast(_build_routing_tree(points, metrics["n"], n_shards))
    routed = map_batches(
        points,
        functools.partial(_route_to_shards, top, max_distance),
        SHARD_BATCH_SCHEMA,
    )
    partitioned = routed.repartition(2 * n_shards, "shard").sortWithinPartitions(
        "shard", "is_visit"
    )
    return map_batches(
        partitioned,
        functools.partial(_search_shards, top, max_distance),
        "left bigint, right bigint",
    )


def _build_routing_tree(points: DataFrame, n_points: int, n_shards: int) -> VantageTree:
    sample_size = min(n_shards * SAMPLE_PER_SHARD, MAX_SAMPLE)
    sampled = points.filter(
        deterministic_uniform("fingerprint") * n_points < sample_size
    ).toArrow()["fingerprint"]
    sample = np.sort(sampled.to_numpy()).view(np.uint64)
    return VantageTree.build(sample, max(math.ceil(len(sample) / n_shards), 1))[0]


def _route_to_shards(
    top: Broadcast[VantageTree], max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        points = batch["fingerprint"].to_numpy().view(np.uint64)
        for frontier in top.value.reach(points, np.zeros_like(points), max_distance):
            buffer.append(_assign_routing_keys(points, frontier))
            if (
                sum(len(routing_keys) for routing_keys, _, _ in buffer)
                >= MAX_BUFFERED_PROBES
            ):
                yield _build_shard_batch(buffer)
                buffer = []
    if buffer:
        yield _build_shard_batch(buffer)


def _assign_routing_keys(
    points: np.ndarray, frontier: QueryFrontier
) -> tuple[np.ndarray, ...]:
    return (
        2 * frontier.nodes + (frontier.spent > 0),
        points[frontier.numbers],
        frontier.bounds,
    )


def _build_shard_batch(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    routing_keys, points, bounds = map(np.concatenate, zip(*buffer))
    order = np.argsort(routing_keys, kind="stable")
    unique_keys, starts = np.unique(routing_keys[order], return_index=True)
    offsets = np.append(starts, len(order)).astype(np.int32)
    return pa.record_batch(
        {
            "shard": (unique_keys // 2).astype(np.int32),
            "is_visit": unique_keys % 2 == 1,
            "points": pa.ListArray.from_arrays(offsets, points[order].view(np.int64)),
            "bounds": pa.ListArray.from_arrays(offsets, bounds[order].view(np.int64)),
        }
    )


def _search_shards(
    top: Broadcast[VantageTree], max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_id, runs in itertools.groupby(
        _iter_shard_runs(batches), key=lambda run: run[0]
    ):
        shard = None
        for is_probe, group in itertools.groupby(runs, key=lambda run: run[1]):
            if not is_probe:
                indexed_points = np.concatenate([points for _, _, points, _ in group])
                shard = _Shard(
                    indexed_points, int(top.value.depths[shard_id]), max_distance
                )
            elif shard:
                yield from (
                    shard.receive(points, bounds) for _, _, points, bounds in group
                )
        if shard:
            yield shard.forest()


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Yield (shard, is_visit, points, bounds) for each run of rows in a batch that share a routing key."""
    for batch in batches:
        routing_keys = 2 * batch["shard"].to_numpy() + batch["is_visit"].to_numpy(
            zero_copy_only=False
        )
        for routing_key, start, size in zip(
            *np.unique(routing_keys, return_index=True, return_counts=True)
        ):
            run = batch.slice(start, size)
            points, bounds = (
                run[name].flatten().to_numpy().view(np.uint64)
                for name in ("points", "bounds")
            )
            yield int(routing_key // 2), bool(routing_key % 2), points, bounds


class _Shard:
    """The indexed points of one shard, with a union-find structure that tracks their connected components."""

    def __init__(self, points: np.ndarray, depth: int, max_distance: int):
        # Sort as signed integers, so that each set's root is already its smallest member in Spark's ordering.
        points = np.sort(points.view(np.int64)).view(np.uint64)
        self._residents = points
        self._max_distance = max_distance
        self._index = HammingIndex(points, depth)
        self._sets = DisjointSets(len(points))
        for left, right in self._index.pairs(
            points, np.zeros_like(points), max_distance
        ):
            self._sets.unite(left, right)

    def receive(self, probes: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        """Union the indexed points that each probe matches, and return an edge from the probe to their root."""
        anchors = np.full(len(probes), -1)
        for probe_ids, matches in self._index.pairs(probes, bounds, self._max_distance):
            is_new = anchors[probe_ids] < 0
            anchors[probe_ids[is_new]] = matches[is_new]
            self._sets.unite(anchors[probe_ids], matches)
        return _build_edge_batch(
            probes[anchors >= 0],
            self._residents[self._sets.roots(anchors[anchors >= 0])],
        )

    def forest(self) -> pa.RecordBatch:
        roots = self._residents[self._sets.roots(np.arange(len(self._residents)))]
        return _build_edge_batch(
            self._residents[roots != self._residents], roots[roots != self._residents]
        )


def _build_edge_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"left": left.view(np.int64), "right": right.view(np.int64)})
