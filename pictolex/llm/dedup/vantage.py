"""A vantage-point tree over 64-bit fingerprints, with vectorized construction and search.

Each node partitions its fingerprints at a radius around one of them. By the triangle inequality, a query at distance
``gap`` from the other side of that boundary is at least that far from every point on that side.

Over all 64 bits, nearly every fingerprint lies close to the boundary, so such a tree would prune poorly. Instead, each
node measures Hamming distance on one slice of the bits. Distances on different slices are additive, as are their lower
bounds: a query's bound grows by at least one bit for each slice in which it crosses a boundary, and the branch is
pruned once the bound exceeds the search radius. A query therefore visits about C(depth, distance) leaves rather than a
fixed fraction of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

N_SLICES = 13
SLICES = np.array(
    [sum(1 << bit for bit in range(start, 64, N_SLICES)) for start in range(N_SLICES)],
    np.uint64,
)
DISTANCES_PER_SLICE = 6
# Slices are preferred round-robin by depth. Any other slice may already have been used on the path, so its split must
# be more balanced by this factor to be chosen.
OFF_CYCLE_SLICE_PENALTY = 1.5
# Maximum number of queries that traverse the tree in one batch.
MAX_FRONTIER_SIZE = 1 << 15
NO_CHILD = -1


class QueryFrontier(NamedTuple):
    """Traversal state of a batch of queries: their indices (``numbers``), current ``nodes`` and distance lower bounds.

    ``bounds`` packs one four-bit lower bound per slice, and ``spent`` is their sum.
    """

    numbers: np.ndarray
    nodes: np.ndarray
    bounds: np.ndarray
    spent: np.ndarray

    def take(self, indices: np.ndarray | slice) -> QueryFrontier:
        return QueryFrontier(*(column[indices] for column in self))


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree stored as parallel arrays with one entry per node, starting with the root.

    ``children`` holds the index of a node's inner child, which covers distances up to ``radii`` from ``vantages`` on
    slice ``slices``. The outer child is at the next index.
    """

    vantages: np.ndarray
    slices: np.ndarray
    radii: np.ndarray
    children: np.ndarray
    depths: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int, depth: int = 0
    ) -> tuple[VantageTree, np.ndarray]:
        """Build a tree from distinct ``points`` and return it with the leaf index of each point.

        ``depth`` is the depth of the root when building a subtree of a larger tree.
        """
        levels = []
        leaves = np.zeros(len(points), np.int32)
        point_ids = np.random.default_rng(depth).permutation(len(points))
        nodes = np.zeros(len(points), np.int64)
        level_start, n_nodes = 0, 1
        while n_nodes:
            is_split = np.bincount(nodes, minlength=n_nodes) > leaf_size
            leaves[point_ids] = level_start + nodes
            point_ids = point_ids[is_split[nodes]]
            nodes = nodes[is_split[nodes]]
            vantages, slices, radii = _find_balanced_splits(
                points[point_ids], nodes, n_nodes, depth
            )
            inner_offsets = 2 * (np.cumsum(is_split) - 1)
            children = np.where(
                is_split, level_start + n_nodes + inner_offsets, NO_CHILD
            ).astype(np.int32)
            levels.append(
                (vantages, slices, radii, children, np.full(n_nodes, depth, np.int32))
            )

            distances = np.bitwise_count(
                (points[point_ids] ^ vantages[nodes]) & SLICES[slices[nodes]]
            )
            nodes = inner_offsets[nodes] + (distances > radii[nodes])
            level_start = level_start + n_nodes
            n_nodes = 2 * int(is_split.sum())
            depth = depth + 1
        return cls(*(np.concatenate(column) for column in zip(*levels))), leaves

    def reach(
        self, points: np.ndarray, bounds: np.ndarray, max_distance: int
    ) -> Iterator[QueryFrontier]:
        """Yield each query at every leaf that may hold a match within ``max_distance``, in batches of bounded size.

        A query whose ``bounds`` are zero is still on the path to its own leaf. It crosses boundaries only outwards,
        because the inner points' queries cover the other direction. Each pair in different leaves is thus found once.
        """
        totals = sum(
            (bounds >> np.uint64(4 * n)).astype(np.int8) & 15 for n in range(N_SLICES)
        )
        stack = [
            QueryFrontier(
                np.arange(len(points), dtype=np.int32),
                np.zeros(len(points), np.int32),
                bounds,
                totals,
            )
        ]
        while stack:
            queries = stack.pop()
            if len(queries.numbers) > MAX_FRONTIER_SIZE:
                mid = len(queries.numbers) // 2
                stack += [queries.take(slice(mid, None)), queries.take(slice(mid))]
                continue
            is_leaf = self.children[queries.nodes] == NO_CHILD
            if is_leaf.any():
                yield queries.take(np.flatnonzero(is_leaf))
                queries = queries.take(np.flatnonzero(~is_leaf))
            if len(queries.numbers):
                stack.append(
                    self._descend(queries, points[queries.numbers], max_distance)
                )

    def _descend(
        self, queries: QueryFrontier, points: np.ndarray, max_distance: int
    ) -> QueryFrontier:
        """Advance each query to its near child, and also to the far child unless the triangle inequality prunes it."""
        nodes = queries.nodes.astype(np.intp)
        slices = self.slices[nodes]
        radii = self.radii[nodes]
        children = self.children[nodes]
        distances = np.bitwise_count(
            (points ^ self.vantages[nodes]) & SLICES[slices]
        ).view(np.int8)
        is_outside = distances > radii
        gaps = np.where(is_outside, distances - radii, radii + 1 - distances)
        shifts = (4 * slices).astype(np.uint64)
        increments = np.maximum(
            gaps - ((queries.bounds >> shifts).astype(np.int8) & 15), 0
        )

        far = np.flatnonzero(
            (queries.spent + increments <= max_distance)
            & ((queries.spent > 0) | ~is_outside)
        )
        far_queries = QueryFrontier(
            queries.numbers[far],
            children[far] + ~is_outside[far],
            queries.bounds[far] + (increments[far].astype(np.uint64) << shifts[far]),
            queries.spent[far] + increments[far],
        )
        return QueryFrontier(
            *map(
                np.concatenate,
                zip(queries._replace(nodes=children + is_outside), far_queries),
            )
        )


def _find_balanced_splits(
    points: np.ndarray, nodes: np.ndarray, n_nodes: int, depth: int
) -> tuple[np.ndarray, ...]:
    """Pick a vantage point from each node's points, and the slice and radius that split the node most evenly."""
    vantages = np.zeros(n_nodes, np.uint64)
    vantages[nodes] = points
    diff_bits = points ^ vantages[nodes]
    bin_offsets = nodes * DISTANCES_PER_SLICE
    histograms = [
        np.bincount(
            bin_offsets + np.bitwise_count(diff_bits & mask),
            minlength=n_nodes * DISTANCES_PER_SLICE,
        )
        for mask in SLICES
    ]
    inner_counts = np.stack(
        [histogram.reshape(n_nodes, -1) for histogram in histograms], axis=1
    ).cumsum(axis=2)
    balance_scores = np.minimum(
        inner_counts, inner_counts[:, :, -1:] - inner_counts
    ).astype(float)
    balance_scores[:, depth % N_SLICES] *= OFF_CYCLE_SLICE_PENALTY
    slices, radii = np.divmod(
        balance_scores.reshape(n_nodes, -1).argmax(axis=1), DISTANCES_PER_SLICE
    )
    return vantages, slices.astype(np.int8), radii.astype(np.int8)


class HammingIndex:
    """A vantage-point tree index of distinct fingerprints that stores each leaf as one row of a matrix."""

    def __init__(self, points: np.ndarray, depth: int = 0, leaf_size: int = 64):
        self._tree, leaves = VantageTree.build(points, leaf_size, depth)
        order = np.argsort(leaves, kind="stable")
        nonempty_leaves, starts, sizes = np.unique(
            leaves[order], return_index=True, return_counts=True
        )
        self._row_of_leaf = np.zeros(len(self._tree.children), np.intp)
        self._row_of_leaf[nonempty_leaves] = np.arange(len(nonempty_leaves))
        self._sizes = sizes
        self._members = order[
            np.minimum(
                starts[:, None] + np.arange(sizes.max(initial=0)), len(points) - 1
            )
        ]
        self._points = points[self._members]

    def pairs(
        self, points: np.ndarray, bounds: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query index, fingerprint index) matches from the leaves found by ``VantageTree.reach``."""
        if not len(self._sizes):
            return
        width = self._points.shape[1]
        chunk_size = MAX_FRONTIER_SIZE // width + 1
        for frontier in self._tree.reach(points, bounds, max_distance):
            rows, queries = (
                self._row_of_leaf[frontier.nodes],
                points[frontier.numbers, None],
            )
            chunks = (
                slice(start, start + chunk_size)
                for start in range(0, len(rows), chunk_size)
            )
            distances = np.concatenate(
                [
                    np.bitwise_count(self._points[rows[idx]] ^ queries[idx])
                    for idx in chunks
                ]
            )
            hits, columns = np.divmod(np.flatnonzero(distances <= max_distance), width)
            is_valid = columns < self._sizes[rows[hits]]
            yield frontier.numbers[hits[is_valid]], self._members[
                rows[hits[is_valid]], columns[is_valid]
            ]
