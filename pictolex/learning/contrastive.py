"""Fine-tuning a projection on top of a frozen text encoder, so that queries land on their own targets.

The loss is contrastive with in-batch negatives: among the targets of a small group of pairs, each query should
pick its own. A hash of each pair puts it into a shard and a group. Every shard descends through its groups, and the
shards' matrices are averaged after each pass (iterative parameter mixing), so one pass makes many steps and shuffles
nothing, and the result depends on the pairs alone, not on tasks or batches.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    pmod,
    sort_array,
    struct,
    when,
)

from pictolex.functions.matrices import row_dot_products, to_matrix, normalise_rows
from pictolex.learning.linear_map import LinearMap
from pictolex.operators.rag.synthetic import SPLITS
from pictolex.operators.vector.sums import tree_aggregate
from pictolex.runtime import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

EPOCHS = 3
MINI_BATCH_SIZE = 64
SHARD_SIZE = 1024
LEARNING_RATE = 0.3
# With few pairs a whole epoch already overfits, so these shares of its change are tried as well.
STEP_FRACTIONS = (0.1, 0.3, 1.0)
# Similarities are multiplied by this before the softmax.
LOGIT_SCALE = 20.0


class SplitMetrics(NamedTuple):
    """The mean loss of a split's pairs, and the share whose query prefers its own target to its group's others."""

    n_pairs: int
    loss: float
    accuracy: float


class TuningResult(NamedTuple):
    """The learned ``projection``, and the quality of each split that has pairs without and with it."""

    projection: LinearMap
    before: dict[str, SplitMetrics]
    after: dict[str, SplitMetrics]


class _MiniBatch(NamedTuple):
    """Unit vectors of a few pairs, and which other pairs have the same target and so are no negatives."""

    queries: np.ndarray
    targets: np.ndarray
    is_twin: np.ndarray

    def choices(self, projected: np.ndarray) -> np.ndarray:
        """For each query, the probability of picking each target."""
        weights = np.where(
            self.is_twin, 0.0, np.exp(LOGIT_SCALE * (projected @ self.targets.T))
        )
        return weights / weights.sum(axis=1, keepdims=True)

    def totals(self, projection: LinearMap) -> tuple[int, float, int]:
        """The number of pairs, their summed loss, and how many pick their own target."""
        choices = self.choices(projection.adapt(self.queries))
        n_right = np.count_nonzero(choices.argmax(axis=1) == np.arange(len(choices)))
        return len(choices), -np.log(choices.diagonal()).sum(), n_right

    def gradient(self, matrix: np.ndarray) -> np.ndarray:
        """The gradient of the summed loss."""
        mapped = self.queries @ matrix.T
        projected = normalise_rows(mapped)
        push = LOGIT_SCALE * (self.choices(projected) @ self.targets - self.targets)
        sideways = push - projected * row_dot_products(push, projected)[:, None]
        return (
            sideways / row_dot_products(mapped, projected)[:, None]
        ).T @ self.queries


def tune_projection(
    pairs: DataFrame, query_dim: int, target_dim: int, epochs: int = EPOCHS
) -> TuningResult:
    """Learn from the 'train' split, and keep the matrix on the way with the lowest loss on the 'validation' split.

    ``pairs`` has ``split``, ``query_vector``, ``target_vector``, an integer ``target`` that is equal for equal
    targets, and a hash ``pair`` that tells the pairs apart.
    """
    # Between spaces of different sizes there is no identity to start from.
    random = np.random.default_rng(0).normal(
        scale=target_dim**-0.5, size=(target_dim, query_dim)
    )
    projection = LinearMap(np.eye(query_dim) if query_dim == target_dim else random)
    shards = _shard_pairs(pairs)
    reached = projection
    [before], trial = _evaluate_and_train_epoch(shards, [reached])
    after = before
    judge = "validation" if "validation" in before else "train"
    for epoch in range(epochs if "train" in before else 0):
        candidates = [
            LinearMap(reached.matrix + share * (trial.matrix - reached.matrix))
            for share in STEP_FRACTIONS
        ]
        (qualities, trial), reached = (
            _evaluate_and_train_epoch(shards, candidates),
            candidates[-1],
        )
        logger.info("epoch %d: %s", epoch + 1, qualities[-1])
        projection, after = min(
            [(projection, after), *zip(candidates, qualities)],
            key=lambda one: one[1][judge].loss,
        )
    return TuningResult(projection, before, after)


def _shard_pairs(pairs: DataFrame) -> DataFrame:
    """``(split, pairs)``: about ``SHARD_SIZE`` pairs of one split in a row, in the order of their hashes."""
    pairs, sizes = materialize_with_metrics(
        pairs, **{split: count_if(col("split") == split) for split in SPLITS}
    )
    n_shards = {split: math.ceil(sizes[split] / SHARD_SIZE) or 1 for split in SPLITS}
    shard = coalesce(
        *[when(col("split") == split, pmod("pair", n)) for split, n in n_shards.items()]
    )
    members = sort_array(
        collect_list(struct("pair", "target", "query_vector", "target_vector"))
    )
    dealt = pairs.withColumn("shard", shard).repartition(
        sum(n_shards.values()), "split", "shard"
    )
    return materialize(dealt.groupBy("split", "shard").agg(members.alias("pairs")))


def _evaluate_and_train_epoch(
    shards: DataFrame, candidates: list[LinearMap]
) -> tuple[list[dict[str, SplitMetrics]], LinearMap]:
    """The quality of each candidate, and what one more epoch of training makes of the last."""
    start = candidates[-1].matrix
    shape = (len(candidates), len(SPLITS), 3)

    def summarize(batch: pa.RecordBatch) -> np.ndarray:
        matrices = np.zeros_like(start)
        totals = np.zeros(shape)
        for split, pairs in zip(batch["split"].to_pylist(), batch["pairs"]):
            matrix = start
            for group in _iter_mini_batches(
                pa.RecordBatch.from_struct_array(pairs.values)
            ):
                totals[:, list(SPLITS).index(split)] += [
                    group.totals(candidate) for candidate in candidates
                ]
                if split == "train":
                    matrix = matrix - LEARNING_RATE / MINI_BATCH_SIZE * group.gradient(
                        matrix
                    )
            matrices += len(pairs) * (matrix - start)
        return np.append(matrices, totals)

    changes, totals = np.split(
        tree_aggregate(shards, summarize, (start.size + math.prod(shape),)),
        [start.size],
    )
    qualities = [
        {
            split: SplitMetrics(int(n), loss / n, n_right / n)
            for split, (n, loss, n_right) in zip(SPLITS, own)
            if n
        }
        for own in totals.reshape(shape).tolist()
    ]
    n_trained = qualities[-1]["train"].n_pairs if "train" in qualities[-1] else 1
    return qualities, LinearMap(start + changes.reshape(start.shape) / n_trained)


def _iter_mini_batches(pairs: pa.RecordBatch) -> Iterator[_MiniBatch]:
    bounds = np.linspace(
        0, pairs.num_rows, math.ceil(pairs.num_rows / MINI_BATCH_SIZE) + 1
    ).astype(int)
    for start, size in zip(bounds, np.diff(bounds)):
        group = pairs.slice(start, size)
        keys = group["target"].to_numpy()
        is_twin = (keys[:, None] == keys) & ~np.eye(size, dtype=bool)
        yield _MiniBatch(
            normalise_rows(to_matrix(group["query_vector"])),
            normalise_rows(to_matrix(group["target_vector"])),
            is_twin,
        )
