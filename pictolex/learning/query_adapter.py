"""Train a linear adapter that moves each question vector towards its relevant passages.

The loss is contrastive: a softmax over the similarities of a question's judged passages should put its probability
mass on the relevant ones. The loss and its gradient depend only on sums over each question's pairs. These are
partially aggregated within each task, so questions with many judgments do not cause skew.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType

from pictolex.functions.matrices import (
    row_dot_products,
    to_matrix,
    to_vectors,
    normalise_rows,
)
from pictolex.functions.vectors import DIMENSION
from pictolex.learning.linear_map import LinearMap
from pictolex.learning.pairs import is_held_out
from pictolex.operators.inference import derive_columns
from pictolex.operators.rag.retrieval import QUESTION_KEY
from pictolex.operators.vector.sums import tree_aggregate, sum_vectors
from pictolex.runtime import map_batches, materialize, build_output_schema

logger = logging.getLogger(__name__)

# Similarities are multiplied by this before the softmax.
LOGIT_SCALE = 20.0
STEPS = 3
# Target loss reduction for the first step.
INITIAL_STEP_SIZE = 0.25

_PAIRS_PER_BLOCK = 512
_GRADIENT_EPSILON = 1e-18


class _QuestionAggregates(NamedTuple):
    """Aggregates over the pairs of each question with a relevant passage. A pair's weight is exp(20 * cosine)."""

    question: np.ndarray
    weighted_passages: np.ndarray
    mean_relevant: np.ndarray
    total_weight: np.ndarray

    @classmethod
    def unpack(cls, vectors: pa.Array) -> _QuestionAggregates:
        sums = to_matrix(vectors)
        question, weighted_sum, relevant_sum = np.split(sums[:, :-2], 3, axis=1)
        return cls(
            normalise_rows(question),
            weighted_sum,
            relevant_sum / sums[:, -1:],
            sums[:, -2],
        )

    def losses(self, adapted: np.ndarray) -> np.ndarray:
        return np.log(self.total_weight) - LOGIT_SCALE * row_dot_products(
            adapted, self.mean_relevant
        )


def _pack_pair_blocks(pairs: DataFrame) -> DataFrame:
    """Pack pairs into per-question blocks, storing passage vectors as raw bytes so each step can read them cheaply."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            question_ids, passages = batch[QUESTION_KEY].to_numpy(), to_matrix(
                batch["vector"]
            ).astype(np.float32, copy=False)
            starts = np.union1d(
                np.flatnonzero(np.diff(question_ids)) + 1,
                np.arange(0, len(question_ids), _PAIRS_PER_BLOCK),
            )
            blocks = batch.select([QUESTION_KEY, "question_vector"]).take(starts)
            labels = pa.ListArray.from_arrays(
                np.append(starts, len(question_ids)).astype(np.int32), batch["label"]
            )
            packed = pa.array(
                [block.tobytes() for block in np.split(passages, starts[1:])]
            )
            yield blocks.append_column("labels", labels).append_column(
                "passages", packed
            )

    sorted_pairs = pairs.select(
        QUESTION_KEY, "label", "question_vector", "vector"
    ).sortWithinPartitions(QUESTION_KEY)
    new_fields = {"labels": ArrayType(IntegerType()), "passages": BinaryType()}
    return map_batches(
        sorted_pairs,
        pack_batches,
        build_output_schema(pairs, [QUESTION_KEY, "question_vector"], **new_fields),
    )


def _fit_adapter(blocks: DataFrame, max_steps: int) -> tuple[LinearMap, list[float]]:
    """Fit an adapter by gradient descent with backtracking, starting from the identity matrix.

    Returns the adapter and the mean loss at the start and after each accepted step. A step that does not reduce the
    loss is retried with a smaller step size. Early stopping keeps the map close to the identity, which lets it
    generalise to unseen questions.
    """
    adapter = LinearMap(np.eye(DIMENSION))
    step_size = INITIAL_STEP_SIZE
    loss, direction = _compute_descent_step(blocks, adapter)
    losses = [] if loss is None else [loss]
    for _ in range(3 * max_steps):
        if direction is None or len(losses) > max_steps:
            break
        candidate = LinearMap(adapter.matrix + step_size * direction)
        loss, next_direction = _compute_descent_step(blocks, candidate)
        if loss < losses[-1]:
            adapter, direction = candidate, next_direction
            losses.append(loss)
            logger.info("step %d: training loss %.4f", len(losses) - 1, loss)
        else:
            step_size /= 3
    return adapter, losses


def _compute_question_losses(blocks: DataFrame, adapter: LinearMap) -> DataFrame:
    """Return ``(question_id, adapted, loss)`` for each question with a relevant passage."""

    def evaluate(vectors: pa.Array) -> list[pa.Array]:
        aggs = _QuestionAggregates.unpack(vectors)
        adapted = adapter.adapt(aggs.question)
        return [to_vectors(adapted), pa.array(aggs.losses(adapted))]

    new_fields = {"adapted": ArrayType(DoubleType()), "loss": DoubleType()}
    return derive_columns(
        _aggregate_by_question(blocks, adapter),
        [QUESTION_KEY],
        col("vector"),
        evaluate,
        **new_fields,
    )


def _aggregate_by_question(blocks: DataFrame, adapter: LinearMap) -> DataFrame:
    def aggregate_block(
        adapted: np.ndarray, labels: list[int], packed: bytes
    ) -> np.ndarray:
        passages = normalise_rows(
            np.frombuffer(packed, np.float32).reshape(len(labels), -1)
        )
        weights = np.stack([np.exp(LOGIT_SCALE * (passages @ adapted)), labels])
        return np.append(weights @ passages, weights.sum(axis=1))

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        questions = to_matrix(batch["question_vector"])
        sums = map(
            aggregate_block,
            adapter.adapt(questions),
            batch["labels"].to_pylist(),
            batch["passages"].to_pylist(),
        )
        return np.hstack([questions, np.stack(list(sums))])

    return sum_vectors(blocks, QUESTION_KEY, compute_partial_sums).filter(
        element_at("vector", -1) > 0
    )


def _compute_descent_step(
    blocks: DataFrame, adapter: LinearMap
) -> tuple[float | None, np.ndarray | None]:
    """Return the mean loss and a descent step scaled to reduce it by 1 under a first-order approximation."""

    def sum_gradients_and_losses(batch: pa.RecordBatch) -> np.ndarray:
        aggs = _QuestionAggregates.unpack(batch["vector"])
        mapped = aggs.question @ adapter.matrix.T
        adapted = normalise_rows(mapped)
        direction = LOGIT_SCALE * (
            aggs.mean_relevant - aggs.weighted_passages / aggs.total_weight[:, None]
        )
        tangent = (
            direction - adapted * row_dot_products(direction, adapted)[:, None]
        ) / row_dot_products(mapped, adapted)[:, None]
        return np.append(
            tangent.T @ aggs.question, [aggs.losses(adapted).sum(), len(adapted)]
        )

    totals = tree_aggregate(
        _aggregate_by_question(blocks, adapter),
        sum_gradients_and_losses,
        (adapter.matrix.size + 2,),
    )
    if not totals[-1]:
        return None, None
    neg_gradient = totals[:-2].reshape(adapter.matrix.shape) / totals[-1]
    loss = float(totals[-2] / totals[-1])
    squared_norm = np.sum(neg_gradient * neg_gradient)
    return loss, (
        neg_gradient / squared_norm if squared_norm > _GRADIENT_EPSILON else None
    )
