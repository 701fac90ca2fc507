"""Element-wise aggregation of vectors and matrices, with map-side partial aggregation before the shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DoubleType

from pictolex.functions.matrices import (
    sum_by_label,
    to_matrix,
    to_vectors,
    normalise_rows,
)
from pictolex.functions.vectors import DIMENSION, is_usable
from pictolex.runtime import map_batches, build_output_schema

# Partial results are merged on the executors until no more than this is left to collect.
MAX_COLLECTED_BYTES = 8 << 20
_FAN_IN = 32

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]


def tree_aggregate(
    rows: DataFrame,
    aggregate: BatchAggregator,
    shape: tuple[int, ...],
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate each batch and combine the results with ``merge`` into one array of the given shape.

    Partial results are merged in a tree, so the amount collected does not grow with the number of tasks.
    Returns zeros if the input is empty.
    """

    def make_reducer(
        aggregator: BatchAggregator,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def merge_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            acc = None
            for batch in batches:
                if batch.num_rows:
                    acc = (
                        aggregator(batch)
                        if acc is None
                        else merge(acc, aggregator(batch))
                    )
            if acc is not None:
                yield pa.record_batch({"values": [acc.astype(np.float64).tobytes()]})

        return merge_batches

    def merge_partials(partials: pa.RecordBatch | pa.Table) -> np.ndarray:
        return merge.reduce(
            [np.frombuffer(values) for values in partials["values"].to_pylist()]
        ).reshape(shape)

    partials = map_batches(rows, make_reducer(aggregate), "values binary")
    n_partials = partials.rdd.getNumPartitions()
    while n_partials > 1 and n_partials * 8 * math.prod(shape) > MAX_COLLECTED_BYTES:
        n_partials = math.ceil(n_partials / _FAN_IN)
        partials = map_batches(
            partials.repartition(n_partials),
            make_reducer(merge_partials),
            "values binary",
        )
    collected = partials.toArrow()
    return merge_partials(collected) if collected.num_rows else np.zeros(shape)


def sum_vectors(rows: DataFrame, key: str, terms: BatchAggregator) -> DataFrame:
    """Sum the rows of ``terms(batch)`` by a non-null integer key, returning ``(key, vector)``.

    Each batch is pre-aggregated to one row per key before the shuffle, which limits skew from hot keys.
    """
    schema = build_output_schema(rows, [key], vector=ArrayType(DoubleType()))

    def to_batch(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({key: keys, "vector": to_vectors(sums)})

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield to_batch(*sum_by_label(batch[key].to_numpy(), terms(batch)))

    def merge_sorted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            if batch.num_rows:
                parts = [*pending, batch]
                keys = np.concatenate([part[key].to_numpy() for part in parts])
                keys, sums = sum_by_label(
                    keys, np.concatenate([to_matrix(part["vector"]) for part in parts])
                )
                yield to_batch(keys[:-1], sums[:-1])
                pending = [to_batch(keys[-1:], sums[-1:])]
        yield from pending

    partial_sums = map_batches(rows, compute_partial_sums, schema)
    return map_batches(
        partial_sums.repartition(key).sortWithinPartitions(key),
        merge_sorted_sums,
        schema,
    )


def mean_directions(rows: DataFrame, key: str, dim: int = DIMENSION) -> DataFrame:
    """Return ``(key, vector)`` with each key's mean direction, as the sum of its usable, L2-normalised vectors."""
    usable = rows.filter(col(key).isNotNull() & is_usable("vector", dim)).select(
        key, "vector"
    )
    sums = sum_vectors(
        usable, key, lambda batch: normalise_rows(to_matrix(batch["vector"]))
    )
    return sums.filter(is_usable("vector", dim))
