"""Exact counts and order statistics over a whole corpus, with bounded memory per process."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2

from pictolex.llm.core.batches import Tokenize, slices
from pictolex.runtime import map_batches

# A task merges its buffered partial counts at this size, and flushes them if at least half this many remain.
PENDING_COUNTS = 1 << 21
HISTOGRAM_BINS = 4096


def count_tokens(texts: DataFrame, tokenize: Tokenize) -> DataFrame:
    """Count the tokens in ``text`` per ``label``, a low-cardinality integer, and return (label, token, n)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[int, _TokenCountBuffer] = {}
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                buffer = buffers.setdefault(label, _TokenCountBuffer(label))
                label_texts = batch["text"].filter(pc.equal(batch["label"], label))
                for text_slice in slices(label_texts):
                    for tokens in tokenize(label_texts[text_slice]):
                        yield from buffer.add(tokens.keys)
        for buffer in buffers.values():
            yield from buffer.drain()

    partial_counts = map_batches(
        texts.select("text", "label"),
        count_partition,
        "label int, token bigint, n bigint",
    )
    # Counts are already aggregated per task, so repartition first to avoid a second map-side hash aggregation.
    return (
        partial_counts.repartition("token")
        .groupBy("label", "token")
        .agg(F.sum("n").alias("n"))
    )


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the largest ``n``, keeping only whole log-scale buckets (each under 5% wide)."""
    log_bucket = floor(log2("n") * 16)
    remaining = limit
    for bucket, size in sorted(
        counts.groupBy(log_bucket).count().collect(), reverse=True
    ):
        remaining -= size
        if remaining < 0:
            return counts.filter(log_bucket > bucket)
    return counts


def kth_largest(rows: DataFrame, column: str, k: int, low: float, high: float) -> float:
    """Find the k-th largest value of a column bounded by ``low`` and ``high``, using iterative histogram refinement."""
    value = col(column)
    while low < high:
        bins = rows.filter(value.between(low, high)).groupBy(
            floor((value - low) / (high - low) * HISTOGRAM_BINS)
        )
        for _, size, low, high in sorted(
            bins.agg(count("*"), F.min(value), F.max(value)).collect(), reverse=True
        ):
            if k <= size:
                break
            k -= size
    return low


class _TokenCountBuffer:
    """A task-local buffer of partial token counts for one label."""

    def __init__(self, label: int):
        self._label = label
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._parts.append(np.unique(keys, return_counts=True))
        if self._size() >= PENDING_COUNTS:
            self._parts = [self._merged()]
            if self._size() >= PENDING_COUNTS // 2:
                yield from self.drain()

    def drain(self) -> Iterator[pa.RecordBatch]:
        if self._size():
            tokens, counts = self._merged()
            self._parts = []
            table = pa.table(
                {
                    "label": np.full(len(tokens), self._label, np.int32),
                    "token": tokens,
                    "n": counts,
                }
            )
            yield from table.to_batches(1 << 16)

    def _size(self) -> int:
        return sum(len(tokens) for tokens, _ in self._parts)

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        tokens, counts = (np.concatenate(column) for column in zip(*self._parts))
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        group_starts = np.flatnonzero(
            np.concatenate([[True], tokens[1:] != tokens[:-1]])
        )
        return tokens[group_starts], np.add.reduceat(counts[order], group_starts)
