"""8-bit scalar quantisation, and a search that scans the quantised codes and then reranks with the full vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, BinaryType, FloatType

from pictolex.functions.matrices import to_matrix, to_vectors
from pictolex.functions.vectors import DIMENSION, Metric, cosine
from pictolex.operators.joins import enrich_hits
from pictolex.operators.vector.exact import (
    bulk_exact_search,
    collect_if_small,
    scan_corpus,
)
from pictolex.operators.vector.search import Search
from pictolex.operators.vector.sums import tree_aggregate
from pictolex.runtime import batch_udf, materialize

REFINE_RATIO = 4.5
_QUANTIZATION_STEPS = 255


@dataclass(frozen=True)
class Quantizer:
    """A scalar quantiser that maps the range of each dimension to 256 evenly spaced codes."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, dim: int = DIMENSION) -> Quantizer:
        """Compute the range of each dimension over all rows of ``df``. The vectors must be well formed."""

        def compute_bounds(batch: pa.RecordBatch) -> np.ndarray:
            matrix = to_matrix(batch["vector"])
            return np.stack([-matrix.min(axis=0), matrix.max(axis=0)])

        negated_low, high = tree_aggregate(
            df.select("vector"), compute_bounds, (2, dim), np.maximum
        )
        return cls(-negated_low, high)

    def encode(self, vector: Column | str) -> Column:
        """Encode a well-formed vector as one unsigned byte per dimension, clipping out-of-range values."""

        def encode_batch(vectors: pa.Array) -> pa.Array:
            span = np.where(self.high > self.low, self.high - self.low, np.inf)
            steps = np.floor(
                _QUANTIZATION_STEPS * (to_matrix(vectors) - self.low) / span + 0.5
            )
            return pa.array(
                map(bytes, steps.clip(0, _QUANTIZATION_STEPS).astype(np.uint8)),
                pa.binary(),
            )

        return batch_udf(encode_batch, BinaryType())(vector)

    def decode(self, codes: Column | str) -> Column:
        """Reconstruct a vector from its codes, accurate to half a quantisation step in each dimension."""

        def decode_batch(values: pa.Array) -> pa.Array:
            return to_vectors(self.to_matrix(values).astype(np.float32))

        return batch_udf(decode_batch, ArrayType(FloatType()))(codes)

    def to_matrix(self, codes: pa.Array) -> np.ndarray:
        """Decode a batch of codes into a NumPy matrix inside a task."""
        steps = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
            len(codes), len(self.low)
        )
        return self.low + steps * (self.high - self.low) / _QUANTIZATION_STEPS

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the ranges as a ``(dimension, low, high)`` DataFrame for storage."""
        dimensions = np.arange(len(self.low), dtype=np.int32)
        return spark.createDataFrame(
            pa.table({"dimension": dimensions, "low": self.low, "high": self.high})
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Quantizer:
        ranges = df.toArrow().sort_by("dimension")
        return cls(ranges["low"].to_numpy(), ranges["high"].to_numpy())


def refined_search(
    queries: DataFrame,
    codes: DataFrame,
    corpus: DataFrame,
    quantizer: Quantizer,
    search: Search,
    ratio: float = REFINE_RATIO,
) -> DataFrame:
    """Retrieve ``ratio * k`` candidates from ``codes``, then rerank them using their full vectors in ``corpus``."""
    if search.metric is not Metric.COSINE or search.k is None or ratio < 1:
        raise ValueError(
            "a refined search needs the cosine metric, a fixed k and a ratio of at least 1"
        )
    coarse_search = replace(search, k=math.ceil(search.k * ratio), carry=())
    queries = coarse_search.valid_queries(queries)
    collected = collect_if_small(queries, coarse_search)
    if collected is None:
        candidates = bulk_exact_search(
            queries,
            codes.withColumn("vector", quantizer.decode("codes")),
            coarse_search,
        )
    else:
        unranked = scan_corpus(
            collected,
            codes,
            coarse_search,
            read_vectors=lambda batch: quantizer.to_matrix(batch["codes"]),
        )
        candidates = coarse_search.rank(unranked)

    key = list(search.key)
    candidates = materialize(candidates.select(*search.query_key, *key))
    pairs = enrich_hits(candidates, corpus.select(*key, *search.carry, "vector"), key)
    pairs = pairs.join(
        queries.select(*search.query_key, col("vector").alias("asked")),
        list(search.query_key),
    )
    scored = pairs.select(
        *search.query_key,
        *key,
        *search.carry,
        cosine("asked", "vector", search.dim).alias("score"),
    )
    return search.rank(scored)
