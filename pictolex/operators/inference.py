"""Batch inference over DataFrame columns with pluggable models, evaluating each row once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, posexplode, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
)

from pictolex.functions.binding import select_once
from pictolex.functions.images import decode_raster, to_image_arrays
from pictolex.functions.matrices import to_vectors
from pictolex.functions.vectors import to_dense
from pictolex.models.base import Encoder, Model, SparseEncoder, predict
from pictolex.runtime import map_batches, build_output_schema

# Small inputs can produce large outputs, so cap the number of rows a worker processes and returns at a time.
_ROWS_PER_BATCH = 1024
_NO_VECTOR_ERROR = "the encoder gave no usable vector of {} values"


def derive_columns(
    rows: DataFrame,
    keep_cols: Sequence[str],
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
    **added: DataType,
) -> DataFrame:
    """Return ``keep_cols`` followed by the ``added`` columns that ``batch_fn`` computes from batches of ``input_col``.

    The input column is not sent back from the Python worker, which matters for large values such as decoded images.
    """
    schema = build_output_schema(rows, keep_cols, **added)
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                *passthrough, values = batch.slice(start, _ROWS_PER_BATCH).columns
                yield pa.record_batch([*passthrough, *batch_fn(values)], names=names)

    return map_batches(
        rows.select(*keep_cols, input_col.alias("_source")), process_batches, schema
    )


def apply_model(
    rows: DataFrame,
    keep_cols: Sequence[str],
    input_col: Column,
    model: Model,
    output_col: str,
    output_type: DataType,
) -> DataFrame:
    """Run ``model`` on ``input_col`` and return ``keep_cols``, ``output_col`` and an ``error`` for failed rows."""

    def predict_batch(values: pa.Array) -> list[pa.Array]:
        outputs, errors = predict(model, values.to_pylist())
        return [
            pa.array(outputs, to_arrow_type(output_type)),
            pa.array(errors, pa.string()),
        ]

    return derive_columns(
        rows,
        keep_cols,
        input_col,
        predict_batch,
        **{output_col: output_type, "error": StringType()},
    )


def embed_texts(
    rows: DataFrame,
    keep_cols: Sequence[str],
    encoder: Encoder,
    text_col: Column | None = None,
    rounded: bool = True,
) -> DataFrame:
    """Embed each full text and return ``keep_cols``, its ``vector`` and an ``error`` for failed rows.

    If ``rounded`` is true, values are rounded to the 32-bit floats that collections store; otherwise they stay doubles.
    """
    numpy_type, value_type = (
        (np.float32, FloatType()) if rounded else (np.float64, DoubleType())
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        return _vector_columns(
            *predict(encoder, texts.to_pylist()), encoder.dim, numpy_type
        )

    input_col = col("text") if text_col is None else text_col
    if not isinstance(encoder, SparseEncoder):
        return derive_columns(
            rows,
            keep_cols,
            input_col,
            encode,
            vector=ArrayType(value_type),
            error=StringType(),
        )
    vector = to_dense(encoder.sparse_vector(input_col), encoder.dim).cast(
        ArrayType(value_type)
    )
    error = when(
        col("_has_text") & col("vector").isNull(), _NO_VECTOR_ERROR.format(encoder.dim)
    ).alias("error")
    return select_once(
        rows, *keep_cols, vector=vector, _has_text=input_col.isNotNull()
    ).select(*keep_cols, "vector", error)


def nonzero_weights(rows: DataFrame, key: str, encoder: Encoder) -> DataFrame:
    """Return ``(key, slot, weight)`` for the non-zero values of each ``text``'s vector, without rounding."""
    if isinstance(encoder, SparseEncoder):
        return rows.select(key, inline(encoder.sparse_vector(col("text"))))
    embedded = embed_texts(rows, [key], encoder, rounded=False)
    return embedded.select(key, posexplode("vector").alias("slot", "weight")).filter(
        col("weight") != 0
    )


def embed_images(
    rows: DataFrame, keep_cols: Sequence[str], encoder: Encoder, content_col: Column
) -> DataFrame:
    """Embed each image and return ``keep_cols``, its ``vector`` and an ``error`` for failed rows.

    The ``decoded`` column distinguishes encoder failures from content that could not be decoded as an image.
    """

    def encode(rasters: pa.StructArray) -> list[pa.Array]:
        outputs, errors = predict(encoder, to_image_arrays(rasters))
        *_, pixels, decode_errors = rasters.flatten()
        errors = [
            decode_error or model_error
            for decode_error, model_error in zip(decode_errors.to_pylist(), errors)
        ]
        return [
            *_vector_columns(outputs, errors, encoder.dim, np.float32),
            pixels.is_valid(),
        ]

    output_types = {
        "vector": ArrayType(FloatType()),
        "error": StringType(),
        "decoded": BooleanType(),
    }
    return derive_columns(
        rows,
        keep_cols,
        decode_raster(rows.sparkSession, content_col),
        encode,
        **output_types,
    )


def _vector_columns(
    outputs: list[Any], errors: list[str | None], dim: int, numpy_type: type
) -> list[pa.Array]:
    matrix = np.zeros((len(outputs), dim), numpy_type)
    for row, output in enumerate(outputs):
        if output is not None and len(output) == dim:
            matrix[row] = output
    is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    for row in np.flatnonzero(~is_valid):
        if outputs[row] is not None:
            errors[row] = _NO_VECTOR_ERROR.format(dim)
    return [to_vectors(matrix, is_valid), pa.array(errors, pa.string())]
