"""Decode, crop and embed images from a file listing ``(path, modification_time, length, content)``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType

from pictolex.functions.binding import select_once
from pictolex.functions.images import decode_raster, is_image_path, to_image_arrays
from pictolex.functions.matrices import to_vectors
from pictolex.functions.pixels import normalised_crop, resized_shape
from pictolex.models.base import Encoder
from pictolex.operators.inference import derive_columns, embed_images
from pictolex.runtime import map_batches, build_output_schema, spread

MAX_PATH_LENGTH = 500

_CHANNEL_MEANS = {
    "mean_red": DoubleType(),
    "mean_green": DoubleType(),
    "mean_blue": DoubleType(),
}
# Each crop takes 600 kB regardless of file size, so workers return crops in small batches.
_CROPS_PER_BATCH = 32


def filter_storable_paths(files: DataFrame) -> DataFrame:
    """Return the files eligible for ingestion: those with an image path of at most ``MAX_PATH_LENGTH`` characters."""
    return files.filter(is_image_path() & (length("path") <= MAX_PATH_LENGTH))


def decode_pictures(files: DataFrame) -> DataFrame:
    """Return ``(path, raster)`` for each image file that decodes successfully."""
    images = spread(files.filter(is_image_path()).select("path", "content"))
    decoded = select_once(
        images, "path", raster=decode_raster(files.sparkSession, "content")
    )
    return decoded.filter(col("raster.pixels").isNotNull())


def describe_pictures(files: DataFrame) -> DataFrame:
    """Return the ``width``, ``height`` and colour channel means (0 to 255) of each decodable image."""
    return decode_pictures(files).select(
        "path", *[f"raster.{name}" for name in ("width", "height", *_CHANNEL_MEANS)]
    )


def prepare_crops(files: DataFrame) -> DataFrame:
    """Return encoder input ``(path, values)``: each decodable image's normalised, channel-first 3 x 224 x 224 crop."""

    def crop_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _CROPS_PER_BATCH):
                chunk = batch.slice(start, _CROPS_PER_BATCH)
                crops = np.stack(
                    [
                        normalised_crop(image).ravel()
                        for image in to_image_arrays(chunk["raster"])
                    ]
                )
                yield pa.record_batch(
                    {"path": chunk["path"], "values": to_vectors(crops)}
                )

    return map_batches(
        decode_pictures(files),
        crop_batches,
        build_output_schema(files, ["path"], values=ArrayType(FloatType())),
    )


def describe_crops(files: DataFrame) -> DataFrame:
    """Return the size before cropping, the value count and the channel means of each crop from ``prepare_crops``."""

    def compute_stats(rasters: pa.StructArray) -> list[pa.Array]:
        sizes = np.empty((len(rasters), 3), np.int32)
        means = np.empty((len(rasters), 3))
        for row, image in enumerate(to_image_arrays(rasters)):
            crop = normalised_crop(image)
            height, width = resized_shape(*image.shape[:2])
            sizes[row], means[row] = (width, height, crop.size), crop.reshape(
                3, -1
            ).mean(axis=1)
        return [pa.array(column) for column in (*sizes.T, *means.T)]

    size_types = {
        "resized_width": IntegerType(),
        "resized_height": IntegerType(),
        "n_values": IntegerType(),
    }
    return derive_columns(
        decode_pictures(files),
        ["path"],
        col("raster"),
        compute_stats,
        **size_types,
        **_CHANNEL_MEANS,
    )


def embed_files(files: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed the images and return ``(path, modification_time, n_bytes, vector, reason, detail)`` for every file.

    ``reason`` is null for an image that can be stored. Otherwise it is the first match among 'skipped'
    (not an image path), 'no_content', 'undecodable', 'path_too_long' and 'no_vector' (the encoder failed).
    """
    keep_cols = ["path", "modification_time", "n_bytes"]
    files_with_size = spread(
        files.select("path", "modification_time", _n_bytes(), "content")
    )
    embedded = embed_images(
        files_with_size, keep_cols, encoder, when(is_image_path(), col("content"))
    )
    reason = _reject_reason(col("decoded")).when(col("vector").isNull(), "no_vector")
    return embedded.select(
        *keep_cols,
        "vector",
        reason.alias("reason"),
        _reject_detail(reason, col("error")),
    )


def find_rejects(files: DataFrame) -> DataFrame:
    """Return ``(path, reason, n_bytes, detail)`` for image files that are rejected regardless of the encoder."""
    images = spread(files.filter(is_image_path()).select("path", _n_bytes(), "content"))
    decoded = select_once(
        images,
        "path",
        "n_bytes",
        error=decode_raster(files.sparkSession, "content")["error"],
    )
    reason = _reject_reason(col("error").isNull())
    validated = decoded.select(
        "path", reason.alias("reason"), "n_bytes", _reject_detail(reason, col("error"))
    )
    return validated.filter(col("reason").isNotNull())


def _n_bytes() -> Column:
    return coalesce(octet_length("content"), lit(0)).cast("bigint").alias("n_bytes")


def _reject_reason(is_decoded: Column) -> Column:
    return (
        when(~is_image_path(), "skipped")
        .when(col("n_bytes") == 0, "no_content")
        .when(~is_decoded, "undecodable")
        .when(length("path") > MAX_PATH_LENGTH, "path_too_long")
    )


def _reject_detail(reason: Column, error: Column) -> Column:
    too_long_message = format_string(
        f"the path has %d characters; {MAX_PATH_LENGTH} are allowed", length("path")
    )
    detail = when(reason == "no_content", "the file is empty").when(
        reason == "path_too_long", too_long_message
    )
    return detail.otherwise(error).alias("detail")
