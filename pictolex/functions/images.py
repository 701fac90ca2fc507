"""Decode a binary column to RGB rasters inside the JVM.

Spark's ``image`` source also decodes with ImageIO, but only reads whole files. Uploads and packed folders store
images in a column, so ``RasterDecoder.java`` exposes the same codecs (JPEG, PNG, GIF, BMP, TIFF) as a Java UDF.
It downsamples large images, limiting the data transferred to Python to about 1 MB per image.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import endswith, lit

from pictolex.functions.java import call_java_udf, compile_class
from pictolex.runtime import once_per_application

# Only files with this extension (case-sensitive) are treated as images.
IMAGE_SUFFIX = ".jpg"

# Dimensions and channel means describe the original image. ``pixels`` is downsampled by ``shrink`` on each axis.
RASTER_TYPE = (
    "struct<width: int, height: int, shrink: int, pixels: binary, "
    "mean_red: double, mean_green: double, mean_blue: double, error: string>"
)


def is_image_path(path: Column | str = "path") -> Column:
    return endswith(path, lit(IMAGE_SUFFIX))


def decode_raster(spark: SparkSession, content: Column | str) -> Column:
    """Decode image bytes to a ``RASTER_TYPE`` struct with either pixels or an error; null for null content.

    The format is detected from the content. Greyscale is copied to all channels, palettes are resolved and alpha
    is dropped; no rotation, gamma or colour profile is applied.
    """
    return call_java_udf(
        spark, "pictolex_decode_raster", _create_decoder(spark), RASTER_TYPE, content
    )


def to_image_arrays(rasters: pa.StructArray) -> list[np.ndarray | None]:
    """Convert each raster to a height x width x 3 uint8 array, or None if it was not decoded."""
    widths, downsample_factors, pixels = (
        pc.struct_field(rasters, name).to_pylist()
        for name in ("width", "shrink", "pixels")
    )
    return [
        (
            None
            if buffer is None
            else np.frombuffer(buffer, np.uint8).reshape(
                -1, math.ceil(width / factor), 3
            )
        )
        for width, factor, buffer in zip(widths, downsample_factors, pixels)
    ]


@once_per_application
def _create_decoder(spark: SparkSession) -> JavaObject:
    return compile_class(spark, "RasterDecoder").newInstance()
