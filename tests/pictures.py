"""Helpers for building small test images and validating image files independently of the decoder under test."""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tests.support import day, make_df, load_table

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour types by channel count: greyscale, greyscale with alpha, RGB, RGBA.
_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}
_PALETTE_TYPE = 3


def encode_png(pixels: np.ndarray, palette: np.ndarray | None = None) -> bytes:
    """Encode a height x width x channels array as PNG. With a ``palette``, the single channel holds palette indices."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width, channels = pixels.shape
    colour_type = _COLOUR_TYPES[channels] if palette is None else _PALETTE_TYPE
    header = encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    )
    palette_chunk = (
        b""
        if palette is None
        else encode_chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    )
    scanlines = b"".join(b"\0" + row.tobytes() for row in pixels.astype(np.uint8))
    return (
        PNG_SIGNATURE
        + header
        + palette_chunk
        + encode_chunk(b"IDAT", zlib.compress(scanlines))
        + encode_chunk(b"IEND", b"")
    )


def make_random_pixels(
    seed: int, height: int = 6, width: int = 8, channels: int = 3
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        256, size=(height, width, channels), dtype=np.uint8
    )


def picture(seed: int) -> bytes:
    return encode_png(make_random_pixels(seed))


def make_image_files_df(
    spark: SparkSession,
    contents: Mapping[str, bytes | None],
    modified_at: datetime = day(0),
) -> DataFrame:
    rows = [
        (path, modified_at, len(content or b""), content)
        for path, content in contents.items()
    ]
    return make_df(spark, "image_files", rows)


def write_files(
    directory: Path, contents: Mapping[str, bytes], modified_at: datetime = day(0)
) -> None:
    for path, content in contents.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
        os.utime(directory / path, (modified_at.timestamp(), modified_at.timestamp()))


def is_whole_picture(content: bytes | None) -> bool:
    """Return whether the content has both the start and end markers of a JPEG or PNG file."""
    content = content or b""
    is_jpeg = content.startswith(b"\xff\xd8") and content.endswith(b"\xff\xd9")
    return is_jpeg or (content.startswith(PNG_SIGNATURE) and content[-8:-4] == b"IEND")


def load_files(data_dir: str) -> pd.DataFrame:
    """Load the dataset's image files indexed by path, adding ``n_bytes`` and the expected ingestion ``outcome``."""
    files = load_table(data_dir, "image_files")
    files["n_bytes"] = files["content"].map(lambda content: len(content or b""))
    conditions = {
        "skipped": ~files["path"].str.endswith(".jpg"),
        "no_content": files["n_bytes"] == 0,
        "undecodable": ~files["content"].map(is_whole_picture),
        "path_too_long": files["path"].str.len() > 500,
    }
    return files.assign(
        outcome=np.select(list(conditions.values()), list(conditions), "written")
    ).set_index("path")
