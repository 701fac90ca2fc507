"""Resize and normalise individual decoded images for vision models."""

from __future__ import annotations

import functools

import numpy as np

# Standard ImageNet preprocessing: shorter side, crop size, and RGB means and standard deviations.
SHORT_SIDE = 256
CROP_SIDE = 224
CHANNEL_MEANS = np.array([0.485, 0.456, 0.406], dtype=np.float32)
CHANNEL_STDS = np.array([0.229, 0.224, 0.225], dtype=np.float32)


def resized_shape(height: int, width: int) -> tuple[int, int]:
    """Return the height and width after scaling the shorter side to ``SHORT_SIDE``."""
    shorter = min(height, width)
    return SHORT_SIDE * height // shorter, SHORT_SIDE * width // shorter


def normalised_crop(
    image: np.ndarray,
    means: np.ndarray = CHANNEL_MEANS,
    stds: np.ndarray = CHANNEL_STDS,
) -> np.ndarray:
    """Resize, centre-crop and normalise an image to a channel-first 3 x 224 x 224 array.

    Only pixels inside the crop are computed, so an extreme aspect ratio costs no more than a square image.
    """
    height, width = image.shape[:2]
    row_filter, col_filter = (
        _bilinear_weights(
            old_size, new_size, round((new_size - CROP_SIDE) / 2), CROP_SIDE
        )
        for old_size, new_size in zip((height, width), resized_shape(height, width))
    )
    cropped = image[row_filter[0], col_filter[0]].astype(np.float32)
    return _resample((cropped / 255 - means) / stds, row_filter[1], col_filter[1])


def thumbnail(image: np.ndarray, size: int) -> np.ndarray:
    """Resize a height x width x 3 image to 3 x ``size`` x ``size``, ignoring its aspect ratio."""
    row_filter, col_filter = (
        _bilinear_weights(old_size, size, 0, size) for old_size in image.shape[:2]
    )
    return _resample(image[row_filter[0], col_filter[0]], row_filter[1], col_filter[1])


def _resample(
    image: np.ndarray, row_weights: np.ndarray, col_weights: np.ndarray
) -> np.ndarray:
    return (
        row_weights
        @ np.ascontiguousarray(image.transpose(2, 0, 1), dtype=np.float32)
        @ col_weights.T
    )


@functools.lru_cache(maxsize=64)
def _bilinear_weights(
    old: int, new: int, first: int, count: int
) -> tuple[slice, np.ndarray]:
    """Return the source pixel slice and interpolation weights for ``count`` output pixels starting at ``first``."""
    scale = old / new
    # When downsampling, widen the triangle filter so that every source pixel contributes, preventing aliasing.
    radius = max(scale, 1.0)
    centres = (np.arange(first, first + count) + 0.5) * scale
    source_slice = slice(
        max(0, int(centres[0] - radius)), min(old, int(centres[-1] + radius) + 1)
    )
    weights = np.maximum(
        0.0,
        1.0
        - np.abs(
            np.arange(source_slice.start, source_slice.stop) + 0.5 - centres[:, None]
        )
        / radius,
    )
    return source_slice, (weights / weights.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
