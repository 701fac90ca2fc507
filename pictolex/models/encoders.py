"""Deterministic encoders that need no weights, and a wrapper that applies a learned projection.

These baselines capture word overlap and colour layout rather than semantics, and do not embed texts and images in
a shared space. See ``pictolex.models.shared_space`` and ``pictolex.models.pretrained`` for encoders that do.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column

from pictolex.functions.matrices import normalise_rows
from pictolex.functions.pixels import normalised_crop, thumbnail
from pictolex.functions.text import hashed_weights, tokenize
from pictolex.functions.vectors import DIMENSION
from pictolex.models.base import Encoder

WIDE_DIMENSION = 2048


@dataclass(frozen=True)
class HashingEncoder:
    """Encodes texts as L2-normalised token counts, hashed into ``dim`` buckets with MD5."""

    dim: int = DIMENSION

    @property
    def name(self) -> str:
        return f"token-hashing-{self.dim}"

    def sparse_vector(self, text: Column) -> Column:
        return hashed_weights(text, self.dim)

    def load(self) -> Callable[[Sequence[str]], np.ndarray]:
        @functools.lru_cache(maxsize=1 << 18)
        def hash_token(token: str) -> int:
            return (
                int.from_bytes(
                    hashlib.md5(token.encode(), usedforsecurity=False).digest()[:4],
                    "big",
                )
                % self.dim
            )

        def count_tokens(text: str) -> np.ndarray:
            return np.bincount(
                np.fromiter(map(hash_token, tokenize(text)), np.intp),
                minlength=self.dim,
            )

        return lambda texts: normalise_rows(
            np.stack([count_tokens(text) for text in texts])
        )


@dataclass(frozen=True)
class ThumbnailEncoder:
    """Encodes images as a small thumbnail, the log aspect ratio and a histogram of each colour channel."""

    dim: int = DIMENSION

    @property
    def name(self) -> str:
        return f"thumbnail-{self.dim}"

    def load(self) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
        return lambda images: np.stack([self._features(image) for image in images])

    def _features(self, image: np.ndarray) -> np.ndarray:
        height, width = image.shape[:2]
        side = math.isqrt(self.dim // 4)
        pixels = (thumbnail(image, side).ravel() / 127.5 - 1) / side
        n_bins = self.dim - len(pixels) - 1
        bins = (image + np.array([0, 256, 512], np.int32)) * n_bins // 768
        histogram = np.sqrt(np.bincount(bins.ravel(), minlength=n_bins) / image.size)
        return np.concatenate([pixels, [math.log(width / height) / 4], histogram])


@dataclass(frozen=True)
class PaletteEncoder:
    """Encodes an image's top and bottom halves as smoothed joint colour histograms with ``levels`` bins per channel."""

    levels: int = 5

    @property
    def dim(self) -> int:
        return 2 * self.levels**3

    @property
    def name(self) -> str:
        return f"palette-{self.dim}"

    def load(self) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
        return lambda images: np.stack([self._features(image) for image in images])

    def _features(self, image: np.ndarray) -> np.ndarray:
        halves = thumbnail(image, 12).reshape(3, 2, -1) / 255 * (self.levels - 1)
        red, green, blue = np.exp(-((halves[..., None] - np.arange(self.levels)) ** 2))
        return np.sqrt(
            np.einsum("hpr,hpg,hpb->hrgb", red, green, blue).ravel() / halves.shape[2]
        )


@dataclass(frozen=True)
class CropEncoder:
    """Encodes images by pooling the normalised centre crop that a convolutional network would take as input."""

    dim: int = WIDE_DIMENSION

    @property
    def name(self) -> str:
        return f"pooled-crop-{self.dim}"

    def load(self) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
        return lambda images: np.stack(
            [self._features(normalised_crop(image)) for image in images]
        )

    def _features(self, crop: np.ndarray) -> np.ndarray:
        """Compute each grid cell's mean and standard deviation to capture tone and texture, like a pooling layer."""
        side = math.isqrt((self.dim - 1) // 6)
        means, mean_squares = (
            thumbnail(values.transpose(1, 2, 0), side).ravel()
            for values in (crop, crop * crop)
        )
        pooled = np.concatenate(
            [means, np.sqrt(np.maximum(mean_squares - means * means, 0))]
        )
        return np.pad(pooled, (0, self.dim - len(pooled)), constant_values=0.1)


@dataclass(frozen=True)
class PlaceholderEncoder:
    """Substitutes thumbnail features for a collection's image ``model``, to test a job without the model's weights.

    The vectors are not comparable with that model's. The placeholder name makes the collection reject every real
    encoder, so the output of a test run cannot be searched by mistake.
    """

    model: str
    dim: int = DIMENSION

    @property
    def name(self) -> str:
        return f"placeholder-for-{self.model}"

    def load(self) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
        return ThumbnailEncoder(self.dim).load()


@dataclass(frozen=True)
class ProjectedEncoder:
    """Applies a learned linear projection to an encoder's output. ``name`` identifies the target space's encoder."""

    base: Encoder
    name: str
    dim: int
    weights: bytes = field(repr=False)

    @classmethod
    def of(cls, base: Encoder, matrix: np.ndarray, name: str) -> ProjectedEncoder:
        return cls(base, name, len(matrix), matrix.astype(np.float64).tobytes())

    def load(self) -> Callable[[Sequence[str]], np.ndarray]:
        encode = self.base.load()
        matrix = np.frombuffer(self.weights).reshape(self.dim, self.base.dim)
        return lambda inputs: normalise_rows(np.asarray(encode(inputs)) @ matrix.T)
