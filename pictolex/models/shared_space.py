"""A two-tower encoder with a shared text-image embedding space, trained on a site's own alt texts."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from pictolex.functions.matrices import normalise_rows
from pictolex.functions.vectors import DIMENSION
from pictolex.models.encoders import HashingEncoder, PaletteEncoder
from pictolex.sources.storage import Location

TEXT_FEATURES = HashingEncoder(16384)
PICTURE_FEATURES = PaletteEncoder()
MODEL_FILE = "shared_space.npz"
# Padding beyond the learned dimensions; non-zero so that out-of-vocabulary text does not get a zero vector.
FILL_VALUE = 1e-9


class Tower(NamedTuple):
    """An affine map from one modality's features into the shared space."""

    matrix: np.ndarray
    offset: np.ndarray

    def encode(self, features: Iterable[np.ndarray]) -> np.ndarray:
        # Project row by row so equal inputs give equal vectors; rounding in a batched matmul can vary with position.
        projected = np.stack(
            [row[row != 0] @ self.matrix[row != 0] + self.offset for row in features]
        )
        return normalise_rows(
            np.pad(
                projected,
                [(0, 0), (0, DIMENSION - len(self.offset))],
                constant_values=FILL_VALUE,
            )
        )


@dataclass(frozen=True)
class SharedSpaceEncoder:
    """A trained two-tower model. Its ``name`` includes a hash of its weights, so retraining yields a new encoder."""

    name: str
    weights: bytes = field(repr=False, compare=False)
    dim: int = DIMENSION

    @classmethod
    def of(cls, text_tower: Tower, image_tower: Tower) -> SharedSpaceEncoder:
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer, *[array.astype(np.float32) for array in (*text_tower, *image_tower)]
        )
        return cls._named(buffer.getvalue())

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> SharedSpaceEncoder:
        return cls._named((Location(spark, folder) / MODEL_FILE).read())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder`` without overwriting an existing one, which collections may depend on."""
        (Location(spark, folder) / MODEL_FILE).create(self.weights)

    def load(self) -> Callable[[Sequence[str] | Sequence[np.ndarray]], np.ndarray]:
        arrays = [
            array.astype(np.float64)
            for array in np.load(io.BytesIO(self.weights)).values()
        ]
        text_tower = Tower(*arrays[:2])
        image_tower = Tower(*arrays[2:])
        featurize_texts = TEXT_FEATURES.load()
        featurize_images = PICTURE_FEATURES.load()

        def encode(inputs: Sequence[str] | Sequence[np.ndarray]) -> np.ndarray:
            tower, featurize = (
                (text_tower, featurize_texts)
                if isinstance(inputs[0], str)
                else (image_tower, featurize_images)
            )
            # Featurize one input at a time to limit memory: each text's features take 128 kB regardless of length.
            return tower.encode(featurize([value])[0] for value in inputs)

        return encode

    @classmethod
    def _named(cls, weights: bytes) -> SharedSpaceEncoder:
        return cls(f"shared-space-{hashlib.sha256(weights).hexdigest()[:12]}", weights)
