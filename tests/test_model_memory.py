"""Tests that model inference uses no more memory than the current batch requires."""

import gc
import tracemalloc
import weakref

import numpy as np

from pictolex.models.base import BATCH_SIZE, predict
from pictolex.models.encoders import ThumbnailEncoder
from pictolex.models.shared_space import (
    PICTURE_FEATURES,
    TEXT_FEATURES,
    SharedSpaceEncoder,
    Tower,
)


def test_batch_is_freed_without_garbage_collection():
    # The 1-D array is deliberately not a valid image, which forces the batch to be split and retried.
    images = [np.ones((4, 4, 3), np.uint8), np.ones(4, np.uint8)]
    gc.disable()
    try:
        outputs, errors = predict(ThumbnailEncoder(), images)
        weak_refs = [weakref.ref(array) for array in (*images, outputs[0])]
        del images, outputs
        assert [ref() is None for ref in weak_refs] == [True] * 3
    finally:
        gc.enable()
    assert errors[0] is None and errors[1].startswith("ValueError")


def test_shared_space_encoder_does_not_materialize_features_for_full_batch():
    rng = np.random.default_rng(0)
    offset = np.zeros(4)
    towers = [
        Tower(rng.random((extractor.dim, 4), np.float32), offset)
        for extractor in (TEXT_FEATURES, PICTURE_FEATURES)
    ]
    encode = SharedSpaceEncoder.of(*towers).load()
    texts = [f"owl w{n}" for n in range(BATCH_SIZE)]
    tracemalloc.start()
    try:
        vectors = encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    features = TEXT_FEATURES.load()(texts)
    assert peak_bytes < features.nbytes / 4
    assert np.array_equal(vectors, towers[0].encode(features))
