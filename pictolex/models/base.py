"""Common interface for pluggable encoders, rerankers and language models."""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Callable, Sequence
from typing import Any, Protocol, runtime_checkable

from pyspark.sql import Column

# Maximum number of inputs per model call.
BATCH_SIZE = 256


class Model(Protocol):
    """A small, hashable model specification, such as a frozen dataclass. Only this is serialized to the workers."""

    def load(self) -> Callable[[Sequence[Any]], Sequence[Any]]:
        """Load the weights and return a batch inference function that produces one output per input."""


class Encoder(Model, Protocol):
    """A model that embeds texts, or height x width x 3 arrays of RGB bytes, as vectors of length ``dim``.

    Vectors are comparable only if their encoders have the same ``name``.
    """

    name: str
    dim: int


@runtime_checkable
class SparseEncoder(Protocol):
    """A text encoder that runs as a native Spark expression, without a Python worker."""

    def sparse_vector(self, text: Column) -> Column:
        """Return the vector's non-zero entries as ``(slot, weight)`` pairs in ascending order."""


def predict(model: Model, inputs: Sequence[Any]) -> tuple[list[Any], list[str | None]]:
    """Run batch inference and return the output and error message for each input. None inputs yield None.

    Failed batches are bisected and retried, so a bad input affects only its own output. Model loading errors fail
    the task, since continuing would publish a table containing only errors.
    """
    predict_fn = _load_cached_model(model)
    outputs: list[Any] = [None] * len(inputs)
    errors: list[str | None] = [None] * len(inputs)
    valid_indices = [index for index, value in enumerate(inputs) if value is not None]
    # Use a queue because a recursive closure would create a reference cycle and keep every batch in memory until
    # the infrequent cyclic garbage collection runs.
    pending = deque(
        valid_indices[start : start + BATCH_SIZE]
        for start in range(0, len(valid_indices), BATCH_SIZE)
    )
    while pending:
        indices = pending.popleft()
        try:
            for index, output in list(
                zip(
                    indices,
                    predict_fn([inputs[index] for index in indices]),
                    strict=True,
                )
            ):
                outputs[index] = output
        except Exception as exc:
            if len(indices) == 1:
                errors[indices[0]] = f"{type(exc).__name__}: {exc}"
            else:
                pending.appendleft(indices[len(indices) // 2 :])
                pending.appendleft(indices[: len(indices) // 2])
    return outputs, errors


@functools.lru_cache(maxsize=4)
def _load_cached_model(model: Model) -> Callable[[Sequence[Any]], Sequence[Any]]:
    """Load and cache a model per Python worker, since workers are reused across tasks."""
    return model.load()
