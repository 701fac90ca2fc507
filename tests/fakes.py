"""Fake models for tests. They are pickled by value because only the library is installed on the executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark import cloudpickle

from pictolex.models.base import Encoder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FunctionModel:
    """A model that applies a function to each input."""

    function: Callable[[Any], Any]

    def load(self) -> Callable[[Sequence[Any]], list[Any]]:
        return lambda inputs: [self.function(value) for value in inputs]


@dataclass(frozen=True)
class NegatedEncoder:
    """An encoder with the name and dimension of ``base`` but negated vectors, used to detect re-embedded rows."""

    base: Encoder

    @property
    def name(self) -> str:
        return self.base.name

    @property
    def dim(self) -> int:
        return self.base.dim

    def load(self) -> Callable[[Sequence[Any]], Any]:
        encode = self.base.load()
        return lambda inputs: -encode(inputs)


def shout(prompt: str) -> str:
    """Simulate a language model that returns the prompt in uppercase and raises if it contains 'boom'."""
    if "boom" in prompt:
        raise RuntimeError("cannot say that")
    return prompt.upper()


def shorter_is_better(pair: list[str]) -> float:
    return -float(len(pair[1]))
