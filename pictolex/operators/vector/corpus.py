"""Retrieval corpus: a DataFrame searched exactly, or a stored IVF index searched by probing a subset of its cells."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from pictolex.operators.vector.exact import exact_search
from pictolex.operators.vector.ivf import InvertedFile
from pictolex.operators.vector.search import Search


class ProbedIndex(NamedTuple):
    file: InvertedFile
    probes: int


Corpus = DataFrame | ProbedIndex


def nearest(queries: DataFrame, corpus: Corpus, search: Search) -> DataFrame:
    if isinstance(corpus, ProbedIndex):
        return corpus.file.search(queries, search, corpus.probes)
    return exact_search(queries, corpus, search)
