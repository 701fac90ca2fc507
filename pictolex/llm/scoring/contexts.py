"""Encode byte contexts as integers so that a context trie can be stored as a flat table.

A context is packed as a leading 1 bit followed by its bytes, with the oldest byte least significant. Shifting right
by eight bits drops the oldest byte and gives the parent node in the trie. The empty context is 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    map_from_entries,
    shiftright,
    struct,
)

ALPHABET_SIZE = 256
MAX_ORDER = 6


def symbol_of(ngram_col: str, order: int) -> Column:
    return shiftright(ngram_col, 8 * order).cast("int")


def contexts_of(ngram_col: str, order: int) -> list[Column]:
    """Return the contexts of an n-gram, from the longest to the empty context."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    sentinel_bit = 1 << 8 * order
    longest_context = col(ngram_col) % sentinel_bit + sentinel_bit
    return [
        shiftright(longest_context, 8 * n_dropped) for n_dropped in range(order + 1)
    ]


def context_counts(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Aggregate (label, token, n) n-gram counts into (label, context, symbol, n) for every context length."""
    contexts = explode(array(*contexts_of("token", order))).alias("context")
    edges = ngram_counts.select(
        "label", contexts, symbol_of("token", order).alias("symbol"), "n"
    )
    return edges.groupBy("label", "context", "symbol").agg(F.sum("n").alias("n"))


def node_aggregates() -> list[Column]:
    """Return per-context aggregates of ``context_counts``: a ``counts`` map of up to 256 symbols and its total."""
    return [
        map_from_entries(collect_list(struct("symbol", "n"))).alias("counts"),
        F.sum("n").alias("total"),
    ]
