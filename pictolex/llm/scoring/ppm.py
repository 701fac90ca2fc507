"""Prediction by partial matching (Cleary and Witten, 1984) with escape method C, pretrained on a corpus.

Each byte is encoded in the longest context in which it was observed. Every longer context emits an escape, whose
count is its number of distinct symbols, and those symbols are excluded from the shorter contexts. Bytes unseen even
in the empty context fall back to a uniform distribution over the remaining bytes.

The trie is stored as a table. All orders are counted from the same texts, so a node's symbols are a subset of its
parent's. The exclusions at a node are therefore exactly the symbols of the child that escaped, and their total count
can be precomputed per node.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lit,
    log10,
    shiftright,
    size,
    try_element_at,
    when,
)

from pictolex.llm.core.batches import Tokens, byte_grams
from pictolex.llm.core.counting import count_tokens
from pictolex.llm.core.documents import select_texts
from pictolex.llm.scoring.additive import AdditiveModel
from pictolex.llm.scoring.contexts import (
    ALPHABET_SIZE,
    context_counts,
    contexts_of,
    node_aggregates,
    symbol_of,
)
from pictolex.operators.joins import lookup_join
from pictolex.runtime import materialize

DEFAULT_ORDER = 5
# Sentinel for the uniform distribution that the empty context backs off to; no trie node has this key.
FALLBACK_CONTEXT = 0


def train_ppm(docs: DataFrame, order: int = DEFAULT_ORDER) -> AdditiveModel:
    """Train a model for ``score_texts`` on ASCII-lowercased UTF-8 bytes followed by an end-of-text marker.

    A null or empty text yields only the marker. With no training texts, every byte has probability 1/256.
    """
    return ppm_model(build_trie(docs, order), order)


def build_trie(docs: DataFrame, order: int = DEFAULT_ORDER) -> DataFrame:
    """Return (context, counts, total, excluded) for every context of up to ``order`` bytes in ``docs``.

    ``counts`` maps each symbol observed after the context (at most 256) to its frequency. ``excluded`` is the total
    frequency of those symbols in the parent node.
    """
    grams = count_tokens(
        select_texts(docs).withColumn("label", lit(0)),
        functools.partial(_lowercase_ngrams, order=order),
    )
    edges = materialize(context_counts(grams, order).drop("label"))
    parents = edges.select(
        col("context").alias("parent"), "symbol", col("n").alias("n_in_parent")
    )
    joined = edges.withColumn("parent", shiftright("context", 8)).join(
        parents, ["parent", "symbol"], "left"
    )
    nodes = joined.repartition("context").groupBy("context")
    return materialize(
        nodes.agg(*node_aggregates(), F.sum("n_in_parent").alias("excluded"))
    )


def ppm_model(trie: DataFrame, order: int) -> AdditiveModel:
    """Create a model from the output of ``build_trie``, either freshly built or loaded from storage."""
    sentinel_bit = 1 << 8 * order
    leaves = trie.filter(col("context") >= sentinel_bit)
    edges = leaves.select(
        "context", (col("total") + size("counts")).alias("mass"), explode("counts")
    )
    seen_ngrams = edges.select(
        (
            col("key").cast("bigint") * sentinel_bit + col("context") - sentinel_bit
        ).alias("token"),
        col("value").alias("n"),
        log10(col("value") / col("mass")).alias("log10p"),
    )
    return AdditiveModel(
        functools.partial(_lowercase_ngrams, order=order),
        seen_ngrams,
        functools.partial(_score_with_backoff, trie, order),
    )


def _lowercase_ngrams(texts: pa.Array, order: int) -> Iterator[Tokens]:
    return byte_grams(pc.ascii_lower(texts), order)


def _score_with_backoff(trie: DataFrame, order: int, grams: DataFrame) -> DataFrame:
    """Compute (token, log10p) by backing off from each n-gram's longest known context towards the root."""
    contexts = array(*contexts_of("token", order), lit(FALLBACK_CONTEXT))
    ngram_contexts = grams.select("token", explode(contexts).alias("context"))
    path_nodes = lookup_join(ngram_contexts, trie, ["context"], row_key=["token"])
    path_nodes = path_nodes.filter(
        col("total").isNotNull() | (col("context") == FALLBACK_CONTEXT)
    ).select(
        "token",
        "context",
        "total",
        "excluded",
        size("counts").alias("kinds"),
        try_element_at("counts", symbol_of("token", order)).alias("n"),
    )
    step_scores = path_nodes.select("token", log10(_step_probability()).alias("log10p"))
    return step_scores.groupBy("token").agg(F.sum("log10p").alias("log10p"))


def _step_probability() -> Column:
    """Return the symbol or escape probability at one backoff step, or 1 if the node has nothing to encode."""
    backoff_window = Window.partitionBy("token").orderBy(desc("context"))
    n_excluded_symbols = lag("kinds", 1, 0).over(backoff_window)
    n_new_symbols = col("kinds") - n_excluded_symbols
    denominator = (
        col("total") - lag("excluded", 1, 0).over(backoff_window) + n_new_symbols
    )
    return (
        when(lag("n").over(backoff_window).isNotNull(), 1.0)
        .when(
            col("context") == FALLBACK_CONTEXT, 1 / (ALPHABET_SIZE - n_excluded_symbols)
        )
        .when(n_new_symbols == 0, 1.0)
        .otherwise(coalesce("n", n_new_symbols) / denominator)
    )
