"""Likelihood ratio of two byte-level variable-order Markov models with Witten-Bell smoothing.

P(symbol | context) = (count + kinds * P(symbol | context without its oldest byte)) / (total + kinds), where ``kinds``
is the number of distinct symbols observed after the context. An unseen context backs off to the next shorter one,
so the effective order depends on the training data.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    lit,
    log10,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from pictolex.llm.core.batches import byte_grams
from pictolex.llm.core.counting import count_tokens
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

REJECTED, ACCEPTED = 0, 1


def train_markov_ratio(examples: DataFrame, order: int) -> AdditiveModel:
    """Train a model on labelled texts whose ``log10p`` is log10(P(text | accepted) / P(text | rejected)).

    If either label has no examples, there is nothing to compare and the ratio defaults to 1.
    """
    tokenize = functools.partial(byte_grams, order=order)
    grams = materialize(count_tokens(examples, tokenize))
    nodes = materialize(
        context_counts(grams, order).groupBy("label", "context").agg(*node_aggregates())
    )
    scorer = functools.partial(_log_ratios, nodes, order)
    return AdditiveModel(
        tokenize,
        materialize(scorer(grams.groupBy("token").agg(F.sum("n").alias("n")))),
        scorer,
    )


def _log_ratios(nodes: DataFrame, order: int, grams: DataFrame) -> DataFrame:
    ngram_contexts = grams.withColumn(
        "context", explode(array(*contexts_of("token", order)))
    )
    count = zeroifnull(try_element_at("counts", symbol_of("token", order)))
    n_distinct = size("counts")
    node_stats = struct(
        "context", count.alias("count"), n_distinct.alias("kinds"), "total"
    )

    def interpolate(backoff_prob: Column, node: Column) -> Column:
        return (node["count"] + node["kinds"] * backoff_prob) / (
            node["total"] + node["kinds"]
        )

    def estimate_prob(label: int) -> Column:
        shortest_first = sort_array(
            collect_list(when(col("label") == label, node_stats))
        )
        return aggregate(shortest_first, lit(1 / ALPHABET_SIZE), interpolate)

    ratio = when(
        F.min("label") < F.max("label"),
        estimate_prob(ACCEPTED) / estimate_prob(REJECTED),
    ).otherwise(1.0)
    path_nodes = lookup_join(ngram_contexts, nodes, ["context"], row_key=["token"])
    return path_nodes.groupBy(*grams.columns).agg(log10(ratio).alias("log10p"))
