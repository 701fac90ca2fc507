"""Score texts under models whose tables may be far too large to broadcast.

Under these models a text's log-probability is a sum over its tokens. A bounded number of the most frequent tokens are
broadcast and summed map-side. The remaining tokens are joined to the model's table, so the result is exact for a model
of any size, and the hot keys that would skew the join are excluded from it.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from pictolex.llm.core.batches import (
    Tokenize,
    count_per_text,
    group_by_text,
    struct_array,
    text_udf,
)
from pictolex.llm.core.counting import most_frequent
from pictolex.llm.core.documents import select_texts
from pictolex.runtime import run_concurrently, materialize

BROADCAST_TOKENS = 1 << 20
PARTIAL_SCORE_SCHEMA = "struct<n_tokens: bigint, log10p: double, rest: array<struct<token: bigint, times: bigint>>>"


@dataclass(frozen=True)
class AdditiveModel:
    """A model that scores a text by summing its tokens' log-probabilities.

    ``seen`` contains (token, n, log10p) for the training vocabulary. ``price_unseen`` maps distinct out-of-vocabulary
    tokens to (token, log10p).
    """

    tokenize: Tokenize
    seen: DataFrame
    price_unseen: Callable[[DataFrame], DataFrame]


def score_texts(
    docs: DataFrame, broadcast_tokens: int = BROADCAST_TOKENS, **models: AdditiveModel
) -> DataFrame:
    """Return each row's doc_id and one (n_tokens, n_known, log10p) struct column per model, named after the model.

    A null text is scored as empty, and rows with a null or duplicate id are scored independently.
    Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    return score_rows(select_texts(docs), ["doc_id"], models, broadcast_tokens)


def score_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    models: Mapping[str, AdditiveModel],
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> DataFrame:
    """Return ``keep_cols`` and each model's scores for the ``text`` column, which must not contain nulls.

    The texts are scanned once for all models. ``broadcast_tokens`` affects the query plan but not the result.
    """
    spark = df.sparkSession
    partial_cols = run_concurrently(
        spark,
        *(
            functools.partial(_partial_score, model, broadcast_tokens)
            for model in models.values()
        ),
    )
    row_id = monotonically_increasing_id().alias("row")
    partials = materialize(
        df.select(
            row_id,
            *keep_cols,
            *(col.alias(name) for name, col in zip(models, partial_cols)),
        )
    )

    tasks = [
        functools.partial(
            _score_remaining_tokens,
            partials.select("row", inline(f"{name}.rest")),
            models[name],
        )
        for name in models
    ]
    scores = partials.select(
        "row",
        *keep_cols,
        *(F.col(name).dropFields("rest").alias(name) for name in models),
    )
    for name, remaining_scores in zip(models, run_concurrently(spark, *tasks)):
        total = struct(
            F.col(f"{name}.n_tokens"),
            (F.col(f"{name}.n_tokens") - coalesce("n_unseen", lit(0))).alias("n_known"),
            (F.col(f"{name}.log10p") + coalesce("rest_log10p", lit(0.0))).alias(
                "log10p"
            ),
        )
        scores = (
            scores.join(remaining_scores, "row", "left")
            .withColumn(name, total)
            .drop("n_unseen", "rest_log10p")
        )
    return scores.drop("row")


def _partial_score(model: AdditiveModel, limit: int) -> Column:
    table = most_frequent(model.seen, limit).select("token", "log10p").toArrow()
    log_probs = pd.Series(table["log10p"].to_numpy(), table["token"].to_numpy())
    broadcast_log_probs = model.seen.sparkSession.sparkContext.broadcast(log_probs)
    return text_udf(
        functools.partial(_sum_frequent, model.tokenize, broadcast_log_probs),
        PARTIAL_SCORE_SCHEMA,
    )("text")


def _sum_frequent(
    tokenize: Tokenize, frequent: Broadcast[pd.Series], texts: pa.Array
) -> pa.Array:
    """Return each text's token count, the summed log10p of its frequent tokens, and a count per remaining token."""
    n_tokens = np.zeros(len(texts), np.int64)
    log_prob_sums = np.zeros(len(texts))
    unmatched = []
    for keys, text_idx in tokenize(texts):
        token_idx = frequent.value.index.get_indexer(keys)
        matched = token_idx >= 0
        n_tokens += np.diff(
            np.searchsorted(text_idx, np.arange(len(texts) + 1, dtype=text_idx.dtype))
        )
        log_prob_sums += np.bincount(
            text_idx[matched], frequent.value.to_numpy()[token_idx[matched]], len(texts)
        )
        unmatched.append((keys[~matched], text_idx[~matched]))
    keys, text_idx = (np.concatenate(column) for column in zip(*unmatched))
    codes, tokens = pd.factorize(keys)
    text_idx, codes, counts = count_per_text(codes, text_idx)
    remaining_tokens = group_by_text(
        struct_array(token=tokens[codes], times=counts), text_idx, len(texts)
    )
    return struct_array(n_tokens=n_tokens, log10p=log_prob_sums, rest=remaining_tokens)


def _score_remaining_tokens(occurrences: DataFrame, model: AdditiveModel) -> DataFrame:
    """Join (row, token, times) to the model and aggregate to (row, rest_log10p, n_unseen).

    A token that is rare in training can still be a hot key here. Both sides of the join are plain shuffles of
    checkpoints, which lets adaptive query execution split the skewed partitions.
    """
    tokens = materialize(
        occurrences.select("token")
        .distinct()
        .join(model.seen.drop("n"), "token", "left")
    )
    unseen = materialize(
        model.price_unseen(tokens.filter(F.col("log10p").isNull()).select("token"))
    )
    log_probs = (
        tokens.dropna()
        .withColumn("is_unseen", lit(0))
        .unionByName(unseen.withColumn("is_unseen", lit(1)))
    )
    return (
        occurrences.join(log_probs, "token")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.col("log10p")).alias("rest_log10p"),
            F.sum(F.col("times") * F.col("is_unseen")).alias("n_unseen"),
        )
    )
