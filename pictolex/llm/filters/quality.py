"""Select documents that resemble a target distribution by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are estimated over hashed unigrams and bigrams: a target model from the documents labelled
good, and a raw model from all documents. A document's importance weight is the ratio of its probabilities under the
two. Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement, in proportion
to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, pmod, xxhash64

from pictolex.llm.core.batches import Tokens, Words, ngrams, text_udf
from pictolex.llm.core.counting import count_tokens, kth_largest
from pictolex.llm.core.documents import select_texts, text_or_empty
from pictolex.llm.core.examples import sample_labels, deterministic_uniform
from pictolex.runtime import materialize_with_metrics

BAD, GOOD = 0, 1
# Hold out one in this many good examples from the target model, to estimate how unseen good documents score.
HOLDOUT_MODULUS = 4
# The threshold may admit up to this fraction more bad examples in exchange for a wider margin from the good ones.
ERROR_TOLERANCE = 0.005


@dataclass(frozen=True)
class ResamplingResult:
    """Resampling output. ``scores`` contains (doc_id, log_weight, sampling_key, kept) for every row.

    ``keeps`` is a predicate equivalent to ``kept``. It uses only a row's id and text, so filtering needs no shuffle.
    """

    scores: DataFrame
    keeps: Column


@dataclass(frozen=True)
class ImportanceResampler:
    """Resamples documents by importance weight.

    ``max_examples`` caps the labelled documents used; the raw model and the selection cover all documents.
    The log weight of a text with more than ``passage_features`` n-grams is normalized to that length to avoid length
    bias. ``smoothing`` is a pseudocount added to each bucket's observed and expected target counts. It shrinks sparse
    buckets towards the raw model, so a small target set does not penalize rare words.
    """

    buckets: int = 1 << 14
    max_examples: int = 200_000
    passage_features: int = 256
    smoothing: float = 8.0
    seed: int = 0

    def resample(
        self, docs: DataFrame, labels: DataFrame, k: int | None = None
    ) -> ResamplingResult:
        """Sample ``k`` rows of ``docs``, given ``labels`` with ``doc_id`` and ``quality`` (1 good, 0 bad).

        ``k`` defaults to the number of documents whose weight exceeds the threshold that best separates held-out good
        examples from bad ones; if either class is missing, every document is kept. An empty or null text has
        log weight 0. Rows with the same id and text get the same sampling key, and all rows tied at the cutoff are
        kept. Rows with a null id are treated as unlabelled.

        Texts are never truncated, other columns are ignored, and empty input returns an empty result.
        """
        texts = select_texts(docs)
        examples = sample_labels(labels, col("quality") > 0, self.max_examples)
        log_weight = self._log_weight(texts.join(examples, "doc_id", "left"))
        gumbel = -log(
            -log(
                deterministic_uniform(
                    lit(self.seed), col("doc_id").cast("bigint"), text_or_empty()
                )
            )
        )

        key = col("sampling_key")
        scored = texts.select(
            "doc_id", log_weight.alias("log_weight"), gumbel.alias("gumbel")
        )
        scored = scored.select(
            "doc_id",
            "log_weight",
            (col("log_weight") + col("gumbel")).alias("sampling_key"),
        )
        scored, metrics = materialize_with_metrics(
            scored, low=F.min(key), high=F.max(key)
        )
        if k is None:
            k = scored.filter(
                col("log_weight") > _select_threshold(scored.join(examples, "doc_id"))
            ).count()
        if 0 < k < metrics["n"]:
            cutoff = kth_largest(
                scored, "sampling_key", k, metrics["low"], metrics["high"]
            )
        else:
            cutoff = -math.inf if k > 0 else math.inf
        return ResamplingResult(
            scored.withColumn("kept", key >= cutoff), log_weight + gumbel >= cutoff
        )

    def features(self, texts: pa.Array) -> Iterator[Tokens]:
        """Yield the hash buckets of all unigrams and bigrams. Tokens are case-sensitive and include punctuation.

        Bigrams that repeat the previous one all map to bucket 0, so repetition is detected even for rare words.
        """
        words = Words.between_spaces(
            pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", r" \0 ")
        ).hashed()
        bigrams, _ = ngrams(words, 2)
        is_repeat = (np.diff(bigrams.keys, prepend=0) == 0) & (
            np.diff(bigrams.owners, prepend=-1) == 0
        )
        yield Tokens(words.keys % (self.buckets - 1) + 1, words.owners)
        yield Tokens(
            np.where(is_repeat, 0, bigrams.keys % (self.buckets - 1) + 1),
            bigrams.owners,
        )

    def log_ratios(self, labelled: DataFrame) -> np.ndarray:
        """Compute log(target probability / raw probability) per bucket in one pass over (doc_id, text, label)."""
        flagged = labelled.select(
            "text", coalesce(_is_target(), lit(False)).cast("int").alias("label")
        )
        table = count_tokens(flagged, self.features).toArrow()
        counts = np.zeros((2, self.buckets))
        counts[table["label"].to_numpy(), table["token"].to_numpy()] = table[
            "n"
        ].to_numpy()
        raw_probs = (counts.sum(axis=0) + 1) / (counts.sum() + self.buckets)
        target_probs = (
            raw_probs
            * (counts[GOOD] + self.smoothing)
            / (raw_probs * counts[GOOD].sum() + self.smoothing)
        )
        return np.log(target_probs / target_probs.sum() / raw_probs)

    def _log_weight(self, labelled: DataFrame) -> Column:
        broadcast_ratios = labelled.sparkSession.sparkContext.broadcast(
            self.log_ratios(labelled)
        )

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            totals = np.zeros(len(texts))
            feature_counts = np.zeros(len(texts))
            for buckets, text_idx in self.features(texts):
                totals += np.bincount(
                    text_idx, broadcast_ratios.value[buckets], len(texts)
                )
                feature_counts += np.bincount(text_idx, minlength=len(texts))
            return pa.array(
                totals
                * self.passage_features
                / np.maximum(feature_counts, self.passage_features)
            )

        return text_udf(compute_log_weights, "double")(text_or_empty())


def _is_target() -> Column:
    return (col("label") == GOOD) & (pmod(xxhash64("doc_id"), HOLDOUT_MODULUS) != 0)


def _select_threshold(examples: DataFrame) -> float:
    """Return a log-weight threshold with near-minimal holdout error, midway between two adjacent log weights."""
    holdout = (
        examples.filter(~_is_target())
        .groupBy("doc_id", "label")
        .agg(F.min("log_weight").alias("log_weight"))
    )
    table = holdout.toArrow()
    unique_weights, weight_idx = np.unique(
        table["log_weight"].to_numpy(), return_inverse=True
    )
    is_good = table["label"].to_numpy() == GOOD
    if is_good.all() or not is_good.any():
        return -math.inf
    # Cost of dropping everything up to each weight: good documents lost minus bad documents removed.
    costs = np.cumsum(np.bincount(weight_idx, np.where(is_good, HOLDOUT_MODULUS, -1)))[
        :-1
    ]
    if not len(costs) or costs.min() >= 0:
        return -math.inf
    threshold_idx = np.argmax(costs <= (1 - ERROR_TOLERANCE) * costs.min())
    return float(unique_weights[threshold_idx : threshold_idx + 2].mean())
