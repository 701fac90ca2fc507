"""Classify URLs by their likelihood ratio under models of allowed and blocked URLs.

Two variable-order Markov models over the characters (UTF-8 bytes) of host and path are trained on URLs with a known
verdict. A URL's score is the difference between its per-character log-likelihoods. Platt scaling, fitted on held-out
URLs, converts the score to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exp,
    pmod,
    struct,
    when,
    xxhash64,
)

from pictolex.llm.filters.ordinal import sigmoid
from pictolex.llm.filters.url_rules import ALLOW, BLOCK, Rule, apply_rules
from pictolex.llm.scoring.additive import score_rows
from pictolex.llm.scoring.markov import ACCEPTED, REJECTED, train_markov_ratio
from pictolex.runtime import materialize

# Hold out one in this many URLs from training, for calibration.
HOLDOUT_MODULUS = 5
NEWTON_STEPS = 50


@dataclass(frozen=True)
class UrlFilter:
    """A classifier with up to ``order`` bytes of context that allows URLs with probability >= ``threshold``."""

    order: int = 4
    threshold: float = 0.5

    def judge(self, pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Classify each (page_id, url) by ``rules``, falling back to models trained on the URLs the rules matched.

        Every row gets a verdict, regardless of its id; a null or malformed URL is treated as empty.
        URLs are never truncated, other columns are ignored, and empty input returns an empty result.
        """
        return self.complete(apply_rules(pages, rules))

    def complete(self, urls: DataFrame) -> DataFrame:
        """Predict null ``verdict`` values from ``host`` and ``path``, and add log_ratio and allow_probability.

        Both classes are weighted equally in calibration. If either class has no held-out examples, the score is used
        directly as log-odds. With no examples of either class, the score is 0, so all unmatched URLs are allowed.
        """
        label = when(col("verdict") == ALLOW, ACCEPTED).when(
            col("verdict") == BLOCK, REJECTED
        )
        text = concat_ws("", "host", "path")
        is_held_out = pmod(xxhash64(text), HOLDOUT_MODULUS) == 0
        examples = (
            urls.filter(~is_held_out)
            .select(text.alias("text"), label.alias("label"))
            .dropna()
        )
        model = train_markov_ratio(examples, self.order)
        scored = score_rows(
            urls.select(struct("*").alias("own"), text.alias("text")),
            ["own"],
            {"ratio": model},
        )
        log_ratio_per_char = col("ratio.log10p") * math.log(10) / col("ratio.n_tokens")
        scored = materialize(
            scored.select("own.*", log_ratio_per_char.alias("log_ratio"))
        )
        slope, intercept = _calibrate(
            scored.filter(is_held_out)
            .select(label.alias("label"), "log_ratio")
            .dropna()
        )

        probability = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
        verdict = coalesce(
            "verdict", when(probability >= self.threshold, ALLOW).otherwise(BLOCK)
        )
        return scored.withColumns(
            {"verdict": verdict, "allow_probability": probability}
        )


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on a score histogram, whose size is bounded by the score range."""
    histogram = (
        scored.groupBy("label", F.round("log_ratio", 3).alias("score"))
        .count()
        .toArrow()
        .sort_by("score")
    )
    labels, scores, counts = (column.to_numpy() for column in histogram.columns)
    totals = np.bincount(labels, counts, 2)
    if not totals.all():
        return 1.0, 0.0
    # Platt's targets are smoothed away from 0 and 1, so the slope stays finite when the classes are separable.
    targets = np.where(
        labels == ACCEPTED,
        (totals[ACCEPTED] + 1) / (totals[ACCEPTED] + 2),
        1 / (totals[REJECTED] + 2),
    )
    weights = counts / totals[labels]
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (weights * (probs - targets)))
    return float(coefs[0]), float(coefs[1])
