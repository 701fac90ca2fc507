"""Grade the severity of texts by ordinal regression on sparse word features.

Spark extracts features from the labelled documents and selects those whose occurrence depends on the grade. One weight
per selected feature, shared across all thresholds, is then fitted on the resulting small matrix. Scoring is one pass.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exp,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from pictolex.llm.core.batches import (
    Tokens,
    Words,
    count_per_text,
    hash_strings,
    group_by_text,
    ngrams,
    struct_array,
    text_udf,
)
from pictolex.llm.core.counting import count_tokens
from pictolex.llm.core.documents import select_texts
from pictolex.llm.core.examples import sample_labels
from pictolex.llm.filters.ordinal import OrdinalDataset, fit_cumulative_link
from pictolex.runtime import materialize, materialize_with_metrics

# Word prefixes of these lengths serve as language-independent stems.
STEM_LENGTHS = (3, 5, 7)
# Term frequencies are normalized per this many words. The same amount is added to each text's length as smoothing, so
# that a single word in a very short text does not dominate.
PASSAGE_WORDS = 100
SHINGLE_WORDS = 5


class SparseFeatures(NamedTuple):
    """One entry per distinct (text, feature) pair: the text index, the feature hash or column index, and the value."""

    owners: np.ndarray
    keys: np.ndarray
    values: np.ndarray


def word_features(texts: pa.Array) -> SparseFeatures:
    """Extract word and stem features from ``texts``, with values of log(1 + normalized term frequency)."""
    words = Words.normalized(texts)
    encoded = words.values.dictionary_encode()
    length_norms = 1 + np.bincount(words.owners, minlength=len(texts)) / PASSAGE_WORDS
    parts = []
    for prefix_length in (None, *STEM_LENGTHS):
        stems = pc.utf8_slice_codeunits(
            encoded.dictionary, 0, prefix_length
        ).dictionary_encode()
        text_idx, codes, counts = count_per_text(
            stems.indices.take(encoded.indices).to_numpy(), words.owners
        )
        keys = hash_strings(stems.dictionary)[codes] ^ (prefix_length or 0)
        parts.append((text_idx, keys, np.log1p(counts / length_norms[text_idx])))
    return SparseFeatures(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with one weight per hash in ``features`` and ``thresholds`` between the ascending ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_features: int = 1024,
        max_entries: int = 1 << 23,
        penalty: float = 0.01,
    ) -> SeverityModel:
        """Train on at most ``max_examples`` documents that have an integer ``grade`` in ``labels``.

        The most informative features are selected, up to ``max_features`` features and ``max_entries`` non-zero
        values in total, which bounds the size of the training matrix.

        Null grades and ids are ignored, and exact and near duplicates count once. If the examples have only one grade,
        the model always predicts it; with no examples, it always predicts grade 0.
        """
        labelled = select_texts(docs).join(
            sample_labels(labels, col("grade"), max_examples), "doc_id"
        )
        examples = _deduplicate_examples(labelled)
        grade_counts = dict(sorted(examples.groupBy("label").count().collect()))
        if len(grade_counts) < 2:
            return cls(
                np.zeros(0, np.int64), np.zeros(0), (), tuple(grade_counts) or (0,)
            )

        features = _select_features(examples, grade_counts, max_features, max_entries)
        vectorize_udf = text_udf(
            functools.partial(_sparse_rows, features),
            "array<struct<column: int, value: float>>",
        )
        table = (
            examples.select("doc_id", "label", vectorize_udf("text").alias("row"))
            .toArrow()
            .sort_by("doc_id")
        )
        rows = table["row"].combine_chunks()
        ranks = np.searchsorted(list(grade_counts), table["label"].to_numpy())
        columns, values = (field.to_numpy() for field in rows.flatten().flatten())
        dataset = OrdinalDataset(
            pc.list_parent_indices(rows).to_numpy(),
            columns,
            values,
            ranks,
            len(features),
        )
        weights, thresholds = fit_cumulative_link(dataset, penalty)
        return cls(features, weights, tuple(thresholds.tolist()), tuple(grade_counts))

    def grade(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, expected_severity, grade, toxic_probability, toxic) for every row.

        ``grade`` is the median of the predicted distribution, and ``toxic`` is true if it is above 0. An empty or null
        text is graded like any text with none of the selected features. Null and duplicate ids do not affect scoring.
        Texts are never truncated, other columns are ignored, and empty input returns an empty result.
        """

        def score(texts: pa.Array) -> pa.Array:
            text_idx, columns, values = _lookup_features(self.features, texts)
            return pa.array(
                np.bincount(text_idx, self.weights[columns] * values, len(texts)),
                pa.float64(),
            )

        latent = col("latent")
        # P(grade >= g) for each grade g, and each grade's increment over the previous one.
        probs = [
            lit(1.0),
            *(1 / (1 + exp(threshold - latent)) for threshold in self.thresholds),
        ]
        deltas = np.diff(self.grades, prepend=0).tolist()
        toxic_prob = next(
            (prob for grade, prob in zip(self.grades, probs) if grade > 0), lit(0.0)
        )
        return (
            select_texts(docs)
            .select("doc_id", text_udf(score, "double")("text").alias("latent"))
            .select(
                "doc_id",
                sum(delta * prob for delta, prob in zip(deltas, probs)).alias(
                    "expected_severity"
                ),
                sum(
                    delta * (prob > 0.5).cast("int")
                    for delta, prob in zip(deltas, probs)
                ).alias("grade"),
                toxic_prob.alias("toxic_probability"),
                (toxic_prob > 0.5).alias("toxic"),
            )
        )


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate each label's examples by id, then by MinHash, which near duplicates usually share.

    Otherwise every rare word in a heavily duplicated toxic text would look like strong evidence.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingles, _ = ngrams(Words.normalized(texts).hashed(), SHINGLE_WORDS)
        min_hashes = hash_strings(texts)
        np.minimum.at(min_hashes, shingles.owners, shingles.keys)
        return pa.array(min_hashes)

    hashed = labelled.withColumn("sketch", text_udf(compute_minhash, "bigint")("text"))
    hashed = materialize(hashed.withColumn("number", monotonically_increasing_id()))
    first_per_id = hashed.groupBy("doc_id", "label").agg(
        F.min(struct("sketch", "number")).alias("first")
    )
    selected = first_per_id.groupBy("label", "first.sketch").agg(
        min_by("first.number", "doc_id").alias("number")
    )
    # Safe to broadcast: the row count is bounded by the number of sampled labels.
    return hashed.join(broadcast(materialize(selected)), "number", "left_semi")


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], limit: int, max_entries: int
) -> np.ndarray:
    """Select the top features by G-statistic, requiring each to exceed the maximum expected by chance."""

    def extract_distinct_features(texts: pa.Array) -> Iterator[Tokens]:
        text_idx, keys, _ = word_features(texts)
        yield Tokens(keys, text_idx)

    doc_freqs = (
        count_tokens(examples, extract_distinct_features)
        .groupBy("token")
        .agg(
            *(
                F.sum(when(col("label") == grade, col("n")).otherwise(0)).alias(
                    f"n{grade}"
                )
                for grade in grade_counts
            )
        )
    )
    totals = {f"n{grade}": count for grade, count in grade_counts.items()}
    stats = doc_freqs.select(
        "token", sum(map(col, totals)).alias("entries"), _g_statistic(totals).alias("g")
    )
    stats, metrics = materialize_with_metrics(stats)
    significant = stats.filter(col("g") > 2 * float(np.log(metrics["n"] + 1)))
    top_features = (
        significant.orderBy(desc(F.round("g", 6)), "token").limit(limit).toArrow()
    )
    return top_features["token"].to_numpy()[
        top_features["entries"].to_numpy().cumsum() <= max_entries
    ]


def _g_statistic(totals: dict[str, int]) -> Column:
    """Compute the G-test (likelihood ratio) statistic for independence of feature and grade.

    ``totals`` maps each grade's document frequency column to the total number of documents with that grade.
    """
    rate = sum(col(name) for name in totals) / sum(totals.values())

    def term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    return sum(
        term(col(name), total * rate) + term(total - col(name), total * (1 - rate))
        for name, total in totals.items()
    )


def _lookup_features(features: np.ndarray, texts: pa.Array) -> SparseFeatures:
    """Extract the features of ``texts`` that appear in ``features``, keyed by their index in that array."""
    text_idx, keys, values = word_features(texts)
    columns = pd.Index(features).get_indexer(keys)
    matched = np.flatnonzero(columns >= 0)
    matched = matched[np.lexsort((columns[matched], text_idx[matched]))]
    return SparseFeatures(text_idx[matched], columns[matched], values[matched])


def _sparse_rows(features: np.ndarray, texts: pa.Array) -> pa.Array:
    text_idx, columns, values = _lookup_features(features, texts)
    return group_by_text(
        struct_array(column=columns, value=values), text_idx, len(texts)
    )
