"""A bounded, reproducible sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, shiftrightunsigned, xxhash64

from pictolex.runtime import materialize, materialize_with_metrics


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value strictly between 0 and 1 that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def sample_labels(labels: DataFrame, label: Column, max_examples: int) -> DataFrame:
    """Return (doc_id, label) for at most ``max_examples`` documents, with a broadcast hint.

    Rows with a null id or label are ignored. A document with multiple labels gets the highest one.
    """
    examples = labels.select("doc_id", label.cast("int").alias("label")).dropna()
    examples, metrics = materialize_with_metrics(
        examples.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    if metrics["n"] > max_examples:
        sample_key = deterministic_uniform(lit("sample"), "doc_id")
        examples = materialize(
            examples.filter(sample_key < max_examples / metrics["n"])
            .orderBy(sample_key)
            .limit(max_examples)
        )
    return broadcast(examples)
