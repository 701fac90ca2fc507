"""Labelled question-passage pairs for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pictolex.functions.vectors import is_usable
from pictolex.operators.rag.evaluation import is_relevant, pair_grades
from pictolex.operators.rag.rerank import enrich_pairs
from pictolex.operators.rag.retrieval import QUESTION_KEY
from pictolex.runtime import spread

# Hold out one in every N questions so that models are evaluated on unseen questions.
HOLD_OUT_EVERY = 5


def build_labelled_pairs(
    judgments: DataFrame, questions: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return ``enrich_pairs`` rows for judged pairs with two usable vectors; ``label`` is 1 if relevant, else 0."""
    labels = pair_grades(judgments).select(
        QUESTION_KEY, "id", is_relevant().cast("int").alias("label")
    )
    return enrich_pairs(
        spread(labels),
        questions.filter(is_usable("text_vector")),
        passages.filter(is_usable("vector")),
    )


def is_held_out() -> Column:
    """Return whether a row's question belongs to the held-out set."""
    return col(QUESTION_KEY) % HOLD_OUT_EVERY == 0
