"""A reranker trained on relevance labels: logistic regression on vector, lexical and language features."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_repeat,
    array_size,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from pictolex.functions.binding import select_once
from pictolex.functions.text import tokens
from pictolex.functions.vectors import cosine
from pictolex.learning.pairs import is_held_out
from pictolex.operators.rag.retrieval import QUESTION_KEY
from pictolex.runtime import materialize
from pictolex.sources.warehouse import Snapshot, Warehouse

# Relevance may be nonlinear in similarity; hinge features at these knots allow a piecewise-linear fit.
COSINE_KNOTS = (0.2, 0.4, 0.6, 0.8)
REGULARISATION = 0.002

_MIN_PROBABILITY = 1e-9
_ROC_BINS = 10_000


@dataclass(frozen=True)
class LearnedReranker:
    """A ``Reranker`` whose score is the probability that raters find the passage relevant."""

    model: LogisticRegressionModel

    @classmethod
    def load(cls, snapshot: Snapshot, table_name: str) -> LearnedReranker:
        return cls(
            LogisticRegressionModel.load(snapshot.table(table_name).properties["model"])
        )

    def __call__(self, pairs: DataFrame) -> DataFrame:
        return self.score_features(with_features(pairs))

    def score_features(self, pairs: DataFrame) -> DataFrame:
        """Add a ``score`` column, strictly between 0 and 1, to the output of ``with_features``."""
        probability = vector_to_array(col("probability"))[1]
        clipped = least(
            greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
        )
        return self.model.transform(pairs).select(
            *pairs.columns, clipped.alias("score")
        )


def with_features(pairs: DataFrame) -> DataFrame:
    """Add the ``cosine`` and model ``features`` columns to the output of ``enrich_pairs``."""
    question_tokens, passage_tokens = (
        array_distinct(tokens(coalesce(text_col, lit(""))))
        for text_col in ("question_text", "text")
    )
    with_cosine = pairs.withColumn(
        "cosine", coalesce(cosine("question_vector", "vector"), lit(0.0))
    )
    tokenized = select_once(
        with_cosine, "*", asked=question_tokens, offered=passage_tokens
    )
    return tokenized.select(
        *with_cosine.columns, array_to_vector(array(*_features())).alias("features")
    )


def train_reranker(
    warehouse: Warehouse, table_name: str, pairs: DataFrame
) -> DataFrame:
    """Fit a reranker on ``build_labelled_pairs`` output, save it, and score held-out pairs with the reloaded model.

    The table ``table_name`` stores the model path and held-out metrics for the model and a cosine similarity baseline.
    Returns ``(question_id, id, label, cosine, score)``.
    """
    examples = materialize(
        with_features(pairs)
        .select(QUESTION_KEY, "id", "label", "cosine", "features")
        .hint("rebalance")
    )
    train_df = examples.filter(~is_held_out()).select("label", "features")
    # One all-zero example per class keeps the fit finite when labels are scarce or all from one class.
    zero_features = array_to_vector(array_repeat(lit(0.0), len(_features()))).alias(
        "features"
    )
    prior_df = warehouse.spark.range(2, numPartitions=1).select(
        col("id").cast("int").alias("label"), zero_features
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(
        train_df.unionByName(prior_df)
    )

    model_path = f"{warehouse.root}/{table_name}-model-{uuid.uuid4().hex}"
    model.save(model_path)
    reloaded = LearnedReranker(LogisticRegressionModel.load(model_path))
    held_out = reloaded.score_features(examples.filter(is_held_out())).drop("features")
    with warehouse.transaction() as transaction:
        transaction.replace(
            table_name, evaluate_held_out(held_out), properties={"model": model_path}
        )
    return held_out


def evaluate_held_out(scored_pairs: DataFrame) -> DataFrame:
    """Return ``(scorer, n_pairs, auc, log_loss)`` for the 'model' and 'cosine' scorers.

    Log loss is null for 'cosine', which is not a probability. ROC AUC is computed from scores binned to four
    decimals, so no task has to sort all pairs.
    """

    def build_scorer_struct(scorer: str, score_col: str, loss: Column) -> Column:
        score_bin = floor(col(score_col) * _ROC_BINS)
        return struct(
            lit(scorer).alias("scorer"),
            score_bin.alias("bin"),
            loss.cast("double").alias("loss"),
        )

    log_loss = -log(when(col("label") == 1, col("score")).otherwise(1 - col("score")))
    scorer_structs = array(
        build_scorer_struct("model", "score", log_loss),
        build_scorer_struct("cosine", "cosine", lit(None)),
    )
    bins = (
        scored_pairs.select("label", inline(scorer_structs))
        .groupBy("scorer", "bin")
        .agg(
            count("*").alias("n"),
            F.sum("label").cast("double").alias("positives"),
            F.sum("loss").alias("loss"),
        )
    )
    negatives = col("n") - col("positives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("scorer").orderBy("bin"))
        - negatives / 2
    )
    return (
        bins.withColumn("wins", col("positives") * negatives_below)
        .groupBy("scorer")
        .agg(
            F.sum("n").alias("n_pairs"),
            try_divide(F.sum("wins"), F.sum("positives") * F.sum(negatives)).alias(
                "auc"
            ),
            (F.sum("loss") / F.sum("n")).alias("log_loss"),
        )
    )


def _features() -> list[Column]:
    similarity = col("cosine")
    n_shared_tokens = array_size(array_intersect("asked", "offered"))
    same_language = (
        (col("question_lang") == col("lang")).eqNullSafe(True).cast("double")
    )
    return [
        similarity,
        *[greatest(similarity - knot, lit(0.0)) for knot in COSINE_KNOTS],
        n_shared_tokens / greatest(array_size("asked"), lit(1)),
        log1p(n_shared_tokens),
        log1p(array_size("offered")),
        same_language,
        same_language * similarity,
    ]
