"""Answer generation: transform questions and their rendered prompts into answers with source attribution."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct, xxhash64
from pyspark.sql.types import LongType, StringType

from pictolex.models.base import Model, predict
from pictolex.models.generators import (
    Answer,
    AnswerRequest,
    ExtractiveGenerator,
    PromptedGenerator,
)
from pictolex.operators.inference import derive_columns
from pictolex.operators.rag.retrieval import QUESTION_KEY
from pictolex.operators.text.bm25 import TextIndex, analyze

Answerer = Callable[[DataFrame, DataFrame], DataFrame]

PROMPTS_PER_TASK = 256


def extractive_answerer(
    index: TextIndex, stop_words: DataFrame, generator: Model = ExtractiveGenerator()
) -> Answerer:
    """Build an answerer that extracts context sentences, weighting question terms by their IDF in ``index``."""

    def answer(questions: DataFrame, prompts: DataFrame) -> DataFrame:
        weights = index.weigh(
            analyze(questions, QUESTION_KEY, stop_words), QUESTION_KEY
        )
        return generate(prompts, generator, weights.withColumnRenamed("idf", "weight"))

    return answer


def model_answerer(language_model: Model) -> Answerer:
    """Build an answerer that completes each prompt with a text-to-text model."""

    def answer(questions: DataFrame, prompts: DataFrame) -> DataFrame:
        # Prompts are small but slow to process; size-based partitioning would put thousands in one task.
        n_tasks = max(
            prompts.sparkSession.sparkContext.defaultParallelism,
            questions.count() // PROMPTS_PER_TASK,
        )
        return generate(
            prompts.repartition(n_tasks, xxhash64(QUESTION_KEY)),
            PromptedGenerator(language_model),
        )

    return answer


def generate(
    prompts: DataFrame, generator: Model, weights: DataFrame | None = None
) -> DataFrame:
    """Run the generator on each prompt, its context and its ``(question_id, term, weight)`` rows.

    Returns each question's ``prompt``, ``answer`` and sources (``source_id``, ``passage_ids``, ``n_passages``,
    ``image_path``). If the generator fails on a question, only that row has an ``error`` instead of an answer.
    """

    def generate_batch(requests: pa.StructArray) -> list[pa.Array]:
        outputs, errors = predict(
            generator, [_build_request(**request) for request in requests.to_pylist()]
        )
        texts, source_ids = zip(*[output or Answer() for output in outputs])
        return [
            pa.array(texts, pa.string()),
            pa.array(source_ids, pa.int64()),
            pa.array(errors, pa.string()),
        ]

    request_cols = ["prompt", "question", "passages"]
    if weights is not None:
        term_weights = weights.groupBy(QUESTION_KEY).agg(
            collect_list(struct("term", "weight")).alias("weights")
        )
        prompts = prompts.join(term_weights, QUESTION_KEY, "left")
        request_cols = [*request_cols, "weights"]
    prompts_with_sources = prompts.withColumn("passage_ids", col("passages.id")).fillna(
        {"n_passages": 0}
    )
    keep_cols = [QUESTION_KEY, "prompt", "n_passages", "passage_ids", "image_path"]
    output_types = {
        "answer": StringType(),
        "source_id": LongType(),
        "error": StringType(),
    }
    return derive_columns(
        prompts_with_sources,
        keep_cols,
        struct(*request_cols),
        generate_batch,
        **output_types,
    )


def _build_request(
    prompt: str,
    question: str | None,
    passages: list[dict] | None,
    weights: list[dict] | None = None,
) -> AnswerRequest:
    context = [(passage["id"], passage["text"]) for passage in passages or ()]
    return AnswerRequest(
        prompt,
        question or "",
        context,
        {entry["term"]: entry["weight"] for entry in weights or ()},
    )
