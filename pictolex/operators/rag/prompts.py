"""Build RAG contexts and prompts for a small language model from retrieval hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    nullif,
    sort_array,
    struct,
)

from pictolex.functions.text import collapse_whitespace, fill_template, words
from pictolex.operators.rag.retrieval import (
    QUESTION_KEY,
    by_text_and_image,
    question_search,
)
from pictolex.operators.vector.corpus import Corpus, nearest

WORD_BUDGET = 200
PROMPT_TEMPLATE = "Context:\n{context}\nImage: {image}\nQuestion: {question}\nAnswer:"
MISSING_PLACEHOLDER = "(none)"


def assemble_contexts(hits: DataFrame, word_budget: int = WORD_BUDGET) -> DataFrame:
    """Concatenate each question's ranked ``(id, text)`` hits into a context of at most ``word_budget`` words.

    Whole passages are added in rank order until the next would exceed the budget; empty passages are skipped.
    Returns the columns ``question_id``, ``n_passages``, ``n_words``, ``passages`` and ``context``.
    """
    non_empty_hits = hits.withColumn("n_words", array_size(words("text"))).filter(
        col("n_words") > 0
    )
    cumulative_words = F.sum("n_words").over(
        Window.partitionBy(QUESTION_KEY).orderBy("rank")
    )
    within_budget = non_empty_hits.withColumn("so_far", cumulative_words).filter(
        col("so_far") <= word_budget
    )
    contexts = within_budget.groupBy(QUESTION_KEY).agg(
        count("*").cast("int").alias("n_passages"),
        F.sum("n_words").cast("int").alias("n_words"),
        sort_array(
            collect_list(
                struct("rank", "id", collapse_whitespace("text").alias("text"))
            )
        ).alias("passages"),
    )
    return contexts.withColumn("context", array_join("passages.text", "\n"))


def retrieve_contexts(
    questions: DataFrame, passages: Corpus, word_budget: int = WORD_BUDGET
) -> DataFrame:
    """Retrieve passages with each question's combined text and image vector and assemble them into a context."""
    hits = nearest(
        by_text_and_image(questions), passages, question_search(carry=["text"])
    )
    return assemble_contexts(hits, word_budget)


def render_prompts(
    questions: DataFrame,
    passages: Corpus,
    images: Corpus,
    template: str = PROMPT_TEMPLATE,
    word_budget: int = WORD_BUDGET,
) -> DataFrame:
    """Retrieve each question's context and top image in a shared text-image embedding space and render its prompt."""
    top_images = nearest(
        by_text_and_image(questions), images, question_search(1, ["path"])
    )
    return fill_prompts(
        questions,
        retrieve_contexts(questions, passages, word_budget),
        top_images,
        template,
    )


def fill_prompts(
    questions: DataFrame,
    contexts: DataFrame,
    top_images: DataFrame,
    template: str = PROMPT_TEMPLATE,
) -> DataFrame:
    """Return every question with its ``prompt`` and, where available, its top ``image_path`` and context columns.

    The template may use ``{context}``, ``{image}`` and ``{question}``.
    """
    prompt_inputs = (
        questions.select(QUESTION_KEY, collapse_whitespace("text").alias("question"))
        .join(contexts, QUESTION_KEY, "left")
        .join(
            top_images.select(QUESTION_KEY, col("path").alias("image_path")),
            QUESTION_KEY,
            "left",
        )
    )
    question = nullif(col("question"), lit(""))
    prompt = fill_template(
        template,
        context=_or_placeholder("context"),
        image=_or_placeholder("image_path"),
        question=_or_placeholder(question),
    )
    return prompt_inputs.withColumn("prompt", prompt)


def _or_placeholder(value: Column | str) -> Column:
    return coalesce(value, lit(MISSING_PLACEHOLDER))
