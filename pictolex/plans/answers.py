"""Retrieval-augmented generation: contexts, prompts, answers and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pictolex.collection.reader import Collection
from pictolex.collection.spec import Index
from pictolex.jobs.answering import (
    EmbeddingSpace,
    build_prompts_via_pages,
    write_answers,
    write_summaries,
)
from pictolex.jobs.articles import ArticleIngest
from pictolex.jobs.images import ImageIngest
from pictolex.learning.language_model import bigram_answerer, train_bigrams
from pictolex.models.base import Model
from pictolex.models.generators import ExtractiveGenerator
from pictolex.operators.joins import lookup_join, filter_by_keys
from pictolex.operators.rag.answers import Answerer, extractive_answerer
from pictolex.operators.rag.prompts import (
    PROMPT_TEMPLATE,
    render_prompts,
    retrieve_contexts,
)
from pictolex.operators.rag.retrieval import QUESTION_KEY, index_for_questions
from pictolex.operators.text.pages import latest_pages, page_images
from pictolex.operators.text.summaries import Summarizer, extract_summaries
from pictolex.plans.common import RUN_TIME, read_tables, log_counts
from pictolex.runtime import run_concurrently
from pictolex.sources.tables import read_table
from pictolex.sources.warehouse import Warehouse


def rag_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each question's top passages, in rank order, into a context within a small model's word budget."""
    contexts = retrieve_contexts(*read_tables(spark, data_dir, "questions", "passages"))
    return contexts.select(
        QUESTION_KEY,
        "n_passages",
        "n_words",
        col("passages.id").alias("passage_ids"),
        "context",
    )


def rag_prompts(
    spark: SparkSession, data_dir: str, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Render the prompt template for each question with its context and top-ranked image."""
    prompts = render_prompts(
        *read_tables(spark, data_dir, "questions", "passages", "image_vectors"),
        template,
    )
    return prompts.select(QUESTION_KEY, "prompt")


def answer_questions(
    spark: SparkSession, data_dir: str, generator: Model = ExtractiveGenerator()
) -> DataFrame:
    """Generate a short answer with sources for each text, image or multimodal question."""
    questions, passages, stop_words = read_tables(
        spark, data_dir, "questions", "passages", "stop_words"
    )
    answerer = extractive_answerer(
        index_for_questions(questions, passages, stop_words), stop_words, generator
    )
    return _generate_answers(spark, data_dir, answerer)


def answer_with_bigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a one-sentence answer from each question's context with a bigram model trained on the passages."""
    return _generate_answers(
        spark,
        data_dir,
        bigram_answerer(train_bigrams(read_table(spark, data_dir, "passages"))),
    )


def answer_from_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: ingest pages and images, search them by question text and upload, and answer.

    Each answer cites its source article.
    """
    revisions, files, stop_words = read_tables(
        spark, data_dir, "articles", "image_files", "stop_words"
    )
    warehouse = Warehouse.scratch(spark)
    questions = read_table(spark, data_dir, "questions")
    text_job = ArticleIngest(warehouse)
    image_job = ImageIngest(Warehouse(spark, warehouse.root), index=Index())
    run_concurrently(
        spark,
        lambda: log_counts("article ingest", text_job.rebuild(revisions, RUN_TIME)),
        lambda: log_counts("image ingest", image_job.rebuild(files, RUN_TIME)),
    )
    snapshot = warehouse.snapshot()
    text_space, image_space = (
        EmbeddingSpace(Collection(snapshot, job.collection), job.encoder)
        for job in (text_job, image_job)
    )

    chunks = text_space.collection.rows
    prompts = build_prompts_via_pages(
        questions, text_space, image_space, page_images(latest_pages(revisions))
    )
    answerer = extractive_answerer(
        index_for_questions(questions, chunks, stop_words), stop_words
    )
    log_counts(
        "answering",
        {"questions": warehouse.replace("answers", answerer(questions, prompts))},
    )
    answers = warehouse.read("answers").withColumnRenamed("source_id", "id")
    with_citations = lookup_join(
        answers,
        filter_by_keys(chunks.select("id", "article_id", "title"), answers, ["id"]),
        ["id"],
    )
    return with_citations.select(
        QUESTION_KEY, "answer", "article_id", "title", "image_path"
    )


def article_summaries(
    spark: SparkSession, data_dir: str, summarizer: Summarizer = extract_summaries
) -> DataFrame:
    """Summarise each article, by default by extracting its three highest-scoring sentences."""
    warehouse = Warehouse.scratch(spark)
    log_counts(
        "summarising",
        write_summaries(
            warehouse, "summaries", read_table(spark, data_dir, "articles"), summarizer
        ),
    )
    return warehouse.read("summaries").select("article_id", "n_sentences", "summary")


def _generate_answers(
    spark: SparkSession, data_dir: str, answerer: Answerer
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    inputs = read_tables(spark, data_dir, "questions", "passages", "image_vectors")
    log_counts("answering", write_answers(warehouse, "answers", *inputs, answerer))
    return warehouse.read("answers").select(
        QUESTION_KEY, "answer", "source_id", "n_passages", "image_path"
    )
