"""Plans for retrieval evaluation, fine-tuning data generation and training models on embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pictolex.jobs.finetuning import (
    export_training_set,
    build_passage_examples,
    build_image_examples,
    tune_encoder,
)
from pictolex.jobs.shared_space import embed_pairs, learn_shared_space
from pictolex.learning.cross_modal import (
    build_text_image_pairs,
    train_cross_modal_adapter,
)
from pictolex.learning.pairs import build_labelled_pairs
from pictolex.learning.query_adapter import train_query_adapter
from pictolex.learning.reranker import train_reranker
from pictolex.models.base import Encoder
from pictolex.models.encoders import HashingEncoder, ThumbnailEncoder
from pictolex.operators.rag import evaluation, synthetic
from pictolex.operators.rag.retrieval import QUESTION_KEY, dense_hits
from pictolex.operators.text.pages import latest_pages
from pictolex.plans.common import read_tables, log_counts, retrieve_candidates
from pictolex.runtime import run_concurrently, new_scratch_path
from pictolex.sources.tables import read_table
from pictolex.sources.warehouse import Warehouse


def retrieval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dense retrieval recall, reciprocal rank and nDCG at k=10 for each question with a relevant passage."""
    judgments, questions, passages = _read_labelled_inputs(spark, data_dir)
    grades = evaluation.known_grades(judgments, passages)
    scores = evaluation.score_questions(
        {"dense": dense_hits(questions, passages)}, grades, questions
    )
    return scores.drop("method", "n_hits")


def retriever_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean metrics of the dense, full-text and both hybrid retrievers on the same labelled questions."""
    judgments, questions, passages = _read_labelled_inputs(spark, data_dir)
    grades = evaluation.known_grades(judgments, passages)
    return evaluation.compare_retrievers(
        retrieve_candidates(spark, data_dir), grades, questions
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine passages that rank highly for a question but are not labelled relevant."""
    judgments, questions, passages = _read_labelled_inputs(spark, data_dir)
    return evaluation.mine_hard_negatives(
        questions, passages, evaluation.known_grades(judgments, passages)
    )


def synthetic_text_pairs(
    spark: SparkSession,
    data_dir: str,
    writer: synthetic.QuestionWriter = synthetic.template_writer,
) -> DataFrame:
    """Generate a question for each passage, by default from its article title and first sentence."""
    passages, revisions = read_tables(spark, data_dir, "passages", "articles")
    pairs = synthetic.text_pairs(
        passages.select("id", "article_id", "text"), latest_pages(revisions), writer
    )
    return pairs.select(col("id").alias("positive_id"), "article_id", "query")


def synthetic_caption_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build text-image pairs from the alt text of stored images referenced by pages."""
    revisions, images = read_tables(spark, data_dir, "articles", "image_vectors")
    return synthetic.caption_pairs(latest_pages(revisions), images)


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passage to its article's train, validation or test split."""
    passages = read_table(spark, data_dir, "passages").filter(
        col("article_id").isNotNull()
    )
    return passages.select("id", "article_id", synthetic.assign_split("article_id"))


def training_set_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return triples of a synthetic query, its passage and the most similar passage from another article."""
    warehouse = Warehouse.scratch(spark)
    log_counts(
        "export",
        export_training_set(
            warehouse, "triples", *read_tables(spark, data_dir, "passages", "articles")
        ),
    )
    return warehouse.read("triples").select(
        "positive_id", "query", "split", "negative_id", "negative_score"
    )


def finetune_on_synthetic_data(
    spark: SparkSession,
    data_dir: str,
    text_encoder: Encoder = HashingEncoder(),
    image_encoder: Encoder = ThumbnailEncoder(),
    writer: synthetic.QuestionWriter = synthetic.template_writer,
) -> DataFrame:
    """Report question-to-passage and caption-to-image retrieval quality before and after fine-tuning."""
    revisions, passages, files = read_tables(
        spark, data_dir, "articles", "passages", "image_files"
    )
    pages = latest_pages(revisions)

    def tune_and_evaluate(
        target: str, examples: DataFrame, target_encoder: Encoder
    ) -> DataFrame:
        warehouse = Warehouse.scratch(spark)
        log_counts(
            f"tuning for {target}",
            tune_encoder(warehouse, target, examples, text_encoder, target_encoder),
        )
        return warehouse.read(f"{target}.quality").select(
            lit(target).alias("target"), "*"
        )

    passage_metrics, image_metrics = run_concurrently(
        spark,
        lambda: tune_and_evaluate(
            "passages",
            build_passage_examples(passages, pages, text_encoder, writer),
            text_encoder,
        ),
        lambda: tune_and_evaluate(
            "pictures", build_image_examples(files, pages, image_encoder), image_encoder
        ),
    )
    return passage_metrics.union(image_metrics)


def reranker_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a reranker and return relevance probabilities for the judged pairs of held-out questions."""
    scored = train_reranker(
        Warehouse.scratch(spark),
        "reranker",
        build_labelled_pairs(*_read_labelled_inputs(spark, data_dir)),
    )
    return scored.select(
        QUESTION_KEY,
        col("id").alias("passage_id"),
        "label",
        col("score").alias("probability"),
    )


def query_adapter_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear query adapter and return each labelled question's adapted vector and loss before and after."""
    return train_query_adapter(
        Warehouse.scratch(spark),
        "query_adapter",
        build_labelled_pairs(*_read_labelled_inputs(spark, data_dir)),
    )


def cross_modal_adapter_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text-to-image adapter and return each article's similarity to its images before and after."""
    revisions, passages, images = read_tables(
        spark, data_dir, "articles", "passages", "image_vectors"
    )
    pairs = build_text_image_pairs(latest_pages(revisions), passages, images)
    return train_cross_modal_adapter(
        Warehouse.scratch(spark), "cross_modal_adapter", pairs
    )


def shared_space_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a shared embedding space on 80% of the images, then embed each alt text and its image."""
    (revisions, files), model_dir = read_tables(
        spark, data_dir, "articles", "image_files"
    ), new_scratch_path(spark, "model")
    return embed_pairs(
        learn_shared_space(revisions, files, model_dir), files, model_dir
    )


def _read_labelled_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "judgments", "questions", "passages")
