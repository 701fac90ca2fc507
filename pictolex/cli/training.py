"""Commands for evaluating retrieval, generating fine-tuning data and training models."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from pictolex.cli.command import (
    LANGUAGE_MODEL_OPTION,
    TEXT_INDEX_OPTION,
    Option,
    CommandResult,
    collection_option,
    command,
    encoder_option,
    output_option,
    parse_encoder,
    read_source,
    source_option,
)
from pictolex.collection.text_index import load_text_index
from pictolex.jobs import finetuning, shared_space
from pictolex.learning import cross_modal, query_adapter, reranker
from pictolex.learning.pairs import build_labelled_pairs
from pictolex.models.shared_space import SharedSpaceEncoder
from pictolex.operators.rag.evaluation import compare_retrievers, known_grades
from pictolex.operators.rag.retrieval import hybrid_lists
from pictolex.operators.rag.synthetic import (
    QuestionWriter,
    model_writer,
    template_writer,
)
from pictolex.operators.text.pages import latest_pages
from pictolex.sources.folders import read_image_folder
from pictolex.sources.warehouse import Warehouse

ARTICLES_OPTION = source_option("articles")
PASSAGES_OPTION = collection_option("passages")
LABEL_OPTIONS = (
    source_option("judgments"),
    source_option("questions"),
    PASSAGES_OPTION,
)


@command(
    *LABEL_OPTIONS,
    source_option("stop_words"),
    TEXT_INDEX_OPTION,
    output_option("retriever_quality"),
)
def evaluate(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Evaluate vector, full-text and hybrid search against relevance judgments."""
    snapshot = warehouse.snapshot()
    passages = snapshot.read(options.collection)
    index = load_text_index(snapshot, options.text_index)
    questions, stop_words = (
        read_source(warehouse, options, table) for table in ("questions", "stop_words")
    )
    relevance_grades = known_grades(
        read_source(warehouse, options, "judgments"), passages
    )
    ranked_lists = hybrid_lists(questions, passages, stop_words, index)
    warehouse.replace(
        options.output, compare_retrievers(ranked_lists, relevance_grades, questions)
    )
    return _read_metrics(warehouse, options.output)


@command(
    PASSAGES_OPTION,
    ARTICLES_OPTION,
    LANGUAGE_MODEL_OPTION,
    output_option("training_set"),
)
def export_training_set(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Write (query, positive, hard negative) triples for fine-tuning, and report each split's size and path."""
    passages = warehouse.read(options.collection)
    revisions = read_source(warehouse, options, "articles")
    counts = finetuning.export_training_set(
        warehouse, options.output, passages, revisions, _get_question_writer(options)
    )
    split_by_path = warehouse.snapshot().table(options.output).paths
    return {
        "triples": counts,
        "folders": {split: path for path, split in split_by_path.items()},
    }


@command(
    PASSAGES_OPTION,
    ARTICLES_OPTION,
    encoder_option("hashing"),
    LANGUAGE_MODEL_OPTION,
    output_option("question_projection"),
)
def tune_encoder(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Fine-tune the question encoder on synthetic questions generated for the passages."""
    pages = latest_pages(read_source(warehouse, options, "articles"))
    examples = finetuning.build_passage_examples(
        warehouse.read(options.collection),
        pages,
        options.encoder,
        _get_question_writer(options),
    )
    finetuning.tune_encoder(
        warehouse, options.output, examples, options.encoder, options.encoder
    )
    return _read_metrics(warehouse, f"{options.output}.quality")


@command(
    Option("--folder", "the folder that the pages' picture paths start from"),
    ARTICLES_OPTION,
    encoder_option("hashing"),
    Option(
        "--image-encoder",
        "the encoder of the picture collection",
        type=parse_encoder,
        default="thumbnail",
    ),
    output_option("caption_projection"),
)
def tune_caption_encoder(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Fine-tune the question encoder for image retrieval using image captions from the pages."""
    pages = latest_pages(read_source(warehouse, options, "articles"))
    files = read_image_folder(warehouse.spark, options.folder)
    examples = finetuning.build_image_examples(files, pages, options.image_encoder)
    finetuning.tune_encoder(
        warehouse, options.output, examples, options.encoder, options.image_encoder
    )
    return _read_metrics(warehouse, f"{options.output}.quality")


@command(
    Option("--folder", "the folder that the pages' picture paths start from"),
    ARTICLES_OPTION,
    Option(
        "--model",
        "a new folder for the model; other commands take it as --encoder shared:<folder>",
    ),
    output_option("shared_space_pairs"),
)
def train_shared_space(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Train a shared text-image embedding space on the pages' alt text."""
    files = read_image_folder(warehouse.spark, options.folder)
    pairs = shared_space.learn_shared_space(
        read_source(warehouse, options, "articles"), files, options.model
    )
    n_pairs = warehouse.replace(
        options.output, shared_space.embed_pairs(pairs, files, options.model)
    )
    return {
        "pairs": n_pairs,
        "encoder": SharedSpaceEncoder.read(warehouse.spark, options.model).name,
    }


@command(*LABEL_OPTIONS, output_option("reranker"))
def train_reranker(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Train a reranker on relevance judgments and report its held-out metrics."""
    reranker.train_reranker(
        warehouse, options.output, _load_labelled_pairs(warehouse, options)
    )
    return _read_metrics(warehouse, options.output)


@command(*LABEL_OPTIONS, output_option("query_adapter"))
def train_query_adapter(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Train a linear adapter for question embeddings on relevance judgments and report the loss history."""
    query_adapter.train_query_adapter(
        warehouse, options.output, _load_labelled_pairs(warehouse, options)
    )
    return _read_metrics(warehouse, f"{options.output}.progress")


@command(
    ARTICLES_OPTION,
    PASSAGES_OPTION,
    Option("--images", "the picture collection", default="image_vectors"),
    output_option("cross_modal_adapter"),
)
def train_cross_modal_adapter(
    warehouse: Warehouse, options: Namespace
) -> CommandResult:
    """Train a linear map from article embeddings to the embeddings of their images."""
    pages = latest_pages(read_source(warehouse, options, "articles"))
    snapshot = warehouse.snapshot()
    pairs = cross_modal.build_text_image_pairs(
        pages, snapshot.read(options.collection), snapshot.read(options.images)
    )
    cross_modal.train_cross_modal_adapter(warehouse, options.output, pairs)
    return _read_metrics(warehouse, f"{options.output}.quality")


def _get_question_writer(options: Namespace) -> QuestionWriter:
    return (
        model_writer(options.language_model)
        if options.language_model
        else template_writer
    )


def _load_labelled_pairs(warehouse: Warehouse, options: Namespace) -> DataFrame:
    judgments, questions = (
        read_source(warehouse, options, table) for table in ("judgments", "questions")
    )
    return build_labelled_pairs(
        judgments, questions, warehouse.read(options.collection)
    )


def _read_metrics(warehouse: Warehouse, table: str) -> CommandResult:
    """Collect a metrics table to the driver. It has only one row per method, split or step."""
    return {table: warehouse.read(table).toArrow().to_pylist()}
