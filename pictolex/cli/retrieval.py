"""Commands for search, question answering and summarization."""

from __future__ import annotations

from argparse import Namespace

from pictolex.cli.command import (
    LANGUAGE_MODEL_OPTION,
    STREAM_OPTIONS,
    TEXT_INDEX_OPTION,
    Option,
    CommandResult,
    collection_option,
    command,
    encoder_option,
    output_option,
    parse_encoder,
    progress,
    read_source,
    await_stream,
    source_option,
)
from pictolex.collection.reader import Collection
from pictolex.collection.text_index import load_text_index
from pictolex.functions.vectors import is_usable
from pictolex.jobs import answering
from pictolex.jobs.finetuning import load_tuned_encoder
from pictolex.learning.linear_map import LinearMap
from pictolex.learning.reranker import LearnedReranker
from pictolex.operators.rag import retrieval
from pictolex.operators.rag.answers import extractive_answerer, model_answerer
from pictolex.operators.rag.fusion import fuse_by_rank, fuse_by_score
from pictolex.operators.rag.prompts import PROMPT_TEMPLATE
from pictolex.operators.rag.rerank import cosine_plus_term_share, rerank
from pictolex.operators.rag.retrieval import (
    HYBRID_WEIGHTS,
    QUESTION_KEY,
    TOP_K,
    question_search,
)
from pictolex.operators.text.summaries import extract_summaries, model_summarizer
from pictolex.operators.vector import requests
from pictolex.operators.vector.ivf import DEFAULT_PROBES
from pictolex.sources.tables import stream_files
from pictolex.sources.warehouse import Warehouse
from pictolex.streaming.search import answer_queries

QUERY_VECTOR_BUILDERS = {
    "text": retrieval.by_text,
    "image": retrieval.by_image,
    "both": retrieval.by_text_and_image,
}

QUESTIONS_OPTION = source_option("questions")
TOP_K_OPTION = Option("--top-k", "hits per question", type=int, default=TOP_K)
PROBES_OPTION = Option(
    "--probes",
    "cells to search; 0 for an exact search",
    type=int,
    default=DEFAULT_PROBES,
)
PROBES_DEFAULT_EXACT_OPTION = Option(
    "--probes", "cells to search; 0 for an exact search", type=int, default=0
)
MAX_ENTRIES_OPTION = Option(
    "--max-entries",
    "refuse requests for more hits; -1 for no cap",
    type=int,
    default=requests.NO_CAP,
)
HITS_OUTPUT_OPTION = output_option("hits")


@command(
    QUESTIONS_OPTION,
    collection_option("passages"),
    Option(
        "--by",
        "which of a question's vectors to search with",
        choices=QUERY_VECTOR_BUILDERS,
        default="text",
    ),
    Option("--where", "an SQL condition that hits must meet", default=None),
    Option(
        "--adapter",
        "the table of a learned linear map to apply to those vectors first",
        default=None,
    ),
    TOP_K_OPTION,
    PROBES_OPTION,
    HITS_OUTPUT_OPTION,
)
def search(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Search a collection using the questions' precomputed embeddings."""
    queries = QUERY_VECTOR_BUILDERS[options.by](
        read_source(warehouse, options, "questions")
    )
    if options.adapter:
        adapter = LinearMap.from_frame(warehouse.read(options.adapter))
        queries = queries.filter(is_usable("vector")).withColumn(
            "vector", adapter.apply("vector")
        )
    collection = Collection(warehouse.snapshot(), options.collection)
    hits = collection.search(
        queries, question_search(options.top_k), options.probes or None, options.where
    )
    return {"hits": warehouse.replace(options.output, hits)}


@command(
    QUESTIONS_OPTION,
    collection_option("chunks"),
    encoder_option("hashing"),
    Option(
        "--tuned",
        "the table of a projection that tune-encoder learned on top of the encoder",
        default=None,
    ),
    TOP_K_OPTION,
    PROBES_OPTION,
    HITS_OUTPUT_OPTION,
)
def search_texts(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Embed each question's text and search a collection with the embeddings."""
    snapshot = warehouse.snapshot()
    questions = read_source(warehouse, options, "questions")
    encoder = (
        load_tuned_encoder(snapshot, options.tuned, options.encoder)
        if options.tuned
        else options.encoder
    )
    collection = Collection(snapshot, options.collection)
    search_spec = question_search(options.top_k)
    hits = answering.search_texts(
        collection, questions, encoder, search_spec, options.probes or None
    )
    return {"hits": warehouse.replace(options.output, hits)}


@command(
    QUESTIONS_OPTION,
    collection_option("image_vectors"),
    encoder_option("thumbnail"),
    TOP_K_OPTION,
    PROBES_OPTION,
    HITS_OUTPUT_OPTION,
)
def search_uploads(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Embed the questions' uploaded images and search an image collection with the embeddings."""
    collection = Collection(warehouse.snapshot(), options.collection)
    search_spec = question_search(options.top_k, ["path"])
    questions = read_source(warehouse, options, "questions")
    hits, failed_uploads = answering.search_uploads(
        collection, questions, options.encoder, search_spec, options.probes or None
    )
    with warehouse.transaction() as transaction:
        n_hits = transaction.replace(options.output, hits)
        n_failed = transaction.replace(
            f"{options.output}.failed_uploads", failed_uploads
        )
    return {"hits": n_hits.result(), "failed_uploads": n_failed.result()}


@command(
    QUESTIONS_OPTION,
    collection_option("passages"),
    source_option("stop_words"),
    TEXT_INDEX_OPTION,
    Option(
        "--fuse-by",
        "reciprocal rank, or a weighted sum of scores",
        choices=("rank", "score"),
        default="rank",
    ),
    TOP_K_OPTION,
    PROBES_DEFAULT_EXACT_OPTION,
    HITS_OUTPUT_OPTION,
)
def search_hybrid(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Run vector and BM25 searches and fuse their ranked results."""
    snapshot = warehouse.snapshot()
    questions, stop_words = (
        read_source(warehouse, options, table) for table in ("questions", "stop_words")
    )
    index = load_text_index(snapshot, options.text_index)
    passages = Collection(snapshot, options.collection).probing(options.probes)
    ranked_lists = retrieval.hybrid_lists(questions, passages, stop_words, index)
    if options.fuse_by == "rank":
        hits = fuse_by_rank(ranked_lists, QUESTION_KEY, options.top_k)
    else:
        hits = fuse_by_score(ranked_lists, HYBRID_WEIGHTS, QUESTION_KEY, options.top_k)
    return {"hits": warehouse.replace(options.output, hits)}


@command(
    QUESTIONS_OPTION,
    collection_option("passages"),
    source_option("stop_words"),
    TEXT_INDEX_OPTION,
    Option(
        "--reranker",
        "the table of a model from train-reranker; without it, a fixed formula",
        default=None,
    ),
    TOP_K_OPTION,
    HITS_OUTPUT_OPTION,
)
def search_reranked(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Retrieve candidates with BM25 and rerank them."""
    snapshot = warehouse.snapshot()
    questions, stop_words = (
        read_source(warehouse, options, table) for table in ("questions", "stop_words")
    )
    reranker = (
        LearnedReranker.load(snapshot, options.reranker)
        if options.reranker
        else cosine_plus_term_share
    )
    index = load_text_index(snapshot, options.text_index)
    hits = rerank(
        questions,
        snapshot.read(options.collection),
        stop_words,
        reranker,
        options.top_k,
        index,
    )
    return {"hits": warehouse.replace(options.output, hits)}


@command(
    source_option("search_queries"),
    collection_option("passages"),
    Option(
        "--group-by",
        "the field by which queries with a group size are grouped",
        default="article_id",
    ),
    MAX_ENTRIES_OPTION,
    output_option("served_requests"),
)
def serve_requests(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Run exact search for logged requests, rejecting those that exceed the result limit."""
    collection = Collection(warehouse.snapshot(), options.collection)
    query_log = read_source(warehouse, options, "search_queries")
    search_spec = collection.adapt(requests.LOGGED_SEARCH)
    results = requests.serve_requests(
        query_log, collection.rows, options.group_by, options.max_entries, search_spec
    )
    return {"rows": warehouse.replace(options.output, results)}


@command(
    *STREAM_OPTIONS,
    collection_option("passages"),
    MAX_ENTRIES_OPTION,
    output_option("query_hits"),
)
def stream_queries(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Stream search queries from files in a directory, processing each query once."""
    query_log = stream_files(
        warehouse.spark, options.folder, "search_queries", options.files_per_batch
    )
    collection = Collection(warehouse.snapshot(), options.collection)
    streaming_query = answer_queries(
        query_log,
        collection,
        warehouse,
        options.output,
        progress(options),
        options.max_entries,
    )
    return await_stream(streaming_query)


@command(
    QUESTIONS_OPTION,
    collection_option("passages"),
    Option("--images", "the picture collection", default="image_vectors"),
    source_option("stop_words"),
    TEXT_INDEX_OPTION,
    Option(
        "--encoder",
        "embed the questions anew with this multimodal encoder",
        type=parse_encoder,
        default=None,
    ),
    LANGUAGE_MODEL_OPTION,
    Option(
        "--template",
        "the prompt, with {context}, {image} and {question}",
        default=PROMPT_TEMPLATE,
    ),
    PROBES_DEFAULT_EXACT_OPTION,
    output_option("answers"),
)
def answer(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Answer questions from retrieved context with a language model if given, otherwise by sentence extraction."""
    snapshot = warehouse.snapshot()
    questions, stop_words = (
        read_source(warehouse, options, table) for table in ("questions", "stop_words")
    )
    if options.encoder:
        collections = [
            Collection(snapshot, name) for name in (options.collection, options.images)
        ]
        questions = answering.embed_questions(questions, options.encoder, *collections)
    if options.language_model:
        answerer = model_answerer(options.language_model)
    else:
        answerer = extractive_answerer(
            load_text_index(snapshot, options.text_index), stop_words
        )
    passages, images = (
        (
            Collection(snapshot, name).probing(options.probes)
            if options.probes
            else snapshot.read(name)
        )
        for name in (options.collection, options.images)
    )
    return answering.write_answers(
        warehouse,
        options.output,
        questions,
        passages,
        images,
        answerer,
        options.template,
    )


@command(source_option("articles"), LANGUAGE_MODEL_OPTION, output_option("summaries"))
def summarize(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Summarize each article with a language model if given, otherwise with extractive summarization."""
    summarizer = (
        model_summarizer(options.language_model)
        if options.language_model
        else extract_summaries
    )
    return answering.write_summaries(
        warehouse,
        options.output,
        read_source(warehouse, options, "articles"),
        summarizer,
    )
