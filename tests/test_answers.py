"""Tests for contexts, prompts, answers, summaries and reranking with pluggable models. All texts are synthetic."""

import itertools
import re

import pytest
from pictolex.collection.spec import Index
from pictolex.collection.upkeep import rebuild_index
from pictolex.functions.text import SENTENCE_BREAK, tokenize
from pictolex.jobs.answering import write_answers
from pictolex.learning.language_model import train_bigrams
from pictolex.operators.rag.prompts import assemble_contexts
from pictolex.operators.rag.rerank import model_reranker, rerank
from pictolex.operators.rag.synthetic import model_writer
from pictolex.operators.text.bm25 import TextIndex
from pictolex.operators.text.summaries import extract_summaries, model_summarizer
from pictolex.plans import answers, articles_sql
from pictolex.sources.tables import read_table
from tests.fakes import FunctionModel, shorter_is_better, shout
from tests.pictures import is_whole_picture
from tests.support import make_df, load_table, run_sql, collect_sorted_tuples, vector


def test_context_stops_at_first_passage_exceeding_word_budget(spark):
    texts = ["a\u00a0 b", None, " ", "c", "too many words", "d"]
    hits = [(1, rank, 10 * rank, text) for rank, text in enumerate(texts, 1)] + [
        (2, 1, 10, "one two three four five")
    ]
    contexts = assemble_contexts(
        make_df(spark, "question_id int, rank int, id int, text string", hits),
        word_budget=4,
    )
    assert collect_sorted_tuples(
        contexts, "question_id", "n_words", "passages.id", "context"
    ) == [(1, 3, [10, 40], "a b\nc")]


def test_bigrams_are_counted_within_sentences(spark):
    bigrams = train_bigrams(
        make_df(spark, "text string", [("A b. A!",), ("a B",), ("?",), (None,)])
    )
    actual = {
        (word, next_word): probability
        for word, next_word, probability in collect_sorted_tuples(bigrams)
    }
    assert actual == pytest.approx(
        {("", "a"): 1, ("a", "b"): 2 / 3, ("a", ""): 1 / 3, ("b", ""): 1}
    )


def test_generated_answers_are_complete_sentences_grounded_in_context(spark, data_dir):
    contexts = collect_sorted_tuples(
        answers.rag_context(spark, data_dir), "question_id", "passage_ids", "context"
    )
    answers_df = answers.answer_with_bigram_model(spark, data_dir).filter(
        "answer IS NOT NULL"
    )
    answer_rows = collect_sorted_tuples(
        answers_df, "question_id", "source_id", "answer"
    )
    for (context_qid, passage_ids, context), (answer_qid, source_id, answer) in zip(
        contexts, answer_rows, strict=True
    ):
        assert context_qid == answer_qid and source_id in passage_ids
        sentences = [
            tokenize(sentence) for sentence in re.split(f"{SENTENCE_BREAK}|\n", context)
        ]
        assert 0 < len(tokenize(answer)) <= max(map(len, sentences)) + 1
        assert tokenize(answer)[-1:] in [sentence[-1:] for sentence in sentences]
        assert set(itertools.pairwise(tokenize(answer))) <= set(
            itertools.pairwise(tokenize(context))
        )


def test_answers_from_raw_sources_quote_cited_article(spark, data_dir):
    pages = (
        run_sql(articles_sql.PAGE_TEXTS, data_dir).to_pandas().set_index("article_id")
    )
    questions = load_table(data_dir, "questions")
    result = answers.answer_from_raw_sources(spark, data_dir).toArrow().to_pandas()
    assert sorted(result["question_id"]) == sorted(questions["question_id"])
    answered = result.dropna(subset="answer")
    assert len(answered) > len(result) / 2
    chunks = (
        run_sql(articles_sql.STORED_CHUNKS, data_dir)
        .to_pandas()
        .groupby("article_id")["text"]
        .agg(list)
    )
    for row in answered.itertuples():
        assert row.title == pages.loc[row.article_id, "title"]
        sentences = [
            sentence
            for chunk in chunks[row.article_id]
            for sentence in re.split(SENTENCE_BREAK, chunk)
        ]
        assert any(
            f"{row.answer} ".startswith(f"{sentence} ") for sentence in sentences
        )

    image_answers = result.merge(
        questions[questions["text"].isna() & questions["image"].map(is_whole_picture)]
    )
    page_images = run_sql(articles_sql.PAGE_IMAGES, data_dir).to_pandas()
    assert len(image_answers) >= 10
    assert set(zip(image_answers["article_id"], image_answers["image_path"])) <= set(
        zip(page_images["article_id"], page_images["path"])
    )


def test_extractive_and_model_summaries_count_distinct_sentences(spark):
    texts = [
        (1, "Dull. Owl owl owl. ?! Fox. Dull. Fox. Fox."),
        (2, "Dull boom."),
        (3, "..."),
    ]
    articles = make_df(spark, "article_id int, text string", texts)
    assert collect_sorted_tuples(extract_summaries(articles, length=2)) == [
        (1, 3, "Owl owl owl. Fox."),
        (2, 1, "Dull boom."),
    ]
    summaries = model_summarizer(FunctionModel(shout), "{text}")(articles)
    assert collect_sorted_tuples(summaries, "article_id", "n_sentences", "summary") == [
        (1, 3, texts[0][1].upper()),
        (2, 1, None),
    ]


def test_model_reranks_only_full_text_candidates(spark):
    questions = make_df(
        spark, "questions", [{"question_id": 1, "text": "the owl", "lang": "en"}]
    )
    texts = ["owl owl owl owl", "an owl", "the"]
    passages = make_df(
        spark, "passages", [{"id": n, "text": text} for n, text in enumerate(texts)]
    )
    stop_words = make_df(spark, "stop_words", [("THE", "en")])
    hits = rerank(
        questions,
        passages,
        stop_words,
        model_reranker(FunctionModel(shorter_is_better)),
    )
    assert collect_sorted_tuples(hits, "rank", "id", "first_rank") == [
        (1, 1, 2),
        (2, 0, 1),
    ]


def test_model_generates_synthetic_questions(spark):
    passages = make_df(
        spark,
        "title string, text string, lead string",
        [("owls", "they hoot", ""), ("x", "boom", "")],
    )
    qa_pairs = model_writer(FunctionModel(shout), "{title}: {text}?", "{query} yes")(
        passages
    )
    assert collect_sorted_tuples(qa_pairs, "query", "answer") == [
        ("OWLS: THEY HOOT?", "OWLS: THEY HOOT? YES")
    ]


def test_ad_hoc_index_keeps_only_query_term_postings(spark, either_strategy):
    texts = ["the owl and the owl", "the fox", "the", None, "?"]
    passages = make_df(
        spark,
        "passages",
        [{"id": n, "text": text, "lang": "en"} for n, text in enumerate(texts)],
    )
    stop_words = make_df(spark, "stop_words", [("The", "en")])
    query_terms = make_df(spark, "term string", [("owl",), ("the",)])
    index = TextIndex.for_terms(passages, stop_words, query_terms)
    assert collect_sorted_tuples(index.postings) == [("owl", 0, 2, 3)] and (
        index.n_passages,
        index.total_length,
    ) == (2, 4)
