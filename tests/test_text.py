"""Tests for word splitting, tokenization, text cleaning and chunking."""

import pytest
from pyspark.sql.functions import array_size, col

from pictolex.functions import text
from pictolex.operators.text.chunks import chunk_texts, clean_documents
from tests.support import evaluate_column, make_df, collect_sorted_tuples

# Synthetic inputs covering unusual whitespace, casing, combining marks and scripts.
EDGE_CASE_TEXTS = [
    "",
    " \t\u00a0\u2028",
    "Ab_c d\u0301e²,3",
    "ΟΔΟΣ İz Straße",
    "漢字かな 🗺x",
    "a\x1fb\u200bc",
]


def test_whitespace_follows_unicode_definition(spark):
    values = ["  a\u00a0\u3000b \n c\x85", "a\tb", "a\u200bb\x1fc", "\u2003", None]
    assert evaluate_column(spark, text.collapse_whitespace("value"), values) == [
        "a b c",
        "a b",
        "a\u200bb\x1fc",
        "",
        None,
    ]
    assert evaluate_column(spark, array_size(text.words("value")), values) == [
        3,
        2,
        1,
        0,
        None,
    ]


def test_spark_and_python_tokenizers_match(spark):
    assert evaluate_column(spark, text.tokens("value"), EDGE_CASE_TEXTS) == [
        text.tokenize(value) for value in EDGE_CASE_TEXTS
    ]
    assert text.tokenize("Ab_c d\u0301e²,3") == ["ab", "c", "d", "e²", "3"]


def test_first_sentence_ends_at_punctuation_before_space_or_end_of_text(spark):
    values = ["Pi is 3.14. Yes", " Why?! So", "No mark", "End.", ". x"]
    assert evaluate_column(spark, text.extract_first_sentence("value"), values) == [
        "Pi is 3.14",
        "Why?",
        "No mark",
        "End",
        "",
    ]


def test_template_values_are_inserted_literally(spark):
    filled = text.fill_template("{{{a}}} 100%", a=col("value"))
    assert evaluate_column(spark, filled, ["{a} %s \\1 $0"]) == ["{{a} %s \\1 $0} 100%"]
    with pytest.raises(ValueError, match="asks for {b}"):
        text.fill_template("{b}", a=col("value"))


def test_cleaning_normalises_filters_and_is_idempotent(spark):
    invalid_rows = [
        (2, "en", "one"),
        (3, "ru", "a b"),
        (4, None, "a b"),
        (5, "en", None),
    ]
    # The control characters are synthetic test data.
    rows = [(1, "en", " e\x00\u0301\u00a0 B\x7f. "), *invalid_rows]
    cleaned_df = clean_documents(
        make_df(spark, "doc_id int, lang string, text string", rows),
        ["en"],
        min_words=2,
    )
    assert collect_sorted_tuples(cleaned_df) == [(1, "en", "é B.", 2)]
    assert collect_sorted_tuples(
        clean_documents(cleaned_df.drop("n_words"), ["en"], min_words=2)
    ) == collect_sorted_tuples(cleaned_df)


def test_chunks_reconstruct_original_words_after_removing_overlap(spark):
    word_counts = [0, 1, 10, 50, 51, 90, 91, 20_000]
    documents = [(n, "\u00a0 ".join(map(str, range(n)))) for n in word_counts] + [
        (-1, None)
    ]
    chunks = collect_sorted_tuples(
        chunk_texts(make_df(spark, "n int, text string", documents), ["n"])
    )
    for n_words in word_counts:
        doc_chunks = [
            (chunk_index, chunk.split(" "), size)
            for n, chunk_index, chunk, size in chunks
            if n == n_words
        ]
        reconstructed_words = [
            word
            for chunk_index, words, _ in doc_chunks
            for word in words[10 if chunk_index else 0 :]
        ]
        assert reconstructed_words == list(map(str, range(n_words)))
        assert all(
            len(words) == size <= 50 and (size > 10 or chunk_index == 0)
            for chunk_index, words, size in doc_chunks
        )
    assert [
        sum(chunk[0] == n for chunk in chunks) for n in (-1, 0, 50, 51, 90, 91)
    ] == [0, 0, 1, 2, 2, 3]


def test_overlap_must_be_below_the_chunk_size(spark):
    with pytest.raises(ValueError, match="overlap"):
        chunk_texts(make_df(spark, "text string", []), [], size=5, overlap=5)
