"""Test that chunked and per-word encoding produce the same token IDs as the tokenizer libraries."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from pictolex.llm import queries
from pictolex.llm.tokens import encoder
from pictolex.llm.tokens.counts import count_document_tokens
from pictolex.llm.tokens.resync import ChunkingConfig
from pictolex.llm.tokens.vocabulary import load_vocabulary, tokenizer_file
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_text
from tests.support import make_df, load_table, collect_sorted_tuples

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    "a",
    "ab",
    "the ",
    "=",
    "!'s",
    "12",
    "\n",
    "\u3000",
    " \u2009",
    "e\u0301",
    "▁",
]
RUNS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 3, 17, 150])),
    max_size=25,
)
TRICKY_TEXTS = RUNS.map(lambda runs: "".join(fragment * n for fragment, n in runs))


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def vocabulary(request):
    return load_vocabulary(tokenizer_file(request.param))


@pytest.fixture(scope="module")
def byte_vocabulary():
    return load_vocabulary(tokenizer_file("byte_bpe_50k.json"))


class RecordingVocabulary:
    """Vocabulary wrapper that records the size of each encoded chunk."""

    def __init__(self, vocabulary):
        self.vocabulary, self.sizes = vocabulary, []

    def encode_with_offsets(self, text):
        self.sizes.append(len(text))
        return self.vocabulary.encode_with_offsets(text)


@settings(deadline=None, max_examples=150)
@given(text=TRICKY_TEXTS, size=st.integers(20, 200), overlap=st.integers(1, 120))
def test_chunked_encoding_matches_full_text_encoding(vocabulary, text, size, overlap):
    assert (
        list(ChunkingConfig(size, overlap).encode(vocabulary, text))
        == vocabulary.encode([text])[0]
    )


def test_typical_text_does_not_expand_overlap(vocabulary):
    spy = RecordingVocabulary(vocabulary)
    text = make_text(1, 20_000)
    assert (
        list(ChunkingConfig(4096, 256).encode(spy, text))
        == vocabulary.encode([text])[0]
    )
    assert max(spy.sizes) == 4096 + 256 and sum(spy.sizes) < 1.1 * len(text)


def test_misaligned_character_run_expands_overlap_at_linear_cost(vocabulary):
    spy = RecordingVocabulary(vocabulary)
    text = make_text(1, 300) + " " + "a" * 40_001 + " " + make_text(2, 300)
    assert (
        list(ChunkingConfig(1001, 100).encode(spy, text))
        == vocabulary.encode([text])[0]
    )
    assert max(spy.sizes) > 1101 and sum(spy.sizes) < 20 * len(text)


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TRICKY_TEXTS | st.text(), min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(byte_vocabulary, texts):
    word_encoder = encoder.WordEncoder(byte_vocabulary, ChunkingConfig(100))
    for batch in (texts, texts[::-1]):
        assert word_encoder.encode(
            pa.array(batch, pa.string())
        ).to_pylist() == byte_vocabulary.encode(batch)


def test_cache_eviction_does_not_change_encoding(byte_vocabulary, monkeypatch):
    monkeypatch.setattr(encoder, "REMEMBERED_BYTES", 2000)
    word_encoder = encoder.WordEncoder(byte_vocabulary, ChunkingConfig())
    for text in (make_text(seed, 200) for seed in range(10)):
        assert word_encoder.encode(
            pa.array([text])
        ).to_pylist() == byte_vocabulary.encode([text])


def test_only_plain_byte_level_vocabularies_use_per_word_encoding():
    assert [
        load_vocabulary(tokenizer_file(name)).splits_at_spaces()
        for name in TOKENIZER_FILES
    ] == [False, True, False]


def test_counts_tokens_in_edge_case_duplicate_and_long_documents(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, make_text(3, 200_000)]),
        (99, "twice"),
        (99, "twice"),
    ]
    expected = [
        (n, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for n, text in rows
    ]
    assert (
        collect_sorted_tuples(
            count_document_tokens(make_df(spark, DOCS_SCHEMA, rows), path)
        )
        == expected
    )


def test_query_token_counts_match_sentencepiece(spark, data_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(queries.COUNTING_TOKENIZER)
    )
    docs = load_table(data_dir, "documents").fillna({"text": ""})
    counts = [
        (n, len(text.encode()), len(tokenizer.encode(text)))
        for n, text in zip(docs["doc_id"], docs["text"])
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, data_dir)) == sorted(
        (*row, row[2] > 4096) for row in counts
    )
