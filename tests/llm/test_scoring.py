"""Test PPM and unigram scores against reference implementations, including a byte-by-byte PPM model."""

import math
import zlib
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from pictolex.llm import queries, queries_sql
from pictolex.llm.scoring.additive import score_texts
from pictolex.llm.scoring.ppm import build_trie, ppm_model, train_ppm
from pictolex.llm.scoring.unigram import train_unigrams
from pictolex.sources.tables import get_table_path
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    ascii_lowercase,
    split_lowercase_words,
    make_text,
)
from tests.support import assert_same_rows, make_df, collect_sorted_tuples


def context_symbol_pairs(text, order):
    symbols = b"\xff" * order + ascii_lowercase(text).encode() + b"\xff"
    return [(symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))]


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.nodes = defaultdict(Counter)
        for context, symbol in (
            pair for text in texts for pair in context_symbol_pairs(text, order)
        ):
            for backoff in range(order + 1):
                self.nodes[context[backoff:]][symbol] += 1

    def probability(self, context, symbol):
        excluded, escape_prob = set(), 1.0
        for backoff in range(self.order + 1):
            counts = {
                candidate: n
                for candidate, n in self.nodes[context[backoff:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*pair))
            for pair, n in Counter(context_symbol_pairs(text, self.order)).items()
        )


TRAINING_TEXTS = [*(make_text(n, 60) for n in range(20)), "ABRACADABRA", None]
TEXTS_TO_SCORE = [
    *TRAINING_TEXTS[:3],
    *(make_text(100 + n, 40) for n in range(5)),
    *EDGE_CASE_TEXTS,
    "abracadabrx" * 500,
]


def test_reference_ppm_probabilities_sum_to_one():
    reference = ReferencePpm(TRAINING_TEXTS, 3)
    for context in (b"ka ", b"bra", b"zzz", b"\xff\xff\xff"):
        assert sum(
            reference.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "broadcast_tokens"), [(5, 1 << 20), (2, 40), (0, 0)])
def test_scores_match_reference_models_regardless_of_broadcast_limit(
    spark, order, broadcast_tokens
):
    training_docs = documents(spark, TRAINING_TEXTS)
    models = {
        "ppm": train_ppm(training_docs, order),
        "words": train_unigrams(training_docs),
    }
    scores = index_by_key(
        score_texts(documents(spark, TEXTS_TO_SCORE), broadcast_tokens, **models)
    )
    reference = ReferencePpm(TRAINING_TEXTS, order)
    counts = Counter(
        w for text in TRAINING_TEXTS for w in [*split_lowercase_words(text), ""]
    )
    for n, text in enumerate(TEXTS_TO_SCORE):
        tokens = [*split_lowercase_words(text), ""]
        unigram_log10p = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert scores[n]["words"] == {
            "n_tokens": len(tokens),
            "n_known": n_known,
            "log10p": pytest.approx(unigram_log10p),
        }
        assert scores[n]["ppm"]["log10p"] == pytest.approx(reference.score(text))


def test_trie_loaded_from_parquet_scores_long_text(spark, tmp_path, either_strategy):
    build_trie(documents(spark, TRAINING_TEXTS), 3).write.parquet(
        str(tmp_path / "trie")
    )
    model = ppm_model(spark.read.parquet(str(tmp_path / "trie")), 3)
    text = make_text(7, 5000) * 110
    scores = index_by_key(score_texts(documents(spark, [text]), ppm=model))
    assert scores[0]["ppm"]["log10p"] == pytest.approx(
        ReferencePpm(TRAINING_TEXTS, 3).score(text)
    )


def test_untrained_model_is_uniform_and_scores_each_duplicate_row(spark):
    model = train_ppm(make_df(spark, DOCS_SCHEMA, []))
    scores = score_texts(
        make_df(spark, DOCS_SCHEMA, [(None, "ab"), (1, None), (1, None)]), ppm=model
    )
    byte_log10p = math.log10(1 / 256)
    assert collect_sorted_tuples(scores, "doc_id", "ppm.log10p") == [
        (None, pytest.approx(3 * byte_log10p)),
        *[(1, pytest.approx(byte_log10p))] * 2,
    ]


def test_query_matches_sql_and_predicts_held_out_text(spark, data_dir):
    scores = queries.ppm_scores(spark, data_dir).toArrow()
    held_out_ids = [
        n for n in scores["doc_id"].to_pylist() if zlib.crc32(str(n).encode()) % 7 == 2
    ]
    with duckdb.connect() as conn:
        conn.read_parquet(get_table_path(data_dir, "documents")).create_view(
            "documents"
        )
        conn.register("held_out_ids", pa.table({"doc_id": held_out_ids}))
        expected = conn.sql(queries_sql.UNIGRAM_SCORES).to_arrow_table()
    assert_same_rows(scores.select(expected.column_names), expected)
    median_bits_per_byte = (
        scores.to_pandas().groupby("held_out")["bits_per_byte"].median()
    )
    assert median_bits_per_byte[False] < median_bits_per_byte[True] < 3
