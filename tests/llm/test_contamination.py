"""Test alignment against a reference Smith-Waterman implementation and contamination detection on synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pictolex.llm import queries
from pictolex.llm.filters.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    WordSpans,
    align,
    align_pairs,
    score_upper_bounds,
)
from pictolex.llm.filters.contamination import ContaminationDetector
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, make_text
from tests.support import make_df, load_table, settings, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=15)
PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"]
)


def reference_score(item, passage):
    table = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = table[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        table[i + 1, j + 1] = max(
            0, diagonal, table[i, j + 1] + GAP, table[i + 1, j] + GAP
        )
    return table.max()


def edited(text, seed):
    """Randomly replace, delete or insert a word at every fifth position."""
    rng = random.Random(seed)
    words = [
        word if n % 5 < 4 else rng.choice(["other", "", f"{word} also"])
        for n, word in enumerate(text.split())
    ]
    return " ".join(words)


def pad_with_random_text(text, seed):
    return f"{make_text(1000 + seed, 150)} {text} {make_text(2000 + seed, 150)}"


@given(SEQUENCES, SEQUENCES)
def test_alignment_score_and_span_match_smith_waterman(item, passage):
    score, start, end = align(np.array(item, int), np.array(passage, int))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), max_size=6))
def test_upper_bounds_never_prune_qualifying_pairs(pairs):
    items, passages = (
        WordSpans.of_lists(pa.array([pair[n] for pair in pairs], pa.list_(pa.int64())))
        for n in (0, 1)
    )
    scores = np.array([reference_score(*pair) for pair in pairs])
    assert (score_upper_bounds(items, passages) >= scores).all()
    assert align_pairs(items, passages, scores)[0].tolist() == scores.tolist()


def test_upper_bounds_are_tight_for_spurious_seed_matches():
    items = WordSpans.of_lists(pa.array([list(range(0, 2000, 100))] * 2))
    passages = WordSpans.of_lists(
        pa.array([[55] * 30 + [0, 100, 200] + [55] * 30, [300, 400, 55, 500]])
    )
    assert score_upper_bounds(items, passages).tolist() == [3 * MATCH, 3 * MATCH + GAP]


@PARAMETRIZE_JOIN_STRATEGY
def test_detects_exact_edited_and_partial_copies_without_false_positives(
    spark, broadcast_bytes
):
    items = [make_text(n, 20 + 2 * n) for n in range(20)]
    contaminated = [
        *((n, pad_with_random_text(item, n)) for n, item in enumerate(items)),
        *(
            (n, pad_with_random_text(edited(item, n), n))
            for n, item in enumerate(items)
        ),
        (3, pad_with_random_text(items[3].upper().replace(" ", ",\n"), 0)),
        (19, pad_with_random_text(" ".join(items[19].split()[20:35]), 0)),
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        *(make_text(5000 + n, 600) for n in range(100)),
        pad_with_random_text(" ".join(items[9].split()[:6]), 0),
    ]
    docs = documents(spark, [*(text for _, text in contaminated), *clean])
    leaks = ContaminationDetector(broadcast_bytes=broadcast_bytes).find(
        docs, make_df(spark, ITEMS_SCHEMA, list(enumerate(items)))
    )
    actual = collect_sorted_tuples(
        leaks, "doc_id", "item_id", "similarity", "start_word", "end_word"
    )
    assert [row[:2] for row in actual] == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(contaminated)
    ]
    assert [row[2:] for row in actual[:20]] == [
        (1.0, 150, 170 + 2 * n) for n in range(20)
    ]


def test_detects_frequent_edited_item_in_every_document(spark):
    item = make_text(1, 30)
    docs = documents(
        spark, [f"{edited(item, 0)} {make_text(n, 10)}" for n in range(100, 700)]
    )
    assert (
        ContaminationDetector()
        .find(docs, make_df(spark, ITEMS_SCHEMA, [(1, item)]))
        .count()
        == 600
    )


def test_shuffle_join_matches_broadcast_join(spark):
    prefix = make_text(99, 12)
    items = [f"{prefix} {make_text(n, 4 + n)}" for n in range(30)]
    texts = [
        f"{pad_with_random_text(edited(item, n), n)} {pad_with_random_text(item, n)} {pad_with_random_text(item, 0)}"
        for n, item in enumerate(items)
    ]
    docs = documents(spark, [*texts, prefix, *EDGE_CASE_TEXTS])
    benchmark = make_df(spark, ITEMS_SCHEMA, list(enumerate(items)))
    columns = "doc_id", "item_id", "score", "similarity", "start_word", "end_word"
    broadcast_df = ContaminationDetector().find(docs, benchmark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = ContaminationDetector(broadcast_bytes=0).find(docs, benchmark)
        actual = collect_sorted_tuples(shuffled_df, *columns)
    assert (
        len(actual) >= 30
        and actual == collect_sorted_tuples(broadcast_df, *columns)
        and shuffled_df.dtypes == broadcast_df.dtypes
    )


@PARAMETRIZE_JOIN_STRATEGY
def test_handles_edge_case_items_and_documents(spark, broadcast_bytes):
    item = make_text(1, 30)
    other_item = make_text(2, 30)
    detector = ContaminationDetector(broadcast_bytes=broadcast_bytes)
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, item), (1, item), (None, other_item), (2, None), (3, ""), (4, "ka lo")],
    )
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (None, item),
            (7, other_item),
            (7, other_item),
            (8, None),
            (9, f"{make_text(3, 300_000)} {item}"),
        ],
    )
    actual = collect_sorted_tuples(
        detector.find(docs, items), "doc_id", "item_id", "start_word"
    )
    assert actual == [(None, 1, 0), (7, None, 0), (7, None, 0), (9, 1, 300_000)]
    assert detector.find(docs, make_df(spark, ITEMS_SCHEMA, [])).isEmpty()
    assert detector.find(make_df(spark, DOCS_SCHEMA, []), items).isEmpty()


def test_query_finds_all_verbatim_copies_with_few_extra_matches(spark, data_dir):
    docs, items = (
        load_table(data_dir, name).dropna(subset="text")
        for name in ("documents", "benchmark")
    )
    doc_texts = dict(
        zip(docs["doc_id"], (" ".join(text.lower().split()) for text in docs["text"]))
    )
    item_texts = dict(
        zip(
            items["item_id"], (" ".join(text.lower().split()) for text in items["text"])
        )
    )
    verbatim = {
        (doc_id, item_id)
        for doc_id in doc_texts
        for item_id in item_texts
        if item_texts[item_id] in doc_texts[doc_id]
    }
    actual = set(
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id"
        )
    )
    assert verbatim and verbatim <= actual and len(actual) <= 1.3 * len(verbatim)
