"""Test that sequence packing preserves all tokens, needs little padding and uses first-fit decreasing."""

import zlib

import numpy as np
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from pictolex.llm import queries
from pictolex.llm.tokens.first_fit import TournamentTree
from pictolex.llm.tokens.packing import SEQUENCES_PER_GROUP, SequencePacker
from pictolex.llm.tokens.vocabulary import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_key, documents, make_text
from tests.support import make_df, load_table, collect_sorted_tuples

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


@pytest.fixture(scope="module")
def encode():
    tokenizer = tokenizers.Tokenizer.from_file(
        tokenizer_file(queries.PACKING_TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def first_fit(sizes, capacity):
    bin_loads = [0] * len(sizes)
    for size in sizes:
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + size <= capacity
        )
        yield bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += size


def assert_gapless(layout, capacity):
    layout = layout.sort_values(["sequence_id", "offset"])
    ends = layout.groupby("sequence_id")["length"].cumsum()
    assert (
        layout["offset"] + layout["length"] == ends
    ).all() and ends.max() <= capacity


@given(st.lists(st.integers(1, 20)))
def test_tournament_tree_matches_linear_first_fit(sizes):
    tree = TournamentTree(len(sizes), 20)
    assert [tree.place(size) for size in sizes] == list(first_fit(sizes, 20))


def test_single_group_is_packed_longest_first_with_ties_broken_by_id(spark):
    sizes = [3, 7, 5, 5, 2, 10, 4, 4, 1, 6]
    order = sorted(range(len(sizes)), key=lambda n: -sizes[n])
    packed = SequencePacker(capacity=10).pack(
        make_df(spark, PIECES_SCHEMA, [(n, 0, size) for n, size in enumerate(sizes)])
    )
    expected = [
        (n, *placement)
        for n, placement in zip(order, first_fit([sizes[n] for n in order], 10))
    ]
    assert collect_sorted_tuples(packed, "doc_id", "sequence_id", "offset") == sorted(
        expected
    )


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(n, n) for n in range(120)),
        " a" * 63,
        " a" * 64,
        make_text(0, 30_000),
    ]
    packer = SequencePacker(capacity=64, group_size=100)
    packed = packer.pack(
        packer.cut(documents(spark, texts), tokenizer_file(queries.PACKING_TOKENIZER))
    )
    sequences = index_by_key(packer.assemble(packed, padding_id=70_000), "sequence_id")
    sequence_tokens = {
        key: np.frombuffer(row["ids"], "<u4") for key, row in sequences.items()
    }
    assert all(
        len(ids) == 64 and (ids[sequences[key]["n_tokens"] :] == 70_000).all()
        for key, ids in sequence_tokens.items()
    )

    restored = [[] for _ in texts]
    for doc_id, start, length, sequence_id, offset in collect_sorted_tuples(
        packed, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        assert start == len(restored[doc_id])
        restored[doc_id] += sequence_tokens[sequence_id][
            offset : offset + length
        ].tolist()
    assert restored == [encode(text) for text in texts]
    assert_gapless(packed.toArrow().to_pandas(), 64)


def test_layout_depends_on_seed_but_not_partitioning(spark):
    pieces = make_df(
        spark, PIECES_SCHEMA, [(n, 0, 1 + n * 37 % 100) for n in range(600)]
    )
    first, second = (
        collect_sorted_tuples(
            SequencePacker(100, group_size=50).pack(pieces.repartition(n))
        )
        for n in (1, 5)
    )
    assert (
        first
        == second
        != collect_sorted_tuples(
            SequencePacker(100, group_size=50, seed=1).pack(pieces)
        )
    )


def test_skewed_doc_id_does_not_create_oversized_group(spark, either_strategy):
    pieces = make_df(
        spark,
        f"{PIECES_SCHEMA}, offset string",
        [(n if n % 2 else None, 0, 7, "old") for n in range(2000)],
    )
    layout = SequencePacker(100, group_size=100).pack(pieces).toArrow().to_pandas()
    assert (
        len(layout) == 2000
        and (layout["sequence_id"] // SEQUENCES_PER_GROUP).value_counts().max() <= 200
    )
    assert_gapless(layout, 100)


def test_query_covers_all_tokens_with_little_padding(spark, data_dir, encode):
    layout = queries.packing_layout(spark, data_dir).toArrow().to_pandas()
    docs = load_table(data_dir, "documents")
    token_ids = {
        doc_id: np.array(encode(text), "<u4")
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    for piece in layout.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
    assert layout.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    assert_gapless(layout, 1024)
    assert layout["length"].sum() > 0.98 * 1024 * layout["sequence_id"].nunique()
