"""Pack tokenized documents into training sequences using first-fit decreasing.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into groups of a fixed
expected size and each group is packed independently, so the work per task does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from pictolex.llm.core.batches import slices
from pictolex.llm.core.documents import select_texts
from pictolex.llm.tokens.encoder import select_encoder
from pictolex.llm.tokens.first_fit import TournamentTree
from pictolex.llm.tokens.resync import ChunkingConfig
from pictolex.llm.tokens.vocabulary import broadcast_vocabulary
from pictolex.operators.joins import lookup_join
from pictolex.runtime import map_batches, build_output_schema, new_scratch_path

ID_BYTES = 4
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)
SEQUENCES_PER_GROUP = 1 << 32


@dataclass(frozen=True)
class SequencePacker:
    """Packs sequences of at most ``capacity`` tokens, working in groups of about ``group_size`` pieces.

    Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
    """

    capacity: int = 1024
    separator_id: int = 0
    group_size: int = 8192
    seed: int = 0

    def cut(self, docs: DataFrame, tokenizer_path: str) -> DataFrame:
        """Tokenize each document, append a separator and split the result into pieces that fit a sequence.

        Returns (doc_id, start, length, ids, doc_tokens). A null or empty text yields one piece containing only the
        separator, and rows with a null or duplicate id are processed separately. Texts are never truncated, other
        columns are ignored, and empty input returns an empty result.
        """
        vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = select_encoder(vocabulary.value, ChunkingConfig())
            for batch in batches:
                for row_slice in slices(batch["text"]):
                    yield self._pieces(
                        batch["doc_id"][row_slice],
                        encoder.encode(batch["text"][row_slice]),
                    )

        return map_batches(select_texts(docs), tokenize, PIECE_SCHEMA)

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Assign a ``sequence_id`` and ``offset`` to each piece. Sequence ids are unique but not consecutive.

        Only doc_id, start and length are required; omit ``ids`` to plan a layout without shuffling tokens. Length ties
        are broken by id and start, so with distinct ids the layout is independent of the cluster and the partitioning.
        """
        columns = [
            name for name in pieces.columns if name not in ("sequence_id", "offset")
        ]
        # Stage the pieces as Parquet so that tokenization runs once and counting rows skips the token column.
        staging_path = new_scratch_path(pieces.sparkSession, "pieces")
        with_row_ids = pieces.select(
            *columns, monotonically_increasing_id().alias("_number")
        )
        with_row_ids.write.parquet(staging_path, compression="zstd")
        staged = pieces.sparkSession.read.schema(with_row_ids.schema).parquet(
            staging_path
        )
        schema = build_output_schema(
            pieces, columns, sequence_id=LongType(), offset=LongType()
        )

        def pack_group(group: pa.Table) -> pa.Table:
            return self._first_fit_decreasing(group).select(schema.names)

        return self._grouped(staged).groupBy("_group").applyInArrow(pack_group, schema)

    def assemble(self, packed: DataFrame, padding_id: int = 0) -> DataFrame:
        """Concatenate packed pieces' ``ids`` and pad to ``capacity``; return (sequence_id, n_tokens, doc_ids, ids)."""
        pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
        sequences = packed.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"), pieces.alias("pieces")
        )
        tokens = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
        padded = rpad(
            tokens,
            self.capacity * ID_BYTES,
            lit(padding_id.to_bytes(ID_BYTES, "little")),
        )
        return sequences.select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            padded.alias("ids"),
        )

    def _pieces(self, doc_ids: pa.Array, encoded: pa.LargeListArray) -> pa.RecordBatch:
        lengths = encoded.value_lengths().to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy(), lengths.cumsum(), self.separator_id
        ).astype("<u4", copy=False)
        n_pieces = lengths // self.capacity + 1
        doc_indices = np.repeat(np.arange(len(lengths)), n_pieces)
        starts = (
            np.arange(len(doc_indices)) - (n_pieces.cumsum() - n_pieces)[doc_indices]
        ) * self.capacity
        sizes = np.minimum(lengths[doc_indices] + 1 - starts, self.capacity)
        offsets = pa.py_buffer(np.concatenate([[0], sizes.cumsum() * ID_BYTES]))
        binary_ids = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, offsets, pa.py_buffer(ids)]
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": sizes,
                "ids": binary_ids.cast(pa.binary()),
                "doc_tokens": lengths[doc_indices] + 1,
            }
        )

    def _grouped(self, pieces: DataFrame) -> DataFrame:
        """Assign ``_group`` by hash. Groups skewed by many null or duplicate ids are redistributed by row id."""
        n_groups = max(math.ceil(pieces.count() / self.group_size), 1)

        def hash_to_group(*columns: str) -> Column:
            return pmod(xxhash64(lit(self.seed), *columns), n_groups)

        assigned = pieces.withColumn("_group", hash_to_group("doc_id", "start"))
        group_sizes = assigned.groupBy("_group").agg(count("*").alias("_size"))
        skewed_groups = group_sizes.filter(col("_size") > 2 * self.group_size)
        if skewed_groups.isEmpty():
            return assigned
        flagged = lookup_join(assigned, skewed_groups, ["_group"], row_key=["_number"])
        return flagged.withColumn(
            "_group",
            when(col("_size").isNull(), col("_group")).otherwise(
                hash_to_group("_number")
            ),
        )

    def _first_fit_decreasing(self, group: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "_number")]
        group = group.sort_by([("length", "descending"), *tie_breakers])
        tree = TournamentTree(group.num_rows, self.capacity)
        bins, offsets = np.array(
            [tree.place(length) for length in group["length"].to_pylist()], np.int64
        ).T
        sequence_ids = group["_group"].to_numpy() * SEQUENCES_PER_GROUP + bins
        return group.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )
