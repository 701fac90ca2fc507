"""Block nested-loop search for query sets too large for one task, without shuffling the corpus.

Shuffling each corpus row to every query block that needs it uses disk space proportional to the product of both
sides. Instead, each query block is stored once, serialized into a single row, and the corpus is rescanned for it. A
task scores one corpus partition (a stripe) against one block and emits only each query's top ``k`` rows for the whole
stripe. The number of stripes depends only on cluster size, so storage and shuffle volume scale with the query count.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pictolex.operators.vector.scoring import QueryBlock
from pictolex.operators.vector.search import Search
from pictolex.operators.vector.tiles import MAX_TILE_VALUES
from pictolex.runtime import map_batches, materialize

STRIPES_PER_CORE = 2
# A stripe is scored in pieces of about this size.
PIECE_BYTES = 8 << 20


def queries_per_block(search: Search) -> int:
    """Return the number of queries that fit in one task."""
    return max(1, MAX_TILE_VALUES // search.dim)


def sweep_corpus(
    queries: DataFrame,
    n_queries: int,
    corpus: DataFrame,
    search: Search,
    one_per: str | None = None,
) -> DataFrame:
    """Return each stripe's unranked top candidates. Expects ``n_queries`` valid queries and a ``fitting_corpus``."""

    def score_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair for batch in batches for pair in zip(batch["block"], batch["piece"])
        )
        block, first_piece = next(pairs, (None, None))
        if block is not None:
            pieces = map(
                _deserialize_table,
                itertools.chain([first_piece], (piece for _, piece in pairs)),
            )
            for candidates in QueryBlock(search, _deserialize_table(block)).best_across(
                pieces, one_per
            ):
                yield from candidates.to_batches()

    stripes = corpus.coalesce(
        STRIPES_PER_CORE * corpus.sparkSession.sparkContext.defaultParallelism
    )
    pieces = map_batches(stripes, _serialize_pieces, "is_first boolean, piece binary")
    # The hint creates one task per pair of partitions and prevents the blocks from being broadcast.
    joined = pieces.crossJoin(
        _build_query_blocks(queries, n_queries, search).hint("shuffle_replicate_nl")
    )
    joined = joined.select(when(col("is_first"), col("block")).alias("block"), "piece")
    return map_batches(
        joined, score_stripe, search.candidate_schema(queries.schema, corpus.schema)
    )


def _build_query_blocks(
    queries: DataFrame, n_queries: int, search: Search
) -> DataFrame:
    """Repartition the queries and serialize each non-empty partition into a single ``block`` row."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            yield pa.record_batch({"block": [_serialize_batches(non_empty, "zstd")]})

    partitioned = queries.repartition(
        max(1, math.ceil(n_queries / queries_per_block(search))), *search.query_key
    )
    return materialize(map_batches(partitioned, serialize_partition, "block binary"))


def _serialize_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for index, piece in enumerate(_pieces(batches)):
        yield pa.record_batch(
            {"is_first": [index == 0], "piece": [_serialize_batches(piece)]}
        )


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= PIECE_BYTES:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def _serialize_batches(
    batches: list[pa.RecordBatch], compression: str | None = None
) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
        writer.write_table(pa.Table.from_batches(batches))
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()
