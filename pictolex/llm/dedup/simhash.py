"""Near-duplicate detection: transitively group documents with similar SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from pictolex.llm.core.batches import Words, text_udf
from pictolex.llm.core.components import connected_components
from pictolex.llm.core.documents import identity, select_texts
from pictolex.llm.dedup.groups import with_group_aggregates
from pictolex.llm.dedup.hamming_join import SHARD_SIZE, find_spanning_edges
from pictolex.operators.joins import lookup_join
from pictolex.runtime import materialize

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 18
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, group_size, kept, identity) for every input row.

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints that differ in at most
    ``max_distance`` bits. That document is marked ``kept``. Null ids sort last. Texts without words, including nulls,
    have fingerprint 0 and are matched like any other. Rows with the same id and text get the same result.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    simhash_udf = text_udf(
        functools.partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    hashed = select_texts(docs).select(
        "doc_id", identity().alias("identity"), simhash_udf("text").alias("fingerprint")
    )
    hashed = materialize(hashed)
    roots = connected_components(
        find_spanning_edges(hashed, max_distance, shard_size)
    ).toDF("fingerprint", "root")
    clustered = lookup_join(hashed, roots, ["fingerprint"], row_key=["doc_id"])
    clustered = materialize(
        clustered.withColumn("root", coalesce("root", "fingerprint"))
    )

    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "identity")
    return with_group_aggregates(
        clustered, "root", best=F.min(sort_key), group_size=count("*")
    ).select(
        "doc_id",
        "fingerprint",
        col("best.identity.doc_id").alias("component_id"),
        "group_size",
        (col("identity") == col("best.identity")).alias("kept"),
        "identity",
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the 64-bit SimHash fingerprint of each text.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, counting repeats. Texts are
    split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words`` consecutive words, or all
    the words of a shorter text, joined by spaces.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    word_list = pa.LargeListArray.from_arrays(
        [0, len(words.values)], words.values.cast(pa.large_binary())
    )
    joined = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(words.values).to_numpy() + 1, dtype=np.int64)]
    )
    text_bounds = np.searchsorted(words.owners, np.arange(len(texts) + 1))

    votes = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(words.owners), SHINGLES_AT_ONCE):
        text_ids = words.owners[batch_start : batch_start + SHINGLES_AT_ONCE]
        starts = np.arange(batch_start, batch_start + len(text_ids))
        ends = np.minimum(starts + shingle_words, text_bounds[text_ids + 1])
        is_shingle = (ends - starts == shingle_words) | (
            starts == text_bounds[text_ids]
        )
        spans = map(
            slice,
            offsets[starts[is_shingle]].tolist(),
            (offsets[ends[is_shingle]] - 1).tolist(),
        )
        hashes = map(
            xxhash.xxh64_intdigest,
            map(joined.__getitem__, spans),
            itertools.repeat(HASH_SEED),
        )
        votes += _sum_bit_votes(
            np.fromiter(hashes, "<u8"), text_ids[is_shingle], len(texts)
        )
    return pa.array(
        np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _sum_bit_votes(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Sum the hashes' votes (+1 if set, -1 if unset) per text and bit position, one byte at a time."""
    offsets = text_ids.astype(np.int64) * 256
    counts = (
        np.bincount(offsets + byte, minlength=n_texts * 256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack(
        [
            histogram.reshape(n_texts, 256) @ (2 * BITS_OF_BYTE - 1)
            for histogram in counts
        ]
    )
