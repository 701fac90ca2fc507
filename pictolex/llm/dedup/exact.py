"""Detect exact duplicates by progressive refinement, using only built-in Spark functions.

Texts are grouped by length, then by prefix hash, and only those that match on both are normalised and hashed in full.
No text is shuffled: the second scan selects candidates with a Bloom filter, where a false positive only costs an
extra hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from pictolex.llm.core.bloom import flag_bloom_candidates
from pictolex.llm.core.documents import ascii_lower, select_texts
from pictolex.llm.dedup.groups import with_group_aggregates
from pictolex.operators.joins import filter_by_keys
from pictolex.runtime import materialize, materialize_with_metrics

PREFIX_CHARACTERS = 256


def text_digest() -> Column:
    """Return the SHA-256 hex digest of ``text`` after lowercasing A to Z."""
    return sha2(ascii_lower(col("text")), 256)


def find_exact_duplicates(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS, **extra_cols: Column
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept) for every row, plus ``extra_cols`` computed from its id and text.

    Texts are duplicates if they are identical after lowercasing A to Z; null is treated as empty. Each group keeps the
    row with the largest id, and null ids rank lowest. Rows with the same id and text get the same ``kept`` flag.
    Texts of any length are compared in full, other columns are ignored, and empty input produces an empty result.
    """
    texts = select_texts(docs)
    length = octet_length("text")
    signature = xxhash64(length, ascii_lower(substring("text", 1, prefix_characters)))

    signatures = materialize(
        texts.select(length.alias("length"), signature.alias("signature"))
    )
    same_length = filter_by_keys(
        signatures, _find_duplicate_keys(signatures, "length"), ["length"]
    )
    same_prefix, metrics = materialize_with_metrics(
        _find_duplicate_keys(same_length, "signature")
    )
    flagged = flag_bloom_candidates(
        texts.withColumn("signature", signature), same_prefix, "signature", metrics["n"]
    )
    hashed = materialize(
        flagged.select(
            "doc_id",
            when(col("is_suspect"), unhex(text_digest())).alias("digest"),
            when(
                col("is_suspect"), struct("doc_id", xxhash64("text").alias("checksum"))
            ).alias("rank"),
            struct(*(column.alias(name) for name, column in extra_cols.items())).alias(
                "carried"
            ),
        )
    )

    grouped = with_group_aggregates(
        hashed, "digest", best=F.max("rank"), group_size=count("*")
    )
    return grouped.select(
        "doc_id",
        coalesce("best.doc_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        col("best").eqNullSafe(col("rank")).alias("kept"),
        "carried.*",
    )


def _find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).count().filter(col("count") > 1).select(key)
