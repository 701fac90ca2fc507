"""Select text from a document table and filter its rows based on operator results."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from pictolex.llm.core.bloom import SATURATION_KEY_COUNT, flag_bloom_candidates
from pictolex.runtime import (
    get_broadcast_threshold,
    materialize_with_metrics,
    spread,
    apply_batch_defaults,
)

IDENTITY_BYTES = 48


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, with enough partitions to use every core."""
    apply_batch_defaults(docs.sparkSession)
    return spread(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )


def identity() -> Column:
    """Build a non-null composite key that sorts by id first. Its text hash disambiguates null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("checksum"),
    )


def drop_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``identity`` occurs in ``excluded``, preserving all columns."""
    identities, metrics = materialize_with_metrics(
        excluded.select("identity").distinct()
    )
    return _anti_join_by_identity(
        _wrap_with_identity(docs), identities, metrics["n"]
    ).select("row.*")


def filter_and_deduplicate(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``keep_flags``, deduplicated on id and text.

    ``keep_flags`` must contain one row, with its ``identity``, for each row of ``docs``.
    """
    by_identity = keep_flags.groupBy("identity").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    dropped_or_duplicated = by_identity.filter(
        ~col("kept") | (col("copies") > 1)
    ).select("identity", "kept")
    dropped_or_duplicated, metrics = materialize_with_metrics(
        dropped_or_duplicated, repeated=count_if("kept")
    )
    retained = _anti_join_by_identity(
        _wrap_with_identity(docs), dropped_or_duplicated, metrics["n"]
    )
    if metrics["repeated"]:
        duplicate_keys = dropped_or_duplicated.filter("kept")
        candidates = prefilter_by_identity(
            _wrap_with_identity(docs), duplicate_keys, metrics["repeated"]
        )
        retained = retained.unionByName(
            candidates.join(duplicate_keys, "identity", "left_semi").dropDuplicates(
                ["identity"]
            )
        )
    return retained.select("row.*")


def prefilter_by_identity(
    df: DataFrame, identities: DataFrame, n_keys: int
) -> DataFrame:
    """Keep rows whose ``identity`` is in ``identities``, plus Bloom filter false positives. ``df`` is not shuffled."""
    return (
        _flag_identity_candidates(df, identities, n_keys)
        .filter("is_suspect")
        .drop("is_suspect")
    )


def _wrap_with_identity(docs: DataFrame) -> DataFrame:
    """Add ``identity`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(identity().alias("identity"), struct("*").alias("row"))


def _anti_join_by_identity(
    df: DataFrame, excluded: DataFrame, n_keys: int
) -> DataFrame:
    """Anti join on ``identity``, shuffling as little text as possible.

    Broadcasts the keys if they fit. Otherwise shuffles only Bloom filter candidates, unless the filter is saturated.
    """
    if n_keys * IDENTITY_BYTES <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(excluded), "identity", "left_anti")
    if n_keys > SATURATION_KEY_COUNT:
        return df.join(excluded, "identity", "left_anti")
    flagged = _flag_identity_candidates(df, excluded, n_keys)
    false_positives = flagged.filter("is_suspect").join(
        excluded, "identity", "left_anti"
    )
    return (
        flagged.filter(~col("is_suspect"))
        .unionByName(false_positives)
        .drop("is_suspect")
    )


def _flag_identity_candidates(
    df: DataFrame, identities: DataFrame, n_keys: int
) -> DataFrame:
    key = xxhash64("identity").alias("key")
    return flag_bloom_candidates(
        df.select("*", key), identities.select(key), "key", n_keys
    ).drop("key")
