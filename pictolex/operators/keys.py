"""Primary key generation, duplicate key detection and filtering of stale writes."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lit,
    rank,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from pictolex.operators.joins import lookup_join, filter_by_keys
from pictolex.operators.ranking import get_latest_per_key
from pictolex.runtime import materialize


def with_generated_ids(
    df: DataFrame,
    natural_key: Sequence[str],
    existing_ids: DataFrame | None = None,
    bits: int = 63,
) -> DataFrame:
    """Fill the ``id`` column with unique, deterministic surrogate keys that are not in ``existing_ids``.

    Each id is a hash of the row's natural key, so no shared counter is needed. A few collisions are expected among
    billions of rows; colliding rows are rehashed until none remain. Rows that already have an ``id`` keep it, and
    those ids must be in ``existing_ids``. ``df`` should be cheap to recompute.
    """
    natural_key = list(natural_key)
    if "id" not in df.columns:
        df = df.withColumn("id", lit(None).cast("bigint"))
    hashed_id = shiftrightunsigned(xxhash64(*natural_key, "_attempt"), 64 - bits)
    attempts = None
    for next_attempt in itertools.count(1):
        attempt_df = (
            df.withColumn("_attempt", lit(0))
            if attempts is None
            else df.join(attempts, natural_key, "left")
        )
        attempt_df = attempt_df.fillna({"_attempt": 0})
        candidates = attempt_df.filter(col("id").isNull()).select(
            *natural_key, "_attempt", hashed_id.alias("id")
        )
        if existing_ids is not None:
            candidates = candidates.unionByName(
                filter_by_keys(existing_ids.select("id"), candidates, ["id"]),
                allowMissingColumns=True,
            )
        id_window = Window.partitionBy("id").orderBy(
            asc_nulls_first("_attempt"), *natural_key
        )
        collisions = candidates.withColumn("_place", rank().over(id_window)).filter(
            col("_place") > 1
        )
        if not collisions.count():
            return attempt_df.withColumn("id", coalesce("id", hashed_id)).drop(
                "_attempt"
            )
        retries = collisions.select(*natural_key, lit(next_attempt).alias("_attempt"))
        retries = retries if attempts is None else retries.unionByName(attempts)
        attempts = materialize(
            retries.groupBy(*natural_key).agg(F.max("_attempt").alias("_attempt"))
        )


def flag_duplicate_keys(
    df: DataFrame, key: str, order: Sequence[str], existing_df: DataFrame
) -> DataFrame:
    """Set a null ``reason`` to 'duplicate_key' if the key is in ``existing_df`` or appears in an earlier row.

    Only rows with a null reason can be a key's first occurrence, and the ``order`` columns must uniquely identify
    them. ``df`` should be cheap to recompute.
    """
    sort_key = struct(*order)
    first_occurrences = (
        df.filter(col("reason").isNull())
        .groupBy(key)
        .agg(F.min(sort_key).alias("_first"))
    )
    new_keys = first_occurrences.join(
        filter_by_keys(existing_df.select(key), df, [key]), key, "left_anti"
    )
    duplicate_reason = when(~sort_key.eqNullSafe(col("_first")), "duplicate_key")
    joined = lookup_join(df, new_keys, [key], row_key=order)
    return joined.withColumn("reason", coalesce("reason", duplicate_reason)).drop(
        "_first"
    )


def get_latest_unseen(
    df: DataFrame, key: str, order: Sequence[str], ledger: DataFrame | None
) -> DataFrame:
    """Return the latest row per key if it is newer, by ``order``, than every ledger entry for that key.

    The ledger also retains deleted keys, so it detects late, duplicate and replayed rows without relying on a
    watermark to drop them.
    """
    latest = get_latest_per_key(df, key, order)
    if ledger is None:
        return latest
    seen = filter_by_keys(ledger, df, [key]).select(
        col(key).alias("_seen_key"), struct(*order).alias("_seen")
    )
    return latest.join(
        seen,
        (col(key) == col("_seen_key")) & (struct(*order) <= col("_seen")),
        "left_anti",
    )
