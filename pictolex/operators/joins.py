"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from pictolex.functions.binding import isin_large
from pictolex.runtime import (
    get_broadcast_threshold,
    estimate_size_bytes,
    has_broadcast_hint,
    materialize,
    materialize_with_metrics,
    scans_files,
)

# A key is hot if it holds more than 1 / HOT_KEY_SHARE of the rows, so there are fewer than this many hot keys.
HOT_KEY_SHARE = 4096
# Lower bound on the target number of rows per salt bucket.
MIN_ROWS_PER_SALT = 16384
# Predicate pushdown limits: the maximum number of keys and the minimum table size.
MAX_PUSHED_KEYS = 10_000
MIN_PRUNED_BYTES = 16 << 30


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``table`` whose join key appears in ``keys_df``.

    Catalyst cannot tell that an input such as search hits is small and would shuffle the table, so the key set is
    measured first. Small sets are pushed down as a scan filter and larger ones are broadcast. Both sides are shuffled
    only above the broadcast threshold, where adaptive query execution splits the table's hot keys.
    """
    keys = keys_df.select(*on)
    if estimate_size_bytes(keys) > get_broadcast_threshold(keys.sparkSession):
        keys, _ = prepare_join_side(keys.distinct())
    if (pushdown_keys := _get_pushdown_keys(table, keys)) is not None:
        return table.filter(isin_large(on[0], pushdown_keys))
    return table.join(keys, list(on), "left_semi")


def enrich_hits(hits: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join ``hits`` to the matching rows of ``table``. ``hits`` should be distinct and cheap to recompute."""
    return lookup_join(
        hits, filter_by_keys(table, hits, on), on, "inner", row_key=hits.columns
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise, each hot key is salted in proportion
    to its row count, and only the lookup rows for those keys are replicated. This materializes ``rows``; to avoid
    that when they are cheap to recompute, pass columns that uniquely identify a row as ``row_key``.
    """
    on = list(on)
    lookup, is_broadcast = prepare_join_side(lookup)
    if is_broadcast:
        return rows.join(lookup, on, how)

    if not row_key:
        # Materialize the generated row ids so that a retried task assigns the same salts.
        rows = materialize(rows.withColumn("_position", monotonically_increasing_id()))
        row_key = ["_position"]
    key_hash = xxhash64(*on).alias("_key_hash")
    hot_keys = _find_hot_keys(rows.select(key_hash))
    if hot_keys is None:
        return rows.drop("_position").join(lookup, on, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop(
            "_key_hash", "_salts", "_position"
        )

    n_salts = coalesce("_salts", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(*row_key), n_salts))
    replicated_lookup = add_salt(
        lookup, explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def prepare_join_side(
    rows: DataFrame, force_materialize: bool = False
) -> tuple[DataFrame, bool]:
    """Return ``rows`` prepared for reuse across joins, and whether they will be broadcast.

    Set ``force_materialize`` to materialize expensive inputs even when a size estimate would be enough to decide.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    if not force_materialize and (
        threshold < 0
        or has_broadcast_hint(rows)
        or estimate_size_bytes(rows) <= threshold
    ):
        return rows, threshold >= 0
    row_bytes = sum(_estimate_value_bytes(field) for field in rows.schema)
    rows, metrics = materialize_with_metrics(
        rows, size=coalesce(F.sum(row_bytes), lit(0))
    )
    return (broadcast(rows), True) if metrics["size"] <= threshold else (rows, False)


def _get_pushdown_keys(table: DataFrame, keys: DataFrame) -> list | None:
    """Collect the keys if they are few and the table is large enough for Parquet row group pruning, else None."""
    is_supported = len(keys.columns) == 1 and isinstance(
        keys.schema[0].dataType, (IntegralType, StringType)
    )
    if (
        not is_supported
        or estimate_size_bytes(table) < MIN_PRUNED_BYTES
        or not scans_files(table)
    ):
        return None
    key_values = [
        key for key, in keys.dropna().distinct().limit(MAX_PUSHED_KEYS + 1).collect()
    ]
    return key_values if len(key_values) <= MAX_PUSHED_KEYS else None


def _find_hot_keys(hashes: DataFrame) -> DataFrame | None:
    """Return the hot key hashes (fewer than ``HOT_KEY_SHARE``) and their ``_salts`` counts, or None if none exist."""
    n_rows = hashes.count()
    rows_per_salt = max(n_rows // HOT_KEY_SHARE, MIN_ROWS_PER_SALT)
    if n_rows <= rows_per_salt:
        return None
    salt_counts = hashes.groupBy("_key_hash").agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys, metrics = materialize_with_metrics(salt_counts.filter(col("_salts") > 1))
    return hot_keys if metrics["n"] else None


def _estimate_value_bytes(field: StructField) -> Column:
    value = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = 8 * array_size(value)
    elif isinstance(data_type, (ArrayType, StructType)):
        payload_bytes = octet_length(to_json(value))
    else:
        payload_bytes = lit(0)
    return 16 + coalesce(payload_bytes, lit(0)).cast("bigint")
