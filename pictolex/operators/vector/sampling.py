"""Sampling for index training and tuning. Rows are selected by a hash of their keys, so samples are deterministic."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

SAMPLE_HASH_COLUMN = "_draw"


def sample_rows(df: DataFrame, n_rows: int, size: int, seed: int = 0) -> DataFrame:
    """Sample about ``size`` of roughly ``n_rows`` rows, hashing non-``vector`` columns into ``SAMPLE_HASH_COLUMN``."""
    hashed_df = df.withColumn(
        SAMPLE_HASH_COLUMN,
        xxhash64(*[name for name in df.columns if name != "vector"], lit(seed)),
    )
    return (
        hashed_df.filter(col(SAMPLE_HASH_COLUMN) < int((2 * size / n_rows - 1) * 2**63))
        if n_rows > size
        else hashed_df
    )


def collect_sample(df: DataFrame, n_rows: int, size: int, seed: int = 0) -> pa.Table:
    """Collect at most ``2 * size`` rows from ``sample_rows``, in pseudorandom order."""
    return (
        sample_rows(df, n_rows, size, seed)
        .limit(2 * size)
        .toArrow()
        .sort_by(SAMPLE_HASH_COLUMN)
        .drop_columns(SAMPLE_HASH_COLUMN)
    )
