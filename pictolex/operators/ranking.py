"""Top-k selection per group without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, rint, row_number, xxhash64

# Scores equal to nine decimal places are ties, so floating-point summation order never affects the ranking.
TIE_SCALE = 1e9

_SALT_BUCKETS = 256


def quantize_score(score: Column | str) -> Column:
    """Scale and round a score for ordering and tie detection."""
    return rint((col(score) if isinstance(score, str) else score) * TIE_SCALE)


def top_k_per_group(
    df: DataFrame,
    k: int,
    group_cols: Sequence[Column | str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark limits each group to ``k`` rows per task before the shuffle, but only for small ``k``;
    for larger values, groups are salted and each salt bucket is limited first.
    """
    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_window = Window.partitionBy(
            *group_cols, pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))
        ).orderBy(*order)
        df = df.withColumn(rank_col, row_number().over(salted_window)).filter(
            col(rank_col) <= k
        )
    group_window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(group_window)).filter(
        col(rank_col) <= k
    )


def top_k(
    df: DataFrame,
    k: int,
    group_cols: Sequence[str],
    ties: Sequence[str] = ("id",),
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group by ``score``, breaking ties by the ``ties`` columns in ascending order."""
    return top_k_per_group(
        df, k, group_cols, [quantize_score("score").desc(), *ties], rank_col
    )


def get_latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to the ``order`` columns."""
    return top_k_per_group(
        df, 1, [key], [desc(name) for name in order], "_recency"
    ).drop("_recency")
