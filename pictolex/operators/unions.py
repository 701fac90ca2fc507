"""Helpers for unioning DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, recording each row's source name in ``label_col``."""
    return union_all(
        df.withColumn(label_col, lit(name)) for name, df in dfs_by_name.items()
    )
