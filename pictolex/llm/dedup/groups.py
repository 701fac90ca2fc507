"""Join group-level aggregates back to each row, handling skewed group sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pictolex.operators.joins import lookup_join


def with_group_aggregates(
    df: DataFrame, key_col: str, **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` grouped by ``key_col`` to each row. ``df`` must have a doc_id and be cheap to rescan.

    Unlike a window, this aggregates map-side and salts hot keys. Rows with a null key get nulls without being shuffled.
    """
    non_null_df = df.filter(col(key_col).isNotNull())
    group_aggs = non_null_df.groupBy(key_col).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )
    joined = lookup_join(
        non_null_df, group_aggs, [key_col], "inner", row_key=["doc_id"]
    )
    return joined.unionByName(
        df.filter(col(key_col).isNull()), allowMissingColumns=True
    )
