"""Catalyst-friendly expressions that are evaluated once per row or support predicate pushdown.

Catalyst inlines a column's expression into every filter that references the column, which repeats
expensive work such as running a regular expression over a page or parsing JSON.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    split,
    struct,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def select_once(
    rows: DataFrame, *passthrough_cols: str, **computed_cols: Column
) -> DataFrame:
    """Select the given columns so that downstream filters reuse ``computed_cols`` without re-evaluating them."""
    computed_struct = struct(
        *[column.alias(name) for name, column in computed_cols.items()]
    )
    return rows.select(*passthrough_cols, inline(array(computed_struct)))


def isin_large(column: str, values: Collection[int] | Collection[str]) -> Column:
    """Build an IN predicate for thousands of integers or strings, avoiding the JVM call ``isin`` makes per value."""
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value:d}"
        for value in values
    ]
    return expr(f"`{column}` IN ({', '.join(literals)})") if literals else lit(False)


def lookup_by_position(values: Iterable[int], position_col: str) -> Column:
    """Look up ``values`` by the zero-based ``position_col``. Thousands of values add only one literal to the plan."""
    return split(lit(",".join(map(str, values)) or "0"), ",").cast("array<bigint>")[
        col(position_col)
    ]
