"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pictolex.sources.tables import SCHEMAS, get_table_path

Rows = Sequence[Sequence[Any] | Mapping[str, Any]]


def day(offset: float) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts; dicts may omit columns. ``schema`` is a DDL string or a table name."""
    return spark.createDataFrame(_make_arrow_table(schema, rows))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def evaluate_column(
    spark: SparkSession,
    column: Column,
    values: Sequence[Any],
    data_type: str = "string",
) -> list[Any]:
    """Evaluate an expression over a ``value`` column containing ``values`` and return the results in input order."""
    df = make_df(
        spark, f"n int, value {data_type}", list(enumerate(values))
    ).repartition(2)
    return (
        df.select("n", column.alias("result"))
        .toArrow()
        .sort_by("n")["result"]
        .to_pylist()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    explain_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with settings(df.sparkSession, explain_conf), redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in actual.column_names if name not in exact_cols]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [(row[name] is None, row[name]) for name in exact_cols],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(actual_row[name] == expected_row[name] for name in exact_cols), (
            actual_row,
            expected_row,
        )
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in float_cols
        ), (actual_row, expected_row)


def _is_close(actual: float | None, expected: float | None) -> bool:
    return (
        actual is expected
        if None in (actual, expected)
        else math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    )


def vector(*leading_values: float, dim: int = 512) -> list[float]:
    """Return a vector of the given values, zero-padded to ``dim`` dimensions."""
    return [*leading_values, *[0.0] * (dim - len(leading_values))]


def load_table(data_dir: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pandas()


def write_table(path: Path, table_name: str, rows: Rows) -> None:
    """Write the rows to a single Parquet file using a dataset table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table_name, rows), path)


def _make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
