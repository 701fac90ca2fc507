"""Commands for running predefined queries and for inspecting, exporting and publishing warehouse tables."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame

from pictolex.cli.command import Option, CommandResult, command
from pictolex.plans import (
    answers,
    articles,
    collections,
    fulltext,
    images,
    imports,
    indexes,
    search,
    training,
)
from pictolex.sources.catalog import CatalogTable
from pictolex.sources.warehouse import Warehouse

QUERIES = {
    name: query_fn
    for module in (
        answers,
        articles,
        collections,
        fulltext,
        images,
        imports,
        indexes,
        search,
        training,
    )
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}

TABLE_OPTIONS = (
    Option("--table", "the name of a table, a collection or an alias"),
    Option(
        "--version",
        "an earlier version of the warehouse to read",
        type=int,
        default=None,
    ),
    Option("--where", "an SQL condition on the rows", default="true"),
    Option("--fields", "SQL expressions for the columns", nargs="+", default=["*"]),
)


@command(
    Option(
        "--name",
        f"one of {', '.join(sorted(QUERIES))}",
        choices=QUERIES,
        metavar="NAME",
    ),
    Option("--data-dir", "a folder with the dataset's tables, each as <name>.parquet"),
)
def query(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Run a predefined query on a dataset and write the result to a table named after the query."""
    return {
        "rows": warehouse.replace(
            options.name, QUERIES[options.name](warehouse.spark, options.data_dir)
        )
    }


@command(
    *TABLE_OPTIONS, Option("--rows", "how many rows to show", type=int, default=20)
)
def show(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Print a few rows of a table."""
    return {
        "rows": _query_table(warehouse, options)
        .limit(options.rows)
        .toArrow()
        .to_pylist()
    }


@command(
    *TABLE_OPTIONS,
    Option("--folder", "a folder that does not exist yet"),
    Option(
        "--format",
        "the format of the files",
        choices=("parquet", "json"),
        default="parquet",
    ),
)
def export(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Export table rows to Parquet or JSON files for external tools."""
    _query_table(warehouse, options).write.save(options.folder, options.format)
    return {"folder": options.folder}


@command(
    *TABLE_OPTIONS,
    Option("--catalog", "a Spark catalog", default="spark_catalog"),
    Option("--database", "the database in that catalog", default="db"),
    Option(
        "--table-format",
        "the format of the catalog's table, such as iceberg",
        default="parquet",
    ),
)
def publish(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Copy rows of a table or collection to a catalog table of the same name, for SQL clients."""
    target = CatalogTable(
        options.table.replace(".", "_"),
        options.database,
        options.catalog,
        options.table_format,
    )
    target.overwrite(_query_table(warehouse, options))
    return {"table": target.identifier}


@command(
    Option(
        "--keep-versions",
        "how many of the latest versions must stay readable",
        type=int,
        default=10,
    )
)
def list_unused(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """List directories referenced only by older versions. Nothing is deleted; cleanup is manual."""
    oldest_version = max(
        1, warehouse.snapshot().version - max(options.keep_versions, 1) + 1
    )
    return {
        "oldest_version": oldest_version,
        "unused": warehouse.unused_folders(oldest_version),
    }


def _query_table(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return (
        warehouse.snapshot(options.version)
        .read(options.table)
        .filter(options.where)
        .selectExpr(*options.fields)
    )
