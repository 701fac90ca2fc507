"""Create collections, write rows by partition and index cell, and delete rows.

All changes go through this module, which propagates them to the collection's dependent full-text indexes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from pictolex.collection import text_index
from pictolex.collection.segments import (
    RowFilter,
    count_by_file,
    delete_from_files,
    with_file_metadata,
)
from pictolex.collection.spec import (
    DEFAULT_PARTITION,
    MAX_NAME_LENGTH,
    MAX_PARTITIONS,
    CollectionSpec,
    validate_name,
)
from pictolex.operators.joins import prepare_join_side
from pictolex.operators.vector.cells import Cells
from pictolex.operators.vector.kmeans import train_cells
from pictolex.runtime import materialize_with_metrics
from pictolex.sources.warehouse import PARTITION, SEGMENT, Snapshot, Transaction

SPEC_PROPERTY = "collection"


def get_collection_spec(snapshot: Snapshot, name: str) -> CollectionSpec:
    """Load a collection's spec from its table properties."""
    return CollectionSpec.from_json(snapshot.table(name).properties[SPEC_PROPERTY])


def create_collection(
    transaction: Transaction, name: str, spec: CollectionSpec
) -> None:
    """Create or replace an empty collection. An existing one stays readable until the transaction commits."""
    validate_name(name)
    transaction.drop(name)
    partitions = [DEFAULT_PARTITION] if spec.partition_key else None
    properties = {SPEC_PROPERTY: spec.to_json()}
    transaction.create(
        name,
        spec.stored_schema(),
        key="id",
        partitions=partitions,
        properties=properties,
    )
    rebuild_dependent_indexes(transaction, name)


def register_parquet_collection(
    transaction: Transaction, name: str, spec: CollectionSpec, path: str
) -> None:
    """Register existing Parquet files as a collection without validating or copying them.

    The rows have no cell assignments, so searches use a full scan until the index is built, which happens after the
    next write at the latest.
    """
    create_collection(transaction, name, spec)
    transaction.adopt(name, path)
    rebuild_dependent_indexes(transaction, name)


def rebuild_dependent_indexes(transaction: Transaction, name: str) -> None:
    """Rebuild a collection's dependent full-text indexes. Use when any of its texts may have changed."""
    for index in text_index.get_dependent_indexes(transaction, name):
        text_index.reindex_texts(transaction, index, transaction.read(name))


def update_collection_spec(
    transaction: Transaction, name: str, spec: CollectionSpec
) -> None:
    """Update a collection's spec and schema without rewriting data files."""
    table = transaction.table(name)
    table.properties[SPEC_PROPERTY] = spec.to_json()
    table.columns = spec.stored_schema().jsonValue()


def add_missing_fields(df: DataFrame, spec: CollectionSpec) -> DataFrame:
    """Add a typed null column for each spec field missing from ``df``."""
    missing_fields = [
        field for field in spec.all_fields if field.name not in df.columns
    ]
    return df.select(
        "*", *[lit(None).cast(field.type).alias(field.name) for field in missing_fields]
    )


def add_rows(
    transaction: Transaction, name: str, df: DataFrame, n_rows: int | None = None
) -> Future[int]:
    """Append already validated rows. The first write to a collection with an IVF index trains its cells.

    Pass ``n_rows`` if it is known and ``df`` is cheap to recompute, to avoid materializing it for training.
    """
    indexes = text_index.get_dependent_indexes(transaction, name)
    table = transaction.table(name)
    if not indexes:
        return _write_rows(transaction, name, df, n_rows)
    transaction.wait(table)
    existing_paths = set(table.paths)
    write_future = _write_rows(transaction, name, df, n_rows)
    for index in indexes if write_future.result() else ():
        text_index.add_texts(
            transaction,
            index,
            transaction.read(name, sorted(table.paths.keys() - existing_paths)),
        )
    return write_future


def rewrite_collection(
    transaction: Transaction, name: str, df: DataFrame, n_rows: int | None = None
) -> Future[int]:
    """Overwrite the collection's rows, preserving its partitions and trained cells. Ids and texts must be unchanged."""
    transaction.clear(name)
    return _write_rows(transaction, name, df, n_rows)


def remove_matching(
    transaction: Transaction, name: str, keys_df: DataFrame, join_key: str = "id"
) -> int:
    """Delete the rows that match ``keys_df`` on ``join_key`` and return the number deleted."""
    keys_df, is_small = prepare_join_side(keys_df.select(join_key))

    def keep_unmatched(df: DataFrame) -> DataFrame:
        unmatched_df = df.join(keys_df, join_key, "left_anti")
        return unmatched_df if is_small else unmatched_df.hint("rebalance", SEGMENT)

    return _remove_rows(
        transaction,
        name,
        lambda df: df.join(keys_df, join_key, "left_semi"),
        keep_unmatched,
    )


def remove_where(transaction: Transaction, name: str, condition: Column | str) -> int:
    """Delete the rows where ``condition`` is true and return the number deleted. Rows where it is null are kept."""
    is_match = (
        expr(condition) if isinstance(condition, str) else condition
    ).eqNullSafe(True)
    return _remove_rows(
        transaction,
        name,
        lambda df: df.filter(condition),
        lambda df: df.filter(~is_match),
    )


def clear_partition(transaction: Transaction, name: str, partition: str) -> None:
    """Delete all rows in a partition without reading their vectors."""
    for index in text_index.get_dependent_indexes(transaction, name):
        text_index.delete_texts(
            transaction,
            index,
            transaction.read(name).filter(col(PARTITION) == partition),
        )
    transaction.clear(name, partition)


def quarantine(
    transaction: Transaction,
    name: str,
    rejected_df: DataFrame,
    key_columns: Sequence[str],
) -> Future[int]:
    """Append rejected rows to the quarantine table ``name``, skipping those already present by ``key_columns``."""
    if name in transaction:
        rejected_df = rejected_df.join(
            transaction.read(name), list(key_columns), "left_anti"
        )
    return transaction.log(name, rejected_df)


def validate_partitions(names: Iterable[str]) -> None:
    """Raise ``ValueError`` if there are too many partitions or a partition name is too long."""
    distinct_names = set(names)
    if len(distinct_names) > MAX_PARTITIONS:
        raise ValueError(f"a collection may have at most {MAX_PARTITIONS} partitions")
    if max(map(len, distinct_names)) > MAX_NAME_LENGTH:
        raise ValueError(
            f"a partition's name may have at most {MAX_NAME_LENGTH} characters"
        )


def _remove_rows(
    transaction: Transaction,
    name: str,
    delete_filter: RowFilter,
    keep_filter: RowFilter,
) -> int:
    """Delete rows by rewriting only the affected files, which are found by scanning just the filter columns."""
    deletes = count_by_file(delete_filter(with_file_metadata(transaction.read(name))))
    if deletes:
        for index in text_index.get_dependent_indexes(transaction, name):
            text_index.delete_texts(
                transaction,
                index,
                delete_filter(
                    transaction.read(name, [file.address for file in deletes])
                ),
            )
        delete_from_files(transaction, name, deletes, keep_filter)
    return sum(file.n_rows for file in deletes)


def _write_rows(
    transaction: Transaction, name: str, df: DataFrame, n_rows: int | None
) -> Future[int]:
    spec = get_collection_spec(transaction, name)
    df = add_missing_fields(df, spec)
    layout_columns = []
    if spec.partition_key:
        df = df.withColumn(PARTITION, spec.partition_name())
        partition_names = [
            row[0] for row in df.select(PARTITION).distinct().take(MAX_PARTITIONS + 1)
        ]
        validate_partitions([*transaction.table(name).partitions, *partition_names])
        layout_columns.append(PARTITION)
    if spec.index.n_cells:
        df = (
            df
            if "cell" in df.columns
            else _assign_cells(transaction, name, spec, df, n_rows)
        )
        layout_columns.append("cell")
    # Rebalance to split skewed keys across files and coalesce small ones.
    df = df.hint("rebalance", *layout_columns) if layout_columns else df
    return transaction.append(name, df, ["cell"] if spec.index.n_cells else [])


def _assign_cells(
    transaction: Transaction,
    name: str,
    spec: CollectionSpec,
    df: DataFrame,
    n_rows: int | None,
) -> DataFrame:
    metric = spec.index.metric
    cell_table = f"{name}.cells"
    table = transaction.table(name)
    if cell_table in transaction:
        return df.withColumn(
            "cell",
            Cells.from_frame(transaction.read(cell_table), metric).cell_of("vector"),
        )
    transaction.wait(table)
    if table.paths:
        # Indexing only this batch would hide existing rows from searches. Post-write maintenance trains on all rows.
        return df.withColumn("cell", lit(None).cast("int"))
    if n_rows is None:
        df, stats = materialize_with_metrics(df)
        n_rows = stats["n"]
    cells, _ = train_cells(
        df.select("id", "vector"), n_rows, spec.index.n_cells, metric, spec.dim
    )
    if len(cells):
        properties = {
            "metric": metric.value,
            "n_cells": len(cells),
            "n_trained": n_rows,
        }
        transaction.replace(
            cell_table, cells.to_frame(transaction.spark), properties=properties
        )
    return df.withColumn("cell", cells.cell_of("vector"))
