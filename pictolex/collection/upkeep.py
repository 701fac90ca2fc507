"""Collection maintenance: schema evolution, partitions, TTL expiry, compaction, reindexing and re-embedding."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pictolex.collection.segments import (
    compact_segments,
    count_by_file,
    with_file_metadata,
)
from pictolex.collection.spec import DEFAULT_PARTITION, Field, Index, validate_name
from pictolex.collection.store import (
    add_rows,
    validate_partitions,
    clear_partition,
    create_collection,
    update_collection_spec,
    rebuild_dependent_indexes,
    remove_where,
    rewrite_collection,
    get_collection_spec,
)
from pictolex.collection.text_index import (
    SOURCE_COLLECTION_PROPERTY,
    get_dependent_indexes,
)
from pictolex.models.base import Encoder
from pictolex.operators.inference import embed_texts
from pictolex.operators.joins import lookup_join, filter_by_keys
from pictolex.runtime import spread
from pictolex.sources.warehouse import Counts, Table, Transaction

# Retrain the index once the row count has grown by this factor since the last training run.
RETRAINING_GROWTH_FACTOR = 2


def run_maintenance(transaction: Transaction, name: str) -> None:
    """Run post-write maintenance: retrain the index if the collection has outgrown it, otherwise compact as needed.

    The retraining threshold grows geometrically, so the total training cost is about twice that of the last run.
    """
    spec = get_collection_spec(transaction, name)
    if not (spec.index.n_cells or spec.compaction.automatic):
        return
    files = count_by_file(with_file_metadata(transaction.read(name)))
    n_rows = sum(file.n_rows for file in files)
    cell_table = f"{name}.cells"
    n_trained = (
        transaction.table(cell_table).properties["n_trained"]
        if cell_table in transaction
        else 0
    )
    if spec.index.n_cells and n_rows > n_trained * (
        RETRAINING_GROWTH_FACTOR if n_trained > spec.index.n_cells else 1
    ):
        _retrain_index(transaction, name, transaction.read(name), n_rows)
    elif spec.compaction.automatic:
        compact_segments(transaction, name, files, spec.compaction)


def add_field(transaction: Transaction, name: str, field: Field) -> None:
    """Add a nullable field to the schema without rewriting data files. It reads as null for existing rows."""
    if not field.nullable:
        raise ValueError(
            f"field {field.name!r} must be nullable, since existing rows have no value for it"
        )
    update_collection_spec(
        transaction, name, get_collection_spec(transaction, name).with_field(field)
    )


def backfill(
    transaction: Transaction, name: str, values_df: DataFrame, join_key: str
) -> Counts:
    """Backfill the non-key columns of ``values_df``, which must be unique on ``join_key``. Unmatched rows get null."""
    df = transaction.read(name).drop(
        *[column for column in values_df.columns if column != join_key]
    )
    write_future = rewrite_collection(
        transaction, name, lookup_join(df, values_df, [join_key], row_key=["id"])
    )
    if {"text", "lang"} & (set(values_df.columns) - {join_key}):
        rebuild_dependent_indexes(transaction, name)
    return {"rewritten": write_future.result()}


def create_partition(transaction: Transaction, name: str, partition: str) -> None:
    """Create an empty partition if it does not exist."""
    table = _get_partitioned_table(transaction, name)
    validate_partitions([*table.partitions, partition])
    table.partitions = sorted({*table.partitions, partition})


def drop_partition(transaction: Transaction, name: str, partition: str) -> None:
    """Drop a partition and its rows, if it exists."""
    if partition == DEFAULT_PARTITION:
        raise ValueError("the default partition cannot be dropped")
    table = _get_partitioned_table(transaction, name)
    clear_partition(transaction, name, partition)
    table.partitions = [other for other in table.partitions if other != partition]


def overwrite_partition(
    transaction: Transaction, name: str, partition: str, df: DataFrame
) -> Counts:
    """Overwrite one partition without rewriting the files of other partitions."""
    if partition not in _get_partitioned_table(transaction, name).partitions:
        raise LookupError(f"collection {name!r} has no partition {partition!r}")
    if not df.filter(
        get_collection_spec(transaction, name).partition_name() != partition
    ).isEmpty():
        raise ValueError(f"some of the rows do not belong in partition {partition!r}")
    clear_partition(transaction, name, partition)
    return {"written": add_rows(transaction, name, df).result()}


def expire_rows(
    transaction: Transaction, name: str, now: datetime, time_to_live: timedelta
) -> Counts:
    """Delete rows whose ``processed_at`` is older than ``time_to_live``. Rows with a null timestamp are kept."""
    n_expired = remove_where(
        transaction, name, col("processed_at") < now - time_to_live
    )
    run_maintenance(transaction, name)
    return {"expired": n_expired}


def rebuild_index(
    transaction: Transaction, name: str, index: Index | None = None
) -> Counts:
    """Retrain the index on the current rows, optionally switching to a new ``index``, and rewrite the data files."""
    df = transaction.read(name)
    spec = get_collection_spec(transaction, name)
    update_collection_spec(transaction, name, replace(spec, index=index or spec.index))
    n_rows = df.count()
    _retrain_index(transaction, name, df, n_rows)
    reindexed_df = transaction.read(name)
    n_unindexed = (
        reindexed_df.filter(col("cell").isNull()).count()
        if "cell" in reindexed_df.columns
        else 0
    )
    return {"indexed": n_rows - n_unindexed, "left_out": n_unindexed}


def extend_index(transaction: Transaction, name: str, df: DataFrame) -> Counts:
    """Insert rows with new ids into the existing cells, leaving centroids and existing rows unchanged."""
    new_df = df.join(
        filter_by_keys(transaction.read(name).select("id"), df, ["id"]),
        "id",
        "left_anti",
    )
    return {"added": add_rows(transaction, name, new_df).result()}


def reembed(
    transaction: Transaction, source: str, target: str, encoder: Encoder
) -> Counts:
    """Copy a text collection, re-embedding it with ``encoder``. Rows that cannot be embedded are skipped."""
    spec = get_collection_spec(transaction, source)
    fields = tuple(
        Field.vector(encoder.dim) if field.name == "vector" else field
        for field in spec.fields
    )
    passthrough_columns = [
        field.name for field in spec.all_fields if field.name != "vector"
    ]
    embedded_df = embed_texts(
        spread(transaction.read(source).select(*passthrough_columns)),
        passthrough_columns,
        encoder,
    )
    create_collection(
        transaction, target, replace(spec, fields=fields, encoder=encoder.name)
    )
    return {
        "written": add_rows(
            transaction, target, embedded_df.filter(col("vector").isNotNull())
        ).result()
    }


def switch_alias(
    transaction: Transaction, alias: str, target: str, retire_as: str | None = None
) -> None:
    """Point ``alias`` to ``target``. The previous collection is kept, and renamed to ``retire_as`` if given."""
    validate_name(alias)
    previous = transaction.aliases.get(alias)
    transaction.set_alias(alias, target)
    if retire_as and previous not in (None, target):
        validate_name(retire_as)
        for index in get_dependent_indexes(transaction, previous):
            transaction.table(index).properties[SOURCE_COLLECTION_PROPERTY] = retire_as
        transaction.rename(previous, retire_as)


def _retrain_index(
    transaction: Transaction, name: str, df: DataFrame, n_rows: int
) -> None:
    transaction.drop(f"{name}.cells")
    rewrite_collection(transaction, name, df.drop("cell"), n_rows)


def _get_partitioned_table(transaction: Transaction, name: str) -> Table:
    table = transaction.table(name)
    if table.partitions is None:
        raise ValueError(f"collection {name!r} has no partition key")
    transaction.wait(table)
    return table
