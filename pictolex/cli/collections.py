"""Commands for loading, updating and maintaining collections."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from datetime import timedelta

from pictolex.cli.command import (
    METRIC_OPTION,
    RUN_TIME_OPTION,
    STREAM_OPTIONS,
    Option,
    CommandResult,
    cells_option,
    collection_option,
    command,
    encoder_option,
    progress,
    read_source,
    await_stream,
    source_option,
)
from pictolex.collection import clustering, segments, upkeep, writes
from pictolex.collection.reader import list_collections
from pictolex.collection.spec import PASSAGES_SPEC, Index
from pictolex.jobs import imports
from pictolex.operators.vector.ivf import DEFAULT_CELLS
from pictolex.sources.folders import read_numbered_lines
from pictolex.sources.tables import stream_files
from pictolex.sources.warehouse import Warehouse
from pictolex.streaming import ingest

COLLECTION_OPTION = collection_option("passages")


@command(source_option("vector_rows"), collection_option("points"))
def load_vectors(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Recreate a small vector collection with user-supplied keys to smoke-test a deployment."""
    vectors_df = read_source(warehouse, options, "vector_rows")
    return imports.load_rows(
        warehouse, options.collection, imports.VECTORS_2D_SPEC, vectors_df
    )


@command(
    source_option("passages"),
    COLLECTION_OPTION,
    Option("--partition-key", "a field to partition by", default=None),
)
def import_columns(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Recreate a text collection from Parquet files, quarantining invalid rows."""
    spec = replace(PASSAGES_SPEC, partition_key=options.partition_key)
    return imports.import_columns(
        warehouse,
        options.collection,
        spec,
        warehouse.spark.read.parquet(options.passages),
    )


@command(Option("--folder", "the folder with the JSON-lines files"), COLLECTION_OPTION)
def import_json(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Append valid records from JSON Lines files to a collection, quarantining invalid ones."""
    lines = read_numbered_lines(warehouse.spark, options.folder)
    return imports.import_json_lines(warehouse, options.collection, lines).counts


@command(source_option("passage_changes"), COLLECTION_OPTION)
def apply_changes(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Apply a changelog of inserts, upserts and deletes with last-write-wins semantics per key."""
    with warehouse.transaction() as transaction:
        return writes.apply_changes(
            transaction,
            options.collection,
            read_source(warehouse, options, "passage_changes"),
        )


@command(*STREAM_OPTIONS, COLLECTION_OPTION)
def stream_changes(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Stream change files from a directory into a collection, handling late and duplicate changes."""
    changes = stream_files(
        warehouse.spark, options.folder, "passage_changes", options.files_per_batch
    )
    return await_stream(
        ingest.merge_changes(changes, warehouse, options.collection, progress(options))
    )


@command(COLLECTION_OPTION, Option("--where", "an SQL condition"))
def delete(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Delete rows that match a SQL predicate."""
    with warehouse.transaction() as transaction:
        return writes.delete_where(transaction, options.collection, options.where)


@command(COLLECTION_OPTION, Option("--partition", "the partition's name"))
def drop_partition(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Drop a partition and its rows."""
    with warehouse.transaction() as transaction:
        upkeep.drop_partition(transaction, options.collection, options.partition)
        return {"partitions": transaction.table(options.collection).partitions}


@command(
    COLLECTION_OPTION, RUN_TIME_OPTION, Option("--days", "the time to live", type=float)
)
def expire(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Delete rows whose time to live (TTL) has expired."""
    with warehouse.transaction() as transaction:
        return upkeep.expire_rows(
            transaction,
            options.collection,
            options.run_time,
            timedelta(days=options.days),
        )


@command(
    COLLECTION_OPTION,
    Option(
        "--megabytes",
        "the size to aim at",
        type=int,
        default=segments.TARGET_FILE_BYTES >> 20,
    ),
)
def compact(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Compact the small files of a collection or any other table into larger ones."""
    with warehouse.transaction() as transaction:
        return segments.compact(
            transaction, options.collection, options.megabytes << 20
        )


@command(
    COLLECTION_OPTION,
    Option(
        "--rows",
        "the cluster size to aim at",
        type=int,
        default=clustering.TARGET_CLUSTER_ROWS,
    ),
)
def cluster(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Rewrite a collection to co-locate similar vectors."""
    with warehouse.transaction() as transaction:
        return clustering.cluster(transaction, options.collection, options.rows)


@command(COLLECTION_OPTION, METRIC_OPTION, cells_option(DEFAULT_CELLS))
def build_index(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Retrain a collection's vector index and regroup its rows by IVF cell."""
    with warehouse.transaction() as transaction:
        return upkeep.rebuild_index(
            transaction, options.collection, Index(options.metric, options.cells)
        )


@command(
    COLLECTION_OPTION,
    Option("--target", "the name of the new collection"),
    encoder_option("hashing"),
    Option(
        "--alias",
        "an alias to point to the new collection once it is complete",
        default=None,
    ),
)
def reembed(warehouse: Warehouse, options: Namespace) -> CommandResult:
    """Re-embed a text collection into a new one with a different encoder, without downtime for readers."""
    with warehouse.transaction() as transaction:
        counts = upkeep.reembed(
            transaction, options.collection, options.target, options.encoder
        )
        if options.alias:
            upkeep.switch_alias(transaction, options.alias, options.target)
    return counts


@command()
def describe(warehouse: Warehouse, _options: Namespace) -> CommandResult:
    """List the collections with their fields, index, partitions, aliases and row counts."""
    collections = list_collections(warehouse.snapshot())
    return {
        coll.name: coll.describe() | {"n_rows": coll.rows.count()}
        for coll in collections
    }
