"""Inserts, upserts and deletes. Each rewrites only the files containing changed rows, then runs maintenance.

Rejected rows are quarantined in ``<collection>.rejected_rows`` with a reason and never block valid rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from pictolex.collection import text_index
from pictolex.collection.spec import PASSAGES_SPEC, CollectionSpec
from pictolex.collection.store import (
    add_rows,
    quarantine,
    remove_matching,
    remove_where,
    get_collection_spec,
    add_missing_fields,
)
from pictolex.collection.upkeep import run_maintenance
from pictolex.operators.joins import filter_by_keys
from pictolex.operators.keys import flag_duplicate_keys, get_latest_unseen
from pictolex.operators.ranking import get_latest_per_key
from pictolex.runtime import materialize, materialize_with_metrics
from pictolex.sources.warehouse import Counts, Transaction

# Columns that order changes to the same key; the latest change takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")


class InsertResult(NamedTuple):
    """All input ``rows`` with their rejection ``reason``, which is null for inserted rows."""

    rows: DataFrame
    counts: Counts


def insert(
    transaction: Transaction, name: str, df: DataFrame, order: Sequence[str]
) -> InsertResult:
    """Append valid rows whose id does not exist yet, keeping the first row per id by ``order``."""
    spec = get_collection_spec(transaction, name)
    validated_df = add_missing_fields(df, spec).withColumn("reason", spec.refusal())
    result = insert_validated(transaction, name, validated_df, order)
    quarantine_invalid_rows(transaction, name, result.rows)
    return result


def insert_validated(
    transaction: Transaction, name: str, df: DataFrame, order: Sequence[str]
) -> InsertResult:
    """Like ``insert``, for rows that already have a ``reason`` column. The caller handles rejected rows."""
    flagged_df = flag_duplicate_keys(
        materialize(df), "id", order, transaction.read(name)
    )
    result_df, metrics = materialize_with_metrics(flagged_df, rejected=count("reason"))
    insert_future = add_rows(
        transaction, name, result_df.filter(col("reason").isNull())
    )
    run_maintenance(transaction, name)
    return InsertResult(
        result_df, {"inserted": insert_future.result(), "rejected": metrics["rejected"]}
    )


def upsert(
    transaction: Transaction, name: str, df: DataFrame, order: Sequence[str]
) -> Counts:
    """Upsert the latest valid row per id by ``order``, fully replacing any existing row with that id."""
    spec = get_collection_spec(transaction, name)
    validated_df = add_missing_fields(df, spec).withColumn("reason", spec.refusal())
    quarantine_invalid_rows(transaction, name, validated_df)
    latest_df = get_latest_per_key(
        validated_df.filter(col("reason").isNull()), "id", order
    )
    return _merge_changes(
        transaction, name, materialize(latest_df.withColumn("op", lit("upsert")))
    )


def delete_keys(transaction: Transaction, name: str, keys_df: DataFrame) -> Counts:
    """Delete the rows whose ``id`` is in ``keys_df``. Null, unknown and duplicate keys are ignored."""
    n_deleted = remove_matching(transaction, name, keys_df)
    run_maintenance(transaction, name)
    return {"deleted": n_deleted}


def delete_where(
    transaction: Transaction, name: str, condition: Column | str
) -> Counts:
    """Delete the rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    n_deleted = remove_where(transaction, name, condition)
    run_maintenance(transaction, name)
    return {"deleted": n_deleted}


def apply_changes(transaction: Transaction, name: str, changes_df: DataFrame) -> Counts:
    """Apply a change log of inserts, upserts and deletes, using the latest valid change per id.

    Ordering also holds across calls: a change is ignored if a newer one, including a delete, was already applied
    to its id. The operation is idempotent, and changes may arrive out of order or in arbitrary batches.
    """
    return _merge_changes(
        transaction,
        name,
        resolve_pending_changes(
            transaction, name, get_collection_spec(transaction, name), changes_df
        ),
    )


def apply_changes_to_index(
    transaction: Transaction, index: str, changes_df: DataFrame
) -> Counts:
    """Apply a change log to a full-text index, through its source collection if it has one. See ``apply_changes``."""
    if collection := transaction.table(index).properties[
        text_index.SOURCE_COLLECTION_PROPERTY
    ]:
        return apply_changes(transaction, collection, changes_df)
    pending_df = resolve_pending_changes(transaction, index, PASSAGES_SPEC, changes_df)
    text_index.delete_texts(transaction, index, pending_df)
    return text_index.add_texts(
        transaction, index, pending_df.filter(col("op") != "delete")
    )


def resolve_pending_changes(
    transaction: Transaction, name: str, spec: CollectionSpec, changes_df: DataFrame
) -> DataFrame:
    """Return the latest unapplied change per id and record it in the ``<name>.changes`` table."""
    op = col("op")
    reason = (
        when(col("id").isNull(), "no_id")
        .when(op.isin("insert", "upsert"), spec.refusal())
        .when(~op.eqNullSafe("delete"), "unknown_op")
    )
    validated_df = add_missing_fields(with_processed_time(changes_df), spec).withColumn(
        "reason", reason
    )
    quarantine_invalid_rows(transaction, name, validated_df)
    changes_table = f"{name}.changes"
    applied_df = (
        transaction.read(changes_table) if changes_table in transaction else None
    )
    pending_df = materialize(
        get_latest_unseen(
            validated_df.filter(col("reason").isNull()), "id", CHANGE_ORDER, applied_df
        )
    )
    transaction.log(changes_table, pending_df.select("id", *CHANGE_ORDER))
    return pending_df


def with_processed_time(changes_df: DataFrame) -> DataFrame:
    """Set ``processed_at`` to each change's ``changed_at`` timestamp."""
    return changes_df.withColumn("processed_at", col("changed_at"))


def quarantine_invalid_rows(
    transaction: Transaction, name: str, validated_df: DataFrame
) -> Future[int]:
    """Quarantine the distinct rows with a non-null ``reason``, serialising each full row as a JSON ``record``."""
    record = to_json(
        struct(*[column for column in validated_df.columns if column != "reason"])
    ).alias("record")
    rejected_df = (
        validated_df.filter(col("reason").isNotNull())
        .select("id", "reason", record)
        .distinct()
    )
    return quarantine(
        transaction, f"{name}.rejected_rows", rejected_df, ["reason", "record"]
    )


def _merge_changes(
    transaction: Transaction, name: str, changes_df: DataFrame
) -> Counts:
    is_delete = col("op") == "delete"
    existing_ids_df = transaction.read(name).select("id")
    n_removed = remove_matching(transaction, name, changes_df)
    write_future = add_rows(transaction, name, changes_df.filter(~is_delete))
    n_deleted = filter_by_keys(
        existing_ids_df, changes_df.filter(is_delete), ["id"]
    ).count()
    run_maintenance(transaction, name)
    return {
        "added": write_future.result() - n_removed + n_deleted,
        "replaced": n_removed - n_deleted,
        "deleted": n_deleted,
    }
