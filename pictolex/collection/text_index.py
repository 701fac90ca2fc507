"""Persistent full-text index that can be kept in sync with a source collection on every write.

The index consists of the postings table ``<name>`` and its auxiliary tables. Postings are clustered by term, so one
passage spans many files. Deletes are therefore recorded as ``(id, generation)`` tombstones in ``<name>.retired``,
and searches exclude tombstoned postings after filtering by term. Term statistics are stored as deltas and summed on
read. Tombstones and deltas are compacted once 20% of the indexed passages have been deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pictolex.collection.segments import (
    count_by_file,
    summarize_file_stats,
    with_file_metadata,
)
from pictolex.operators.joins import filter_by_keys
from pictolex.operators.text.bm25 import TextIndex, count_terms, exclude_retired
from pictolex.runtime import materialize_with_metrics
from pictolex.sources.warehouse import Counts, Snapshot, Transaction

SOURCE_COLLECTION_PROPERTY = "follows"


def build_text_index(
    transaction: Transaction,
    name: str,
    passages_df: DataFrame,
    stop_words_df: DataFrame,
    source_collection: str | None = None,
) -> Counts:
    """Build an index from ``(id, text, lang)`` rows, replacing any existing index with the same name."""
    transaction.drop(name)
    transaction.replace(f"{name}.stop_words", stop_words_df)
    properties = {
        "n_passages": 0,
        "total_length": 0,
        "n_retired": 0,
        "generation": 0,
        SOURCE_COLLECTION_PROPERTY: source_collection,
    }
    return _append_to_index(
        transaction, name, TextIndex.build(passages_df, stop_words_df), properties
    )


def index_collection_texts(
    transaction: Transaction, collection: str, name: str, stop_words_df: DataFrame
) -> Counts:
    """Index a collection's texts. Subsequent writes to the collection update the index in the same transaction."""
    source_collection = transaction.resolve(collection)
    return build_text_index(
        transaction,
        name,
        transaction.read(source_collection),
        stop_words_df,
        source_collection,
    )


def get_dependent_indexes(snapshot: Snapshot, collection: str) -> list[str]:
    """Return the names of the full-text indexes kept in sync with a collection."""
    source_collection = snapshot.resolve(collection)
    return [
        name
        for name, table in snapshot.tables.items()
        if table.properties.get(SOURCE_COLLECTION_PROPERTY) == source_collection
    ]


def add_texts(transaction: Transaction, name: str, passages_df: DataFrame) -> Counts:
    """Add passages to the index using its stored stop words. Their ids must not already be indexed."""
    delta_index = TextIndex.build(passages_df, transaction.read(f"{name}.stop_words"))
    return _append_to_index(
        transaction, name, delta_index, transaction.table(name).properties
    )


def delete_texts(transaction: Transaction, name: str, keys_df: DataFrame) -> None:
    """Delete passages from the index by id, using the stored postings to avoid re-analyzing their text."""
    index = load_text_index(transaction, name)
    properties = transaction.table(name).properties
    matched_df = exclude_retired(
        filter_by_keys(transaction.read(f"{name}.lengths"), keys_df, ["id"]),
        index.retired,
    )
    deleted_df, deleted_stats = materialize_with_metrics(
        matched_df, length=F.sum("length")
    )
    if not deleted_stats["n"]:
        return
    term_counts_df = count_terms(index.postings_of(deleted_df, "id"))
    transaction.append(
        f"{name}.terms",
        term_counts_df.withColumns({"df": -col("df"), "total_tf": -col("total_tf")}),
    )
    transaction.log(f"{name}.retired", deleted_df.select("id", "generation"))
    properties["n_retired"] += deleted_stats["n"]
    _update_corpus_stats(properties, -deleted_stats["n"], -deleted_stats["length"])
    if 4 * properties["n_retired"] >= properties["n_passages"]:
        _merge_index_deltas(transaction, name)


def reindex_texts(
    transaction: Transaction, name: str, passages_df: DataFrame
) -> Counts:
    """Rebuild the index from ``passages_df``, preserving its stop words and source collection."""
    stop_words_df = transaction.read(f"{name}.stop_words")
    source_collection = transaction.table(name).properties[SOURCE_COLLECTION_PROPERTY]
    return build_text_index(
        transaction, name, passages_df, stop_words_df, source_collection
    )


def compact_text_index(transaction: Transaction, name: str) -> Counts:
    """Force a compaction that merges term statistic deltas and purges tombstoned passages."""
    files_before = count_by_file(with_file_metadata(transaction.read(name)))
    _merge_index_deltas(transaction, name)
    return summarize_file_stats(
        files_before, count_by_file(with_file_metadata(transaction.read(name)))
    )


def load_text_index(snapshot: Snapshot, name: str) -> TextIndex:
    """Load a searchable index as of the given snapshot."""
    deltas_df = snapshot.read(f"{name}.terms")
    term_counts_df = deltas_df.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf")
    )
    tombstones_df = (
        snapshot.read(f"{name}.retired") if f"{name}.retired" in snapshot else None
    )
    totals = snapshot.table(name).properties
    return TextIndex(
        entries=snapshot.read(name),
        lengths=exclude_retired(snapshot.read(f"{name}.lengths"), tombstones_df).drop(
            "generation"
        ),
        term_counts=term_counts_df.filter(col("df") > 0),
        n_passages=totals["n_passages"],
        total_length=totals["total_length"],
        retired=tombstones_df,
    )


def _merge_index_deltas(transaction: Transaction, name: str) -> None:
    index = load_text_index(transaction, name)
    properties = transaction.table(name).properties
    transaction.clear(name)
    for suffix in ("lengths", "terms", "retired"):
        transaction.drop(f"{name}.{suffix}")
    _append_to_index(
        transaction,
        name,
        index,
        properties | {"n_passages": 0, "total_length": 0, "n_retired": 0},
    )


def _append_to_index(
    transaction: Transaction, name: str, index: TextIndex, properties: dict
) -> Counts:
    properties["generation"] += 1
    generation = lit(properties["generation"])
    # Cluster by term so searches can skip most files. Rebalancing splits frequent terms across several files.
    transaction.append(
        name,
        index.postings.hint("rebalance", "term").withColumn("generation", generation),
        ["term"],
    )
    transaction.log(
        f"{name}.lengths", index.lengths.withColumn("generation", generation)
    )
    transaction.append(f"{name}.terms", index.term_counts)
    transaction.table(name).properties = properties
    return _update_corpus_stats(properties, index.n_passages, index.total_length)


def _update_corpus_stats(
    properties: dict, n_passages: int, total_length: int
) -> Counts:
    n_passages = properties["n_passages"] + n_passages
    total_length = properties["total_length"] + total_length
    totals = {"n_passages": n_passages, "total_length": total_length}
    properties |= totals | {
        "mean_length": total_length / n_passages if n_passages else None
    }
    return totals
