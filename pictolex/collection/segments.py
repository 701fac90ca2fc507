"""Copy-on-write deletes and small-file compaction, rewriting only the affected files.

A segment is the unit of compaction. Each appended file is its own segment, unless its rows were appended with an
explicit segment name. A segment keeps its name when rows are deleted from it.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    md5,
    regexp_substr,
    struct,
)

from pictolex.collection.spec import CompactionPolicy
from pictolex.operators.joins import lookup_join
from pictolex.sources.storage import normalize_uri
from pictolex.sources.warehouse import PARTITION, SEGMENT, Counts, Transaction

TARGET_FILE_BYTES = 1024 << 20
# Rows are sorted within each file by whichever of these columns the table has.
ORDER_COLUMNS = ("cell", "cluster", "term")
# Table properties: deleted row counts per segment, and why segments qualified for compaction at the last check.
DELETED_ROWS_PROPERTY = "lost_rows"
REASONS_PROPERTY = "compaction_reasons"
# Each new segment scans its source files. If a file would fill more segments than this, shuffle instead of rescanning.
_MAX_SEGMENTS_PER_FILE = 4

RowFilter = Callable[[DataFrame], DataFrame]


class DataFile(NamedTuple):
    uri: str
    segment: str
    n_bytes: int
    n_rows: int

    @property
    def address(self) -> str:
        return normalize_uri(self.uri)


class _FileRowRange(NamedTuple):
    file: DataFile
    rows: range


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the ``_file`` and ``segment_name`` columns to a table's rows."""
    uri = col("_metadata.file_path")
    return df.select(
        "*",
        struct(uri, "_metadata.file_size").alias("_file"),
        _segment_name_from_uri(uri).alias(SEGMENT),
    )


def count_by_file(df: DataFrame) -> list[DataFile]:
    """Count the rows of ``df`` per source file. ``df`` must come from ``with_file_metadata``."""
    counts_df = df.groupBy("_file.file_path", "_file.file_size").count()
    file_stats_df = counts_df.select(
        "file_path", _segment_name_from_uri(col("file_path")), "file_size", "count"
    )
    return sorted(DataFile(*row) for row in file_stats_df.collect())


def delete_from_files(
    transaction: Transaction,
    name: str,
    deletes: Sequence[DataFile],
    keep_filter: RowFilter,
) -> None:
    """Rewrite files with the rows that pass ``keep_filter``. ``deletes`` lists each file with its deleted row count."""
    paths = [file.address for file in deletes]
    properties = transaction.table(name).properties
    deleted_counts = Counter(properties.get(DELETED_ROWS_PROPERTY)) + _rows_per_segment(
        deletes
    )
    properties[DELETED_ROWS_PROPERTY] = dict(deleted_counts)
    _replace_files(
        transaction,
        name,
        paths,
        keep_filter(with_file_metadata(transaction.read(name, paths))),
    )


def compact_segments(
    transaction: Transaction,
    name: str,
    files: Sequence[DataFile],
    policy: CompactionPolicy,
) -> Counts:
    """Compact only the segments that are under half full or have had at least 20% of their rows deleted.

    ``files`` must list every file in the table. If no segment meets the delete threshold, compaction is deferred
    until there are ``policy.min_small_segments`` small segments.
    """
    sizes = _rows_per_segment(files)
    properties = transaction.table(name).properties
    deleted_counts = Counter(properties.get(DELETED_ROWS_PROPERTY))
    reasons = {
        segment: "small"
        for segment, size in sizes.items()
        if 2 * size < policy.segment_rows
    }
    reasons |= {
        segment: "deletes"
        for segment, size in sizes.items()
        if 4 * deleted_counts[segment] >= size
    }
    properties[REASONS_PROPERTY] = reasons
    if "deletes" not in reasons.values() and len(reasons) < policy.min_small_segments:
        reasons = {}
    properties[DELETED_ROWS_PROPERTY] = {
        key: n
        for key, n in deleted_counts.items()
        if key in sizes and key not in reasons
    }
    if reasons:
        selected_files = [file for file in files if file.segment in reasons]
        paths = [file.address for file in selected_files]
        capacity = policy.segment_rows
        if (
            max(file.n_rows for file in selected_files)
            <= _MAX_SEGMENTS_PER_FILE * capacity
        ):
            compacted_dfs = [
                _read_segment_rows(transaction, name, row_ranges)
                for row_ranges in _plan_segments(selected_files, capacity)
            ]
        else:
            compacted_dfs = [
                _reassign_segments(
                    transaction.read(name, paths), selected_files, capacity
                )
            ]
        _replace_files(transaction, name, paths, *compacted_dfs)
    return {"compacted_segments": len(reasons)}


def compact(
    transaction: Transaction, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> Counts:
    """Compact any table's files smaller than half of ``target_bytes`` into files of about ``target_bytes``.

    If there is no partitioning or sort order to preserve, whole files are bin-packed and no task reads more than
    ``target_bytes``.
    """
    files_before = count_by_file(with_file_metadata(transaction.read(name)))
    small_files = [file for file in files_before if 2 * file.n_bytes < target_bytes]
    if len(small_files) > 1:
        large_paths = {
            file.address for file in files_before if 2 * file.n_bytes >= target_bytes
        }
        paths_to_compact = [
            path for path in transaction.files(name) if path not in large_paths
        ]
        df = transaction.read(name, paths_to_compact)
        key = transaction.table(name).key
        layout_columns = [
            column for column in (PARTITION, *ORDER_COLUMNS) if column in df.columns
        ]
        if layout_columns and key:
            n_files = math.ceil(
                sum(file.n_bytes for file in small_files) / target_bytes
            )
            # Adding the key as the last column lets a skewed partition or cell span several ranges.
            compacted_dfs = [df.repartitionByRange(n_files, *layout_columns, key)]
        else:
            compacted_dfs = [
                transaction.read(name, file_group).coalesce(1)
                for file_group in _bin_pack_files(small_files, target_bytes)
            ]
        _replace_files(transaction, name, paths_to_compact, *compacted_dfs)
    return summarize_file_stats(
        files_before, count_by_file(with_file_metadata(transaction.read(name)))
    )


def summarize_file_stats(
    before: Sequence[DataFile], after: Sequence[DataFile]
) -> Counts:
    return {
        "files_before": len(before),
        "bytes_before": sum(file.n_bytes for file in before),
        "files_after": len(after),
        "bytes_after": sum(file.n_bytes for file in after),
    }


def _segment_name_from_uri(uri: Column) -> Column:
    return coalesce(
        regexp_substr(uri, lit(rf"(?<=/{SEGMENT}=)\w[^/]*")), concat(lit("f"), md5(uri))
    )


def _rows_per_segment(files: Sequence[DataFile]) -> Counter[str]:
    sizes: Counter[str] = Counter()
    for file in files:
        sizes[file.segment] += file.n_rows
    return sizes


def _bin_pack_files(files: Sequence[DataFile], max_bytes: int) -> list[list[str]]:
    """Group file paths into bins of at most ``max_bytes``, since ``coalesce`` alone ignores file sizes."""
    bins, remaining_bytes = [[]], max_bytes
    for file in files:
        if file.n_bytes > remaining_bytes:
            bins.append([])
            remaining_bytes = max_bytes
        bins[-1].append(file.address)
        remaining_bytes -= file.n_bytes
    return bins


def _plan_segments(
    files: Sequence[DataFile], capacity: int
) -> list[list[_FileRowRange]]:
    """Assign file row ranges to new segments, filling each segment to ``capacity`` in turn."""
    segments, remaining_capacity = [], 0
    for file in files:
        remaining_rows = range(file.n_rows)
        while remaining_rows:
            if not remaining_capacity:
                segments.append([])
                remaining_capacity = capacity
            row_range = remaining_rows[:remaining_capacity]
            remaining_rows = remaining_rows[remaining_capacity:]
            segments[-1].append(_FileRowRange(file, row_range))
            remaining_capacity -= len(row_range)
    return segments


def _read_segment_rows(
    transaction: Transaction, name: str, row_ranges: Sequence[_FileRowRange]
) -> DataFrame:
    """Read the rows of one new segment in a single task, without a shuffle."""
    df = transaction.read(name, [file_range.file.address for file_range in row_ranges])
    for file, row_range in row_ranges:
        if len(row_range) < file.n_rows:
            in_range = col("_metadata.row_index").between(row_range[0], row_range[-1])
            df = df.filter((col("_metadata.file_path") != file.uri) | in_range)
    return df.withColumn(SEGMENT, lit(f"m{uuid.uuid4().hex}")).coalesce(1)


def _reassign_segments(
    df: DataFrame, files: Sequence[DataFile], capacity: int
) -> DataFrame:
    """Assign rows to new segments sequentially. Row numbers are derived from per-file offsets to avoid a sort."""
    offsets = [0, *itertools.accumulate(file.n_rows for file in files[:-1])]
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_uri": [file.uri for file in files], "_first": offsets})
    )
    indexed_df = df.select(
        "*",
        col("_metadata.file_path").alias("_uri"),
        col("_metadata.row_index").alias("_row"),
    )
    joined_df = lookup_join(indexed_df, offsets_df, ["_uri"], "inner", row_key=["_row"])
    segment = concat(
        lit(f"m{uuid.uuid4().hex}-"), expr(f"(_first + _row) div {capacity}")
    )
    return joined_df.withColumn(SEGMENT, segment).hint("rebalance", SEGMENT)


def _replace_files(
    transaction: Transaction,
    name: str,
    paths: Sequence[str],
    *replacement_dfs: DataFrame,
) -> None:
    transaction.release(name, paths)
    for df in replacement_dfs:
        transaction.append(
            name, df, [column for column in ORDER_COLUMNS if column in df.columns]
        )
