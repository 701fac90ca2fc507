"""Audit queries for the image job's sinks: the metadata log ``(path, processed_at)`` and the vector collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from pictolex.functions.images import is_image_path


def get_path_states(
    files: DataFrame | None, metadata: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Return each path's state across the file listing and both sinks, using one aggregation instead of two joins.

    The columns are ``path``, ``n_logged``, ``last_processed_at``, ``n_vectors`` and ``modification_time``,
    which is null unless the path is in ``files``.
    """
    null_mtime = lit(None).cast("timestamp").alias("modification_time")
    records = metadata.select("path", "processed_at", null_mtime)
    records = records.unionByName(
        vectors.select("path", lit(True).alias("has_vector")), True
    )
    if files is not None:
        records = records.unionByName(files.select("path", "modification_time"), True)
    return records.groupBy("path").agg(
        count("processed_at").alias("n_logged"),
        F.max("processed_at").alias("last_processed_at"),
        count("has_vector").alias("n_vectors"),
        F.max("modification_time").alias("modification_time"),
    )


def reconcile(files: DataFrame, metadata: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compare the file listing with both sinks and return each image's first discrepancy, or 'ok', as ``status``."""
    not_logged = col("n_logged") == 0
    no_vector = col("n_vectors") == 0
    status = (
        when(col("modification_time").isNull(), "file_gone")
        .when(not_logged & no_vector, "never_ingested")
        .when(no_vector, "vector_missing")
        .when(not_logged, "log_missing")
        .when(col("modification_time") > col("last_processed_at"), "stale")
        .when(col("n_vectors") > 1, "vector_repeated")
        .otherwise("ok")
    )
    states = get_path_states(files, metadata, vectors).filter(
        is_image_path() | ~not_logged | ~no_vector
    )
    return states.select("path", status.alias("status"), "n_logged", "n_vectors")


def summarize_log_by_path(metadata: DataFrame) -> DataFrame:
    """Return the first and last processing time and the run count for each path."""
    return metadata.groupBy("path").agg(
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
        count_distinct("processed_at").alias("n_runs"),
    )


def summarize_runs(metadata: DataFrame) -> DataFrame:
    """For each run (``processed_at``), count its rows, its paths, and paths added or removed since the previous run."""
    entries = metadata.groupBy("path", "processed_at").agg(count("*").alias("n_rows"))
    last_seen = lag("processed_at").over(
        Window.partitionBy("path").orderBy("processed_at")
    )
    runs = (
        entries.withColumn("last_seen", last_seen)
        .groupBy("processed_at", "last_seen")
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_paths"))
        .groupBy("processed_at")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_paths").alias("n_paths"),
            F.max(struct("last_seen", "n_paths")).alias("recent"),
        )
    )
    # Within a run, only the paths with the latest last_seen can have been in the previous run.
    n_retained = when(
        col("recent.last_seen") == col("previous.processed_at"), col("recent.n_paths")
    ).otherwise(0)
    return _with_previous_run(runs).select(
        "processed_at",
        "n_rows",
        "n_paths",
        (col("n_paths") - n_retained).alias("n_gained"),
        (coalesce("previous.n_paths", lit(0)) - n_retained).alias("n_lost"),
    )


def _with_previous_run(runs: DataFrame) -> DataFrame:
    """Add each run's ``previous`` run. Runs are windowed by day, so the unpartitioned window sees one row per day."""
    dated_runs = runs.withColumns(
        {"day": to_date("processed_at"), "run": struct("processed_at", "n_paths")}
    )
    last_run_per_day = dated_runs.groupBy("day").agg(F.max("run").alias("run"))
    prior_day_runs = last_run_per_day.select(
        "day", lag("run").over(Window.orderBy("day")).alias("carried")
    )
    previous_in_day = lag("run").over(Window.partitionBy("day").orderBy("processed_at"))
    return dated_runs.join(prior_day_runs, "day").withColumn(
        "previous", coalesce(previous_in_day, "carried")
    )
