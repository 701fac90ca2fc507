"""Readers for directories of image and JSON Lines files."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    timestamp_millis,
    url_decode,
)

from pictolex.functions.images import IMAGE_SUFFIX
from pictolex.functions.java import call_java_udf, compile_class
from pictolex.operators.joins import lookup_join
from pictolex.operators.unions import union_all
from pictolex.runtime import materialize, materialize_with_metrics, once_per_application
from pictolex.sources.storage import Location
from pictolex.sources.tables import file_stream_options

logger = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FOLDER_ENTRIES_SCHEMA = (
    "array<struct<path: string, is_folder: boolean, millis: bigint, length: bigint>>"
)
_ENTRIES_PER_TASK = 256


def read_image_folder(
    spark: SparkSession, folder: str, suffix: str = IMAGE_SUFFIX
) -> DataFrame:
    """Recursively read files ending in ``suffix`` as ``(path, modification_time, length, content)``.

    Paths are relative to ``folder``, so moving it does not affect stored image records. Includes empty files
    and names starting with '_' or '.', which Spark's built-in reader skips.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{suffix}", recursiveFileLookup="true"
    )
    return _to_file_listing(
        union_all([reader.load(folder), *_iter_skipped_files(spark, folder, suffix)]),
        folder,
    )


def stream_image_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream image files as they arrive, with the same schema as ``read_image_folder``.

    Spark's file source skips empty files and names starting with '_' or '.'; use ``read_skipped_images`` for those.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        pathGlobFilter=f"*{IMAGE_SUFFIX}", **file_stream_options(files_per_batch)
    )
    return _to_file_listing(reader.load(folder), folder)


def read_skipped_images(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the rows of ``read_image_folder`` that ``stream_image_folder`` skips, or None if there are none."""
    skipped_dfs = list(_iter_skipped_files(spark, folder, IMAGE_SUFFIX))
    return _to_file_listing(union_all(skipped_dfs), folder) if skipped_dfs else None


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in ``folder`` as ``(file_name, line_no, line)``, with 1-based line numbers.

    Large files are read in multiple splits. Lines are numbered within each split, so only the per-split
    line counts need a cumulative sum per file.
    """
    text_df = spark.read.options(recursiveFileLookup="true", lineSep="\n").text(folder)
    file_uri = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    lines = materialize(
        text_df.select(
            _to_relative_path(file_uri, spark, folder).alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("n_lines"), F.max("position").alias("last"))
        .select("file_name", "split", (cumulative_lines - col("last")).alias("offset"))
    )
    joined_df = lookup_join(
        lines, offsets, ["file_name", "split"], "inner", row_key=["position"]
    )
    return joined_df.select(
        "file_name", (col("position") + col("offset")).alias("line_no"), "line"
    )


def _iter_skipped_files(
    spark: SparkSession, folder: str, suffix: str
) -> Iterator[DataFrame]:
    """Walk ``folder`` breadth-first on the executors, yielding each level's skipped files as ``binaryFile`` rows."""
    root = Location(spark, folder).address
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    lister, reader = (
        _compile_skipped_files_class(spark).newInstance() for _ in range(2)
    )
    listing = call_java_udf(
        spark,
        "pictolex_list_folder",
        lister.lister(hadoop_conf, root),
        _FOLDER_ENTRIES_SCHEMA,
        "path",
    )
    content = call_java_udf(
        spark, "pictolex_read_file", reader.reader(hadoop_conf), "binary", "path"
    ).alias("content")
    is_match = ~col("is_folder") & col("path").endswith(suffix)
    modified_at = timestamp_millis("millis")

    def repartition_entries(entries: DataFrame, n_entries: int) -> DataFrame:
        return entries.repartition(n_entries // _ENTRIES_PER_TASK + 1, "path")

    folders = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    n_folders = 1
    while n_folders:
        entries = repartition_entries(folders, n_folders).select(inline(listing))
        entries, counts = materialize_with_metrics(
            entries, folders=count_if("is_folder"), files=count_if(is_match)
        )
        if counts["files"]:
            files = repartition_entries(entries.filter(is_match), counts["files"])
            yield files.select(
                "path", modified_at.alias("modificationTime"), "length", content
            )
        folders = entries.filter("is_folder")
        n_folders = counts["folders"]


@once_per_application
def _compile_skipped_files_class(spark: SparkSession) -> JavaObject:
    return compile_class(spark, "OverlookedFiles")


def _to_file_listing(files: DataFrame, folder: str) -> DataFrame:
    return files.select(
        _to_relative_path(col("path"), files.sparkSession, folder).alias("path"),
        col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def _to_relative_path(file_uri: Column, spark: SparkSession, folder: str) -> Column:
    location = Location(spark, folder)
    if location.hides_accented_names():
        logger.warning(
            "files with non-ASCII names in %s are left out; start Spark with LANG=C.UTF-8",
            folder,
        )
    root = location.address.rstrip("/")
    return substr(regexp_replace(file_uri, "^file:/+", "file:/"), lit(len(root) + 2))
