"""Readers for dataset tables, each stored as ``<name>.parquet`` and read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pictolex.runtime import apply_batch_defaults

SCHEMAS = {
    "image_files": "path string, modification_time timestamp, length bigint, content binary",
    "image_metadata": "path string, processed_at timestamp",
    "image_vectors": "id bigint, vector array<float>, path string",
    "vector_rows": "id bigint, vector array<double>, text string",
    "articles": (
        "revision_id bigint, article_id bigint, url string, lang string, "
        "revised_at timestamp, fetched_at timestamp, html string"
    ),
    "passages": (
        "id bigint, vector array<float>, text string, article_id bigint, "
        "lang string, meta string, processed_at timestamp"
    ),
    "passage_changes": (
        "change_id bigint, op string, id bigint, vector array<float>, text string, article_id bigint, "
        "lang string, meta string, changed_at timestamp, received_at timestamp"
    ),
    "import_lines": "file_name string, line_no bigint, line string",
    "search_queries": (
        "query_id bigint, request_id bigint, vector array<float>, top_k int, group_size int, "
        "lang string, requested_at timestamp, received_at timestamp"
    ),
    "questions": (
        "question_id bigint, text string, image binary, lang string, "
        "text_vector array<float>, image_vector array<float>"
    ),
    "judgments": "judgment_id bigint, question_id bigint, passage_id bigint, grade int",
    "stop_words": "word string, lang string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_files(spark, get_table_path(data_dir, table), table)


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema of ``table``."""
    return apply_batch_defaults(spark).read.schema(SCHEMAS[table]).parquet(path)


def stream_files(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories using the schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**file_stream_options(files_per_batch))
        .parquet(folder)
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build file stream options, raising ``maxFileAge`` so files a week older than the newest are not skipped."""
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    return options | (
        {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    )
