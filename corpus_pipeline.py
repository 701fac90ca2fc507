"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory with the labels and benchmark.
Every stage except the last returns a subset of ``docs`` with its schema and values unchanged. Null text is treated as
empty, text is never truncated, and empty input produces empty output. IDs may be null or duplicated; both deduplication
stages keep a single row when several share the same ID and text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from pictolex.llm.core.documents import drop_rows, identity, filter_and_deduplicate
from pictolex.llm.dedup.exact import find_exact_duplicates
from pictolex.llm.dedup.simhash import find_near_duplicates
from pictolex.llm.filters.contamination import ContaminationDetector
from pictolex.llm.filters.quality import ImportanceResampler
from pictolex.llm.queries import PACKING_TOKENIZER, read_corpus_table
from pictolex.llm.tokens.packing import SequencePacker
from pictolex.llm.tokens.vocabulary import tokenizer_file
from pictolex.runtime import build_session, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling towards those labelled good. Keep all if labels are missing."""
    return docs.filter(
        ImportanceResampler()
        .resample(docs, read_corpus_table(spark, sf_dir, "labels"))
        .keeps
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return filter_and_deduplicate(
        docs, find_exact_duplicates(docs, identity=identity())
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the row with the smallest ID in each group."""
    return filter_and_deduplicate(
        docs, find_near_duplicates(docs, shingle_words=4, max_distance=4)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_rows(
        docs,
        ContaminationDetector().find(
            docs, read_corpus_table(spark, sf_dir, "benchmark")
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence."""
    packer = SequencePacker()
    packed = packer.pack(packer.cut(docs, tokenizer_file(PACKING_TOKENIZER)))
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the dataset's documents, writing each result below ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a dataset's documents into padded training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args()
    SequencePacker().assemble(
        run(build_session("corpus pipeline"), options.data_dir)
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
