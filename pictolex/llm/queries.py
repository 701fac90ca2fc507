"""Queries that take ``(spark, data_dir)`` and run each operator with its production settings on full tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, when

from pictolex.llm.dedup.exact import find_exact_duplicates, text_digest
from pictolex.llm.dedup.simhash import find_near_duplicates
from pictolex.llm.filters.contamination import ContaminationDetector
from pictolex.llm.filters.licenses import LicenseScanner
from pictolex.llm.filters.quality import ImportanceResampler
from pictolex.llm.filters.toxicity import SeverityModel
from pictolex.llm.filters.url_rules import ALLOW, BLOCK, Rule
from pictolex.llm.filters.urls import UrlFilter
from pictolex.llm.scoring.additive import score_texts
from pictolex.llm.scoring.ppm import train_ppm
from pictolex.llm.scoring.unigram import train_unigrams
from pictolex.llm.tokens.counts import count_document_tokens
from pictolex.llm.tokens.packing import SequencePacker
from pictolex.llm.tokens.vocabulary import tokenizer_file
from pictolex.runtime import run_concurrently, apply_batch_defaults
from pictolex.sources.tables import get_table_path

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_LIMIT = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet.

    Tables: documents (doc_id, text), labels (doc_id, quality, toxic), benchmark (item_id, text), pages (page_id, url).
    """
    return apply_batch_defaults(spark).read.parquet(get_table_path(data_dir, name))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting those labelled good, and whether it is sampled."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return ImportanceResampler().resample(docs, labels).scores


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM (``score``) and word unigram (``base_score``) models.

    Both models are trained on six sevenths of the documents; the rest are flagged as ``held_out``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    train_docs = docs.filter(~_is_held_out())
    unigram, ppm = run_concurrently(
        spark, lambda: train_unigrams(train_docs), lambda: train_ppm(train_docs)
    )
    return score_texts(docs, words=unigram, ppm=ppm).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "words.n_tokens",
        "words.n_known",
        lit(unigram.train_tokens).cast("bigint").alias("train_tokens"),
        col("words.log10p").alias("base_score"),
        col("ppm.log10p").alias("score"),
        (-col("ppm.log10p") * math.log2(10) / col("ppm.n_tokens")).alias(
            "bits_per_byte"
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to a classifier trained on the URLs they match."""
    return UrlFilter().judge(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_document_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed 1024-token sequences, with a checksum in place of its tokens."""
    packer = SequencePacker()
    chunks = packer.cut(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(PACKING_TOKENIZER),
    )
    return packer.pack(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), text_sha256=text_digest()
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity on the ``severity_labels`` scale, and whether it is toxic."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return SeverityModel.fit(docs, severity_labels(labels)).grade(docs)


def severity_labels(labels: DataFrame) -> DataFrame:
    """Combine both labels into a ``grade``: 0 is non-toxic, 1 toxic but good quality, 2 toxic and low quality."""
    return labels.select(
        "doc_id",
        (col("toxic") * when(col("quality") == 0, 2).otherwise(1)).alias("grade"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the minimum id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 4.
    """
    components = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("identity")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a full, partial or edited benchmark item, with the item and its position."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ContaminationDetector().find(docs, benchmark).drop("identity")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in documents, with the position of each notice."""
    return LicenseScanner().scan(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)


QUERIES = (
    quality_resampling,
    ppm_scores,
    url_verdicts,
    token_counts,
    packing_layout,
    exact_copies,
    toxicity_grades,
    simhash_components,
    benchmark_leaks,
    license_notices,
)
