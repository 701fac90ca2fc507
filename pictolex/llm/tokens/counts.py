"""Exact per-document token counts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from pictolex.llm.core.batches import text_udf
from pictolex.llm.core.documents import select_texts
from pictolex.llm.tokens.encoder import TextEncoder
from pictolex.llm.tokens.resync import ChunkingConfig
from pictolex.llm.tokens.vocabulary import broadcast_vocabulary


def count_document_tokens(
    docs: DataFrame, tokenizer_path: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row, in one pass without a shuffle.

    Long documents are encoded in overlapping chunks and merged within the task that reads them. Spark already sizes
    input partitions by bytes, so redistributing the chunks would not reduce skew.

    Both counts are zero for a null or empty text. Rows with a null or duplicate id are counted separately, other
    columns are ignored, and empty input returns an empty result.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return TextEncoder(vocabulary.value, chunking).encode(texts).value_lengths()

    return select_texts(docs).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        text_udf(count_tokens, "bigint")("text").alias("n_tokens"),
    )
