"""Clean plain text and split it into overlapping word chunks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    struct,
    transform,
    when,
)

from pictolex.functions.binding import let, select_once
from pictolex.functions.text import (
    collapse_whitespace,
    strip_control_chars,
    to_nfc,
    words,
)
from pictolex.runtime import spread

CHUNK_WORDS = 50
OVERLAP_WORDS = 10


def clean_documents(
    documents: DataFrame, languages: Sequence[str], min_words: int
) -> DataFrame:
    """Normalise ``text``, add ``n_words`` and keep documents in ``languages`` with at least ``min_words`` words."""
    other_cols = [name for name in documents.columns if name != "text"]
    filtered = spread(
        documents.filter(col("lang").isin(*languages) & col("text").isNotNull())
    )
    cleaned = select_once(
        filtered,
        *other_cols,
        text=collapse_whitespace(to_nfc(strip_control_chars("text"))),
    )
    n_spaces = octet_length("text") - octet_length(replace("text", lit(" ")))
    with_word_count = cleaned.withColumn(
        "n_words", when(col("text") == "", 0).otherwise(n_spaces + 1)
    )
    return with_word_count.filter(col("n_words") >= min_words)


def chunk_texts(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    size: int = CHUNK_WORDS,
    overlap: int = OVERLAP_WORDS,
) -> DataFrame:
    """Split each row's ``text`` into chunks, returning ``passthrough_cols`` and ``(chunk_no, text, n_words)``.

    Each chunk has up to ``size`` words and overlaps the previous one by ``overlap`` words. A trailing chunk
    that would contain no new words is omitted.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"the overlap must be at least 0 and below the chunk size, not {overlap} of {size}"
        )

    def build_chunks(all_words: Column) -> Column:
        n_words = array_size(all_words)

        def build_chunk(start: Column) -> Column:
            text = array_join(F.slice(all_words, start + 1, size), " ")
            return struct(
                text.alias("text"), least(lit(size), n_words - start).alias("n_words")
            )

        start_offsets = sequence(
            lit(0), greatest(n_words - overlap - 1, lit(0)), lit(size - overlap)
        )
        return when(n_words > 0, transform(start_offsets, build_chunk))

    chunks = df.select(
        *passthrough_cols,
        posexplode(let(words("text"), build_chunks)).alias("chunk_no", "chunk"),
    )
    return chunks.select(*passthrough_cols, "chunk_no", "chunk.text", "chunk.n_words")
