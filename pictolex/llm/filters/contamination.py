"""Detect benchmark items in training documents, including edited or paraphrased copies, using seed-and-extend.

An item's rare n-grams are its seeds. They are joined to the n-grams of every document, and the passage around each hit
is aligned with the item. Seeds are selected using the whole benchmark and the whole corpus, so the benchmark size
affects only the join strategy, not the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    percentile,
)

from pictolex.llm.core.batches import (
    Tokens,
    Words,
    group_by_text,
    ngrams,
    struct_array,
    text_udf,
)
from pictolex.llm.core.counting import count_tokens
from pictolex.llm.core.documents import identity, select_texts, text_or_empty
from pictolex.llm.filters.alignment import MATCH
from pictolex.llm.filters.seed_joins import (
    broadcast_seed_join,
    shuffled_seed_join,
    word_hashes,
)
from pictolex.operators.joins import lookup_join
from pictolex.runtime import run_concurrently, materialize, materialize_with_metrics

WORD_BUCKETS = 1 << 18


@dataclass(frozen=True)
class ContaminationDetector:
    """Detects benchmark contamination. Words are runs of letters and digits, compared in lowercase.

    A seed is ``seed_words`` consecutive words of an item with at least ``seed_bits`` of surprisal under corpus word
    frequencies, or more if many items share them. The rarer half of an item's n-grams are always seeds. Using word
    frequencies rather than corpus n-gram counts keeps the seeds of a heavily copied item rare.

    An alignment counts as contamination if it reaches ``min_similarity`` of the item's maximum score. That threshold is
    at least the score of ``min_words`` matching words (or of the whole item, if shorter) and is capped at the score of
    ``enough_words``. Benchmarks up to ``broadcast_bytes`` are broadcast; larger ones use a shuffle join, with the same
    result.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    min_similarity: float = 0.5
    min_words: int = 7
    enough_words: int = 13
    broadcast_bytes: int = 16 << 20

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row for each row of ``docs`` and each ``benchmark`` item (``item_id``, ``text``) found in it.

        The columns are doc_id, item_id, score, similarity, start_word, end_word (the best passage, zero-based and
        end-exclusive) and the row's identity. Ties go to the first passage. Items that are null or shorter than a seed
        never match, nor do empty or null texts. Duplicate items count once; duplicate document rows are each reported.
        Texts are never truncated, other columns are ignored, and empty input gives an empty result.
        """
        spark = docs.sparkSession
        texts = select_texts(docs)
        (items, size), surprisal = run_concurrently(
            spark, lambda: self._items(benchmark), lambda: _word_surprisal(texts)
        )
        seed_join = (
            broadcast_seed_join if size <= self.broadcast_bytes else shuffled_seed_join
        )
        corpus = texts.select(identity().alias("identity"), "text")
        matches = seed_join(
            corpus, items.drop("text"), self._seeds(items, surprisal), self.seed_words
        )
        return matches.select(
            "identity.doc_id",
            "item_id",
            "score",
            "similarity",
            "start_word",
            "end_word",
            "identity",
        )

    def _items(self, benchmark: DataFrame) -> tuple[DataFrame, int]:
        """Return (item, item_id, text, words, needed) for distinct items with a seed, and their total text bytes."""
        deduplicated = benchmark.select(
            col("item_id").cast("bigint"), text_or_empty().alias("text")
        ).distinct()
        n_words = F.size("words")
        tokenized = deduplicated.withColumn("words", word_hashes("text")).filter(
            n_words >= self.seed_words
        )
        required_words = greatest(
            self.min_similarity * n_words, least(n_words, lit(self.min_words))
        )
        min_score = MATCH * least(required_words, lit(self.enough_words)).cast("double")
        items = tokenized.select(
            monotonically_increasing_id().alias("item"), "*", min_score.alias("needed")
        )
        items, metrics = materialize_with_metrics(
            items, size=coalesce(F.sum(octet_length("text")), lit(0))
        )
        return items, metrics["size"]

    def _seeds(self, items: DataFrame, surprisal: np.ndarray) -> DataFrame:
        """Return (key, item) for each distinct seed of each item."""
        word_bits = items.sparkSession.sparkContext.broadcast(surprisal)

        def score_ngrams(texts: pa.Array) -> pa.Array:
            words = Words.normalized(texts).hashed()
            grams, starts = ngrams(words, self.seed_words)
            bits = sum(
                word_bits.value[words.keys[starts + offset] % WORD_BUCKETS]
                for offset in range(self.seed_words)
            )
            return group_by_text(
                struct_array(key=grams.keys, bits=bits), grams.owners, len(texts)
            )

        scored_ngrams = text_udf(
            score_ngrams, "array<struct<key: bigint, bits: double>>"
        )("text")
        grams = materialize(items.select("item", inline(array_distinct(scored_ngrams))))
        shared_ngrams = (
            grams.groupBy("key")
            .agg(count("*").alias("n_items"))
            .filter(col("n_items") > 1)
        )
        bits = col("bits") - log2(coalesce("n_items", lit(1)))
        grams = lookup_join(grams, shared_ngrams, ["key"], row_key=["item"]).withColumn(
            "bits", bits
        )
        threshold = least(
            percentile("bits", 0.5).over(Window.partitionBy("item")),
            lit(self.seed_bits),
        )
        return (
            grams.withColumn("is_rare", col("bits") >= threshold)
            .filter("is_rare")
            .select("key", "item")
        )


def _word_surprisal(texts: DataFrame) -> np.ndarray:
    """Return the surprisal of each word hash bucket: -log2 of its smoothed relative frequency in the corpus."""

    def bucket_words(batch: pa.Array) -> Iterator[Tokens]:
        words = Words.normalized(batch).hashed()
        yield Tokens(words.keys % WORD_BUCKETS, words.owners)

    table = count_tokens(texts.withColumn("label", lit(0)), bucket_words).toArrow()
    counts = (
        np.bincount(table["token"].to_numpy(), table["n"].to_numpy(), WORD_BUCKETS)
        + 1.0
    )
    return np.log2(counts.sum() / counts)
