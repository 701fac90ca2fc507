"""Equivalent broadcast and shuffle strategies for joining seeds to documents and aligning the passages around hits.

Both take ``rows`` of (identity, text), ``items`` of (item, item_id, words, needed) and ``seeds`` of (key, item). They
return each row's identity with the ``LEAK_SCHEMA`` fields for the best passage of each item that scores at least
``needed``. A passage covers the maximum alignment window around its hits, and overlapping windows are merged.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)
from pyspark.sql.types import DataType

from pictolex.llm.core.batches import (
    Tokens,
    Words,
    group_by_text,
    ngrams,
    struct_array,
    text_udf,
)
from pictolex.llm.core.bloom import flag_bloom_candidates
from pictolex.llm.core.documents import prefilter_by_identity
from pictolex.llm.filters.alignment import (
    MATCH,
    ALIGNMENT_WINDOW_FACTOR,
    WordSpans,
    align_pairs,
)
from pictolex.operators.joins import lookup_join
from pictolex.runtime import batch_udf, materialize, materialize_with_metrics

LEAK_SCHEMA = "struct<item_id: bigint, score: int, similarity: double, start_word: int, end_word: int>"


def word_hashes(text_col: str) -> Column:
    def hash_words(texts: pa.Array) -> pa.Array:
        return group_by_text(*Words.normalized(texts).hashed(), len(texts))

    return text_udf(hash_words, "array<bigint>")(text_col)


def broadcast_seed_join(
    rows: DataFrame, items: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Find leaks in one pass over the texts with no shuffle, regardless of how often an item has leaked.

    The caller must check that the items are small enough to broadcast.
    """
    index = rows.sparkSession.sparkContext.broadcast(
        SeedIndex.build(items.toArrow(), seeds.toArrow(), seed_words)
    )
    leaks_udf = text_udf(functools.partial(_find_leaks, index), f"array<{LEAK_SCHEMA}>")
    return rows.select("identity", leaks_udf("text").alias("leaks")).select(
        "identity", inline("leaks")
    )


def shuffled_seed_join(
    rows: DataFrame, items: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Find leaks for any number of items in two passes over the texts, without collecting to the driver.

    Bloom filters drop nearly all non-seed n-grams and texts without a hit before the shuffles. Duplicate rows
    are aligned once, and skewed seed and item keys are salted.
    """
    spans, metrics = materialize_with_metrics(
        _candidate_spans(_find_seed_hits(rows, items, seeds, seed_words))
    )
    candidates = prefilter_by_identity(rows, spans, metrics["n"]).withColumn(
        "copy", monotonically_increasing_id()
    )
    candidates = materialize(candidates)
    tokenized = candidates.dropDuplicates(["identity"]).select(
        "identity", word_hashes("text").alias("text_words")
    )
    passage = F.slice("text_words", col("first") + 1, col("end") - col("first")).alias(
        "passage"
    )
    passages = tokenized.join(spans, "identity").select(
        "identity", "item", "first", passage
    )

    aligned = batch_udf(
        _align_batch, DataType.fromDDL("score int, start int, end int")
    )("words", "passage", "needed")
    pairs = lookup_join(passages, items, ["item"], "inner").withColumn(
        "aligned", aligned
    )
    score = col("aligned.score")
    leak = struct(
        "item_id",
        score.alias("score"),
        (score / (MATCH * size("words"))).alias("similarity"),
        (col("first") + col("aligned.start")).alias("start_word"),
        (col("first") + col("aligned.end")).alias("end_word"),
    )
    best = max_by(leak, struct(score, -col("first"))).alias("leak")
    leaks = (
        pairs.filter(score >= col("needed"))
        .groupBy("identity", "item")
        .agg(best)
        .select("identity", "leak.*")
    )
    return lookup_join(
        candidates.drop("text"), leaks, ["identity"], "inner", row_key=["copy"]
    ).drop("copy")


def _find_seed_hits(
    rows: DataFrame, items: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Return (identity, place, item, reach) for each position in a text where one of an item's seeds starts."""

    def hash_ngrams(texts: pa.Array) -> pa.Array:
        text_ngrams, _ = ngrams(Words.normalized(texts).hashed(), seed_words)
        return group_by_text(*text_ngrams, len(texts))

    window_radii = items.select(
        "item", (ALIGNMENT_WINDOW_FACTOR * size("words")).alias("reach")
    )
    seeds, metrics = materialize_with_metrics(seeds.join(window_radii, "item"))
    text_ngrams = rows.select(
        "identity", text_udf(hash_ngrams, "array<bigint>")("text").alias("grams")
    )
    text_ngrams = text_ngrams.select(
        "identity", posexplode("grams").alias("place", "key")
    )
    candidates = (
        flag_bloom_candidates(text_ngrams, seeds, "key", metrics["n"])
        .filter("is_suspect")
        .drop("is_suspect")
    )
    return lookup_join(
        materialize(candidates.distinct()),
        seeds,
        ["key"],
        "inner",
        row_key=["identity", "place"],
    )


def _candidate_spans(hits: DataFrame) -> DataFrame:
    """Merge nearby hits into (identity, item, first, end) spans, partitioned by text and item."""
    window = Window.partitionBy("identity", "item").orderBy("place")
    starts_new_span = col("place") - lag("place").over(window) > 2 * col("reach")
    runs = hits.withColumn("is_far", starts_new_span).withColumn(
        "run", count_if("is_far").over(window)
    )
    return runs.groupBy("identity", "item", "run").agg(
        greatest(F.min(col("place") - col("reach")), lit(0)).alias("first"),
        F.max(col("place") + col("reach")).alias("end"),
    )


def _align_batch(items: pa.Array, passages: pa.Array, needed: pa.Array) -> pa.Array:
    alignments = align_pairs(
        WordSpans.of_lists(items), WordSpans.of_lists(passages), needed.to_numpy()
    )
    scores, starts, ends = alignments.astype(np.int32)
    return struct_array(score=scores, start=starts, end=ends)


@dataclass(frozen=True)
class SeedIndex:
    """An inverted index from distinct seeds (``keys``) to items (``postings``), plus each item's word hashes."""

    seed_words: int
    keys: pd.Index
    postings: WordSpans
    items: WordSpans
    item_ids: pa.Array
    needed: np.ndarray

    @classmethod
    def build(cls, items: pa.Table, seeds: pa.Table, seed_words: int) -> SeedIndex:
        items = items.sort_by("item")
        seeds = seeds.sort_by("key")
        keys, offsets, counts = np.unique(
            seeds["key"].to_numpy(), return_index=True, return_counts=True
        )
        item_idx = np.searchsorted(items["item"].to_numpy(), seeds["item"].to_numpy())
        return cls(
            seed_words=seed_words,
            keys=pd.Index(keys),
            postings=WordSpans(item_idx, offsets, offsets + counts),
            items=WordSpans.of_lists(items["words"].combine_chunks()),
            item_ids=items["item_id"].combine_chunks(),
            needed=items["needed"].to_numpy(),
        )

    def passages(
        self, words: Tokens, offsets: np.ndarray
    ) -> tuple[np.ndarray, WordSpans]:
        """Return each passage's item index and span in ``words``, ordered by item and position.

        ``offsets`` marks the text boundaries in ``words``.
        """
        text_ngrams, ngram_starts = ngrams(words, self.seed_words)
        seed_idx = self.keys.get_indexer(text_ngrams.keys)
        item_idx, hit_idx = self.postings.take(seed_idx[seed_idx >= 0]).spelled_out()
        order = np.argsort(item_idx, kind="stable")
        item_idx = item_idx[order]
        pos = ngram_starts[seed_idx >= 0][hit_idx[order]]

        text_idx = words.owners[pos]
        radius = ALIGNMENT_WINDOW_FACTOR * self.items.take(item_idx).sizes
        is_new_pair = (np.diff(item_idx, prepend=-1) != 0) | (
            np.diff(text_idx, prepend=-1) != 0
        )
        is_first = is_new_pair | (np.diff(pos, prepend=0) > 2 * radius)
        starts = np.maximum(pos - radius, offsets[text_idx])
        ends = np.minimum(pos + radius, offsets[text_idx + 1])
        return item_idx[is_first], WordSpans(
            words.keys, starts[is_first], ends[np.roll(is_first, -1)]
        )


def _find_leaks(shared: Broadcast[SeedIndex], texts: pa.Array) -> pa.Array:
    index = shared.value
    words = Words.normalized(texts).hashed()
    text_offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
    item_idx, passages = index.passages(words, text_offsets)
    item_words = index.items.take(item_idx)
    min_scores = index.needed[item_idx]
    text_idx = words.owners[passages.starts]
    scores, starts, ends = align_pairs(item_words, passages, min_scores)

    ranked = np.lexsort((passages.starts, -scores, item_idx, text_idx))
    ranked = ranked[scores[ranked] >= min_scores[ranked]]
    best = ranked[
        (np.diff(text_idx[ranked], prepend=-1) != 0)
        | (np.diff(item_idx[ranked], prepend=-1) != 0)
    ]
    passage_offsets = passages.starts - text_offsets[text_idx]
    leaks = struct_array(
        item_id=index.item_ids.take(item_idx),
        score=scores,
        similarity=scores / (MATCH * item_words.sizes),
        start_word=passage_offsets + starts,
        end_word=passage_offsets + ends,
    )
    return group_by_text(leaks.take(best), text_idx[best], len(texts))
