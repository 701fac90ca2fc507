"""Full-text analysis and Okapi BM25 search as joins and aggregations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    log,
    lower,
    posexplode,
    size,
    when,
)

from pictolex.functions.binding import select_once
from pictolex.functions.text import tokens
from pictolex.operators.joins import enrich_hits, lookup_join, filter_by_keys
from pictolex.operators.ranking import top_k
from pictolex.runtime import materialize_with_metrics, spread, repartition_by_key

# BM25 parameters: term frequency saturation (K1) and document length normalisation (B).
K1 = 1.2
B = 0.75

# Sentinel term representing a whole passage. Tokens are never empty, so it cannot collide with a real term.
_WHOLE_PASSAGE = ""


def analyze(texts: DataFrame, key: str, stop_words: DataFrame) -> DataFrame:
    """Tokenize each text, remove the stop words for its ``lang`` and return ``(key, term, tf, first_position)``.

    Texts are repartitioned by key once, before tokenization, so counting and later per-key operations
    avoid shuffling the far more numerous token rows.
    """
    partitioned = repartition_by_key(
        texts.filter(col("text").isNotNull()).select(key, "lang", "text"), key
    )
    exploded = partitioned.select(
        key, "lang", posexplode(tokens("text")).alias("position", "term")
    )
    stop_terms = stop_words.select("lang", lower("word").alias("term"))
    terms = lookup_join(exploded, stop_terms, ["lang", "term"], "left_anti")
    return terms.groupBy(key, "term").agg(
        count("*").cast("int").alias("tf"), F.min("position").alias("first_position")
    )


def idf(n_docs: Column | int, doc_freq: Column) -> Column:
    """Return the inverse document frequency of a term in ``doc_freq`` of ``n_docs`` documents; always positive."""
    return log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def count_terms(postings: DataFrame) -> DataFrame:
    """Return each term's document frequency and total occurrence count as ``(term, df, total_tf)``."""
    return postings.groupBy("term").agg(
        count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def exclude_retired(entries: DataFrame, tombstones: DataFrame | None) -> DataFrame:
    return (
        entries
        if tombstones is None
        else entries.join(tombstones, ["id", "generation"], "left_anti")
    )


@dataclass(frozen=True)
class TextIndex:
    """Inverted index over a set of passages. Passages with no terms are excluded.

    Attributes:
        entries: ``(term, id, tf, length)``, where ``length`` is the passage's number of term occurrences.
        lengths: ``(id, length)``.
        term_counts: ``(term, df, total_tf)``.
        retired: ``(id, generation)`` tombstones marking the obsolete entries of a stored index.
    """

    entries: DataFrame
    lengths: DataFrame
    term_counts: DataFrame
    n_passages: int
    total_length: int
    retired: DataFrame | None = None

    @classmethod
    def build(cls, passages: DataFrame, stop_words: DataFrame) -> TextIndex:
        """Build an index from ``(id, text, lang)`` rows, analyzing them only once."""
        passage_window = Window.partitionBy("id")
        analyzed = analyze(passages, "id", stop_words).select(
            "term",
            "id",
            "tf",
            F.sum("tf").over(passage_window).alias("length"),
            (
                col("first_position") == F.min("first_position").over(passage_window)
            ).alias("is_first"),
        )
        analyzed, metrics = materialize_with_metrics(
            analyzed, n_passages=count_if("is_first"), length=F.sum("tf")
        )
        postings = analyzed.drop("is_first")
        lengths = analyzed.filter("is_first").select("id", "length")
        return cls(
            postings,
            lengths,
            count_terms(postings),
            metrics["n_passages"],
            metrics["length"] or 0,
        )

    @classmethod
    def for_terms(
        cls, passages: DataFrame, stop_words: DataFrame, query_terms: DataFrame
    ) -> TextIndex:
        """Build a partial index covering only the ``term`` values in ``query_terms``.

        Lengths are computed per row and other terms are filtered out early, so neither texts nor unneeded
        postings are shuffled or stored.
        """
        stop_words_by_lang = stop_words.groupBy("lang").agg(
            collect_set(lower("word")).alias("stopped")
        )
        texts = spread(
            passages.filter(col("text").isNotNull()).select("id", "lang", "text")
        )
        terms = F.filter(
            tokens("text"),
            lambda token: ~array_contains("stopped", token).eqNullSafe(True),
        )
        tokenized = select_once(
            lookup_join(texts, stop_words_by_lang, ["lang"], row_key=["id"]),
            "id",
            terms=terms,
        )
        term_col = explode(array_append("terms", _WHOLE_PASSAGE)).alias("term")
        exploded = tokenized.select(
            "id", size("terms").cast("bigint").alias("length"), term_col
        ).filter(col("length") > 0)

        required_terms = query_terms.select("term").union(
            query_terms.sparkSession.range(1, numPartitions=1).select(
                lit(_WHOLE_PASSAGE)
            )
        )
        # Null out the ids of sentinel rows so they aggregate into a small histogram of passage lengths.
        is_sentinel = col("term") == _WHOLE_PASSAGE
        group_cols = "term", when(~is_sentinel, col("id")).alias("id"), "length"
        counts = (
            filter_by_keys(exploded, required_terms, ["term"])
            .groupBy(*group_cols)
            .agg(count("*").alias("tf"))
        )
        n_passages = when(is_sentinel, col("tf"))
        counts, metrics = materialize_with_metrics(
            counts, texts=F.sum(n_passages), length=F.sum(n_passages * col("length"))
        )
        postings = counts.filter(~is_sentinel)
        lengths = postings.select("id", "length").distinct()
        return cls(
            postings,
            lengths,
            count_terms(postings),
            metrics["texts"] or 0,
            metrics["length"] or 0,
        )

    @property
    def postings(self) -> DataFrame:
        """The active postings, excluding tombstoned entries."""
        return exclude_retired(self.entries, self.retired).select(
            "term", "id", "tf", "length"
        )

    def postings_of(self, keys_df: DataFrame, join_key: str) -> DataFrame:
        """Return the active postings whose term or id is in ``keys_df``, filtering before any other join."""
        return exclude_retired(
            filter_by_keys(self.entries, keys_df, [join_key]), self.retired
        )

    @property
    def mean_length(self) -> float:
        return self.total_length / self.n_passages if self.n_passages else 1.0

    def terms(self) -> DataFrame:
        """Return ``term_counts`` with an added ``idf`` column."""
        return self.term_counts.withColumn("idf", idf(self.n_passages, col("df")))

    def weigh(self, query_terms: DataFrame, query_key: str) -> DataFrame:
        """Return ``(query_key, term, idf)`` for the analyzed query terms present in the index."""
        return enrich_hits(
            query_terms.select(query_key, "term"),
            self.terms().select("term", "idf"),
            ["term"],
        )

    def search(self, query_terms: DataFrame, query_key: str, k: int) -> DataFrame:
        """Return each query's top ``k`` passages matching any term as ``(query_key, rank, id, score, n_shared)``."""
        tf = col("tf")
        saturation = (
            (K1 + 1) * tf / (tf + K1 * (1 - B + B * col("length") / self.mean_length))
        )
        query_postings = self.postings_of(query_terms, "term").select(
            "term", "id", saturation.alias("saturation")
        )
        # Partition postings by passage so the much larger join output is aggregated without a shuffle.
        postings = repartition_by_key(query_postings, "id")
        matches = lookup_join(
            postings, self.weigh(query_terms, query_key), ["term"], "inner"
        )
        scores = matches.groupBy("id", query_key).agg(
            F.sum(col("idf") * col("saturation")).alias("score"),
            count("*").alias("n_shared"),
        )
        return top_k(scores, k, [query_key]).select(
            query_key, "rank", "id", "score", "n_shared"
        )
