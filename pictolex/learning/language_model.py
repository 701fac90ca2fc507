"""A bigram language model of the collection: a minimal text generator that needs no pretrained weights.

The model is a table of bigram frequencies computed in Spark. It grows with the collection, so it is never collected
or broadcast. Instead, a join gives each question only the bigrams that occur in its context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    col,
    concat_ws,
    explode,
    inline,
)

from pictolex.functions.text import (
    collapse_whitespace,
    has_token,
    split_sentences,
    tokens,
)
from pictolex.models.generators import BOUNDARY, BigramGenerator
from pictolex.operators.joins import enrich_hits, lookup_join
from pictolex.operators.rag.answers import Answerer, generate
from pictolex.operators.rag.retrieval import QUESTION_KEY
from pictolex.runtime import materialize, spread


def train_bigrams(passages: DataFrame) -> DataFrame:
    """Return ``(word, following, probability)``: token transition probabilities within the sentences of ``text``."""
    counts = materialize(
        _extract_bigrams(spread(passages.select("text")))
        .groupBy("word", "following")
        .count()
    )
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    probability = (col("count") / col("total")).alias("probability")
    joined = lookup_join(
        counts, totals, ["word"], "inner", row_key=["word", "following"]
    )
    return joined.select("word", "following", probability)


def bigram_answerer(
    bigrams: DataFrame, generator: BigramGenerator = BigramGenerator()
) -> Answerer:
    """Return an answerer that generates the model's most likely sentence given each question's context."""

    def generate_answers(_questions: DataFrame, prompts: DataFrame) -> DataFrame:
        prompts = materialize(prompts)
        texts = prompts.select(QUESTION_KEY, explode("passages.text").alias("text"))
        matched = enrich_hits(
            _extract_bigrams(texts, QUESTION_KEY).distinct(),
            bigrams,
            ["word", "following"],
        )
        term = concat_ws(" ", "word", "following").alias("term")
        return generate(
            prompts,
            generator,
            matched.select(QUESTION_KEY, term, col("probability").alias("weight")),
        )

    return generate_answers


def _extract_bigrams(texts: DataFrame, *key_columns: str) -> DataFrame:
    sentences = texts.select(
        *key_columns,
        explode(split_sentences(collapse_whitespace("text"))).alias("sentence"),
    )
    tokenized = sentences.filter(has_token("sentence")).select(
        *key_columns, tokens("sentence").alias("tokens")
    )
    prev_tokens = array_prepend("tokens", BOUNDARY)
    next_tokens = array_append("tokens", BOUNDARY)
    return tokenized.select(
        *key_columns,
        inline(arrays_zip(prev_tokens, next_tokens)).alias("word", "following"),
    )
