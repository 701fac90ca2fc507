"""Word unigram model with add-one smoothing, used as the baseline for other scoring models."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10

from pictolex.llm.core.batches import Tokens, Words
from pictolex.llm.core.counting import count_tokens
from pictolex.llm.core.documents import select_texts
from pictolex.llm.scoring.additive import AdditiveModel
from pictolex.runtime import materialize_with_metrics

END_OF_TEXT = 0


@dataclass(frozen=True)
class UnigramModel(AdditiveModel):
    train_tokens: int


def words_and_ends(texts: pa.Array) -> Iterator[Tokens]:
    """Split ASCII-lowercased texts on ASCII whitespace; yield 64-bit word hashes and one end token per text."""
    hashes, text_indices = Words.between_spaces(pc.ascii_lower(texts)).hashed()
    row_indices = np.arange(len(texts), dtype=text_indices.dtype)
    end_offsets = np.searchsorted(text_indices, row_indices, "right")
    yield Tokens(
        np.insert(hashes, end_offsets, END_OF_TEXT),
        np.insert(text_indices, end_offsets, row_indices),
    )


def train_unigrams(docs: DataFrame) -> UnigramModel:
    """Train a unigram model with P(token) = (count + 1) / (total tokens + distinct tokens + 1).

    A null or empty text contributes only the end-of-text token.
    """
    counts = count_tokens(
        select_texts(docs).withColumn("label", lit(0)), words_and_ends
    ).drop("label")
    counts, metrics = materialize_with_metrics(
        counts, tokens=coalesce(F.sum("n"), lit(0))
    )
    denominator = metrics["tokens"] + metrics["n"] + 1
    return UnigramModel(
        tokenize=words_and_ends,
        seen=counts.withColumn("log10p", log10((col("n") + 1) / denominator)),
        price_unseen=lambda tokens: tokens.withColumn(
            "log10p", lit(math.log10(1 / denominator))
        ),
        train_tokens=metrics["tokens"],
    )
