"""Small test corpora. All words, addresses and labels are synthetic."""

from __future__ import annotations

import itertools
import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "é", "or", "vin", "de", "pa", "ñu"]
VOCABULARY = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=n)
]
ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 3) for rank in range(len(VOCABULARY)))
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Edge cases for word splitting, case folding, hashing and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "One",
    "two Words",
    "  Three\twords\nhere  ",
    "ÉCOLE école İ ǅ ß",
    "no\u00a0break\u2003space\x1c\x85 kept",
    "nul\x00byte and 😀 𐍈 漢字",
    "<|endoftext|> <s> </s> it's  'll",
]


def make_text(seed: int, n_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=n_words)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of ``texts`` with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(3)


def index_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWER)


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lowercase(text))
