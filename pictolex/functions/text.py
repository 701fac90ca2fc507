"""Word, token and sentence expressions. Whitespace follows the Unicode definition, and characters are code points."""

from __future__ import annotations

import re
import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    concat,
    conv,
    get,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType

from pictolex.functions.binding import let
from pictolex.runtime import batch_udf

_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
_TOKEN_CHARACTER = r"[\p{L}\p{N}]"
_PYTHON_TOKEN = re.compile(r"[^\W_]+")

SENTENCE_BREAK = r"(?<=[.?!]) "


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space and trim both ends."""
    # Skip single plain spaces, which need no change, to save one replacement per word.
    return trim(regexp_replace(text, f"{_SPACE}(?:{_SPACE}+|(?<! ))", " "))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~rlike(text, lit(_NOT_SPACE))


def strip_control_chars(text: Column | str) -> Column:
    """Remove non-whitespace control characters."""
    return regexp_replace(text, rf"[\p{{Cc}}&&{_NOT_SPACE}]", "")


def to_nfc(text: Column | str) -> Column:
    """Normalise the text to Unicode NFC, for which Spark has no built-in function."""
    return batch_udf(_normalise_nfc, StringType())(text)


def words(text: Column | str) -> Column:
    """Split the text into whitespace-delimited words without normalising them."""
    return regexp_extract_all(text, lit(f"{_NOT_SPACE}+"), 0)


def tokens(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens from the text."""
    return regexp_extract_all(lower(text), lit(f"{_TOKEN_CHARACTER}+"), 0)


def tokenize(text: str) -> list[str]:
    """Tokenise a Python string like ``tokens``, for use in models."""
    return _PYTHON_TOKEN.findall(text.lower())


def has_token(text: Column | str) -> Column:
    """Check whether the text contains a letter or a number."""
    return rlike(text, lit(_TOKEN_CHARACTER))


def split_sentences(text: Column | str) -> Column:
    """Split the text at each space following '.', '?' or '!'. Whitespace must already be collapsed."""
    return split(text, SENTENCE_BREAK)


def extract_first_sentence(text: Column | str) -> Column:
    """Return the first sentence without its terminal punctuation, or the whole text if it has no sentence boundary."""
    return split(collapse_whitespace(text), r"[.?!](?: |\z)", 2)[0]


def md5_bucket(key: Column, n_buckets: int) -> Column:
    """Return a deterministic, engine-independent bucket: the key's first 8 MD5 hex digits modulo ``n_buckets``."""
    return (
        conv(substring(md5(key.cast("string")), 1, 8), 16, 10).cast("bigint")
        % n_buckets
    )


def hashed_weights(text: Column | str, n_slots: int) -> Column:
    """Return L2-normalised token counts, hashed with ``md5_bucket``, as ``(slot, weight)`` pairs sorted by slot."""

    def l2_normalise(counts: Column) -> Column:
        l2_norm = sqrt(
            aggregate(
                counts["weight"], lit(0.0), lambda acc, count: acc + count * count
            )
        )
        return let(
            l2_norm,
            lambda norm: transform(
                counts, lambda entry: entry.withField("weight", entry["weight"] / norm)
            ),
        )

    slots = sort_array(
        transform(tokens(text), lambda token: md5_bucket(token, n_slots))
    )
    return let(let(slots, _run_length_encode), l2_normalise)


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the matching column. Values are inserted literally."""
    parts = [lit("")]
    for literal, name, _, _ in string.Formatter().parse(template):
        if name is not None and name not in values:
            raise ValueError(
                f"the template asks for {{{name}}}, but only {sorted(values)} can be filled in"
            )
        parts += [lit(literal)] if name is None else [lit(literal), values[name]]
    return concat(*parts)


def _run_length_encode(slots: Column) -> Column:
    """Return each distinct ``slot`` of a sorted array with its run length as ``weight``."""

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, index: Column) -> Column:
            length = end - coalesce(get(run_ends, index - 1), lit(-1))
            return struct(
                slots[end].cast("int").alias("slot"),
                length.cast("double").alias("weight"),
            )

        return transform(run_ends, encode_run)

    run_ends = transform(
        slots, lambda slot, index: when(~slot.eqNullSafe(get(slots, index + 1)), index)
    )
    return let(array_compact(run_ends), encode_runs)


def _normalise_nfc(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
        texts.type,
    )
