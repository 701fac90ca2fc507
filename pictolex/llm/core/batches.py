"""Words, n-grams and byte windows of an Arrow batch of texts, as flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pictolex.runtime import batch_udf

# Working arrays take some thirty times the text, so a task handles about this much text at a time.
SLICE_BYTES = 1 << 20
# No UTF-8 text contains this byte; it stands before the start and at the end of each text.
BOUNDARY = 0xFF
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """64-bit ``keys`` in text order, and for each the number of the text that it belongs to."""

    keys: np.ndarray
    owners: np.ndarray


Tokenize = Callable[[pa.Array], Iterator[Tokens]]


@dataclass(frozen=True)
class Words:
    """The words of several texts, one after the other."""

    values: pa.Array
    owners: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Runs of anything but ASCII white space."""
        lists = pc.ascii_split_whitespace(texts)
        values = lists.flatten()
        is_word = pc.greater(pc.binary_length(values), 0)
        owners = np.repeat(
            np.arange(len(texts), dtype=np.int32), lists.value_lengths().to_numpy()
        )
        return cls(
            values.filter(is_word), owners[is_word.to_numpy(zero_copy_only=False)]
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Runs of letters and digits, in lower case."""
        return cls.between_spaces(
            pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
        )

    def hashed(self) -> Tokens:
        encoded = self.values.dictionary_encode()
        return Tokens(
            hash_strings(encoded.dictionary)[encoded.indices.to_numpy()], self.owners
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    contents = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(strings)
    ).view(np.int64)


def ngrams(words: Tokens, n: int) -> tuple[Tokens, np.ndarray]:
    """A hash of every ``n`` successive words of one text, and the place in ``words`` where each such run starts."""
    count = max(len(words.keys) - n + 1, 0)
    keys = np.zeros(count, np.uint64)
    for shift in range(n):
        keys = (
            keys
            ^ (keys >> np.uint64(31))
            ^ words.keys[shift : shift + count].view(np.uint64)
        ) * HASH_MULTIPLIER
    keys ^= keys >> np.uint64(32)
    starts = np.flatnonzero(words.owners[:count] == words.owners[n - 1 : n - 1 + count])
    return Tokens(keys[starts].view(np.int64), words.owners[starts]), starts


def byte_grams(texts: pa.Array, order: int) -> Iterator[Tokens]:
    """For every byte of a text and for its end: that symbol above the ``order`` bytes before it, the oldest lowest."""
    edge = bytes([BOUNDARY])
    contents = texts.cast(pa.large_binary()).to_pylist()
    padded = b"".join(edge * order + content + edge for content in contents) + bytes(8)
    windows = np.ndarray(len(padded) - 8, "<i8", padded, strides=(1,))
    ends = np.cumsum([len(content) + order + 1 for content in contents], dtype=np.int64)
    spans_two_texts = np.zeros(len(windows), bool)
    spans_two_texts[(ends[:, None] - np.arange(1, order + 1)).ravel()] = True
    for start in range(0, len(windows), 2 * SLICE_BYTES):
        stop = min(start + 2 * SLICE_BYTES, len(windows))
        owners = np.repeat(
            np.arange(len(contents), dtype=np.int32),
            np.diff(ends.clip(start, stop), prepend=start),
        )
        inside = ~spans_two_texts[start:stop]
        yield Tokens(
            (windows[start:stop] & ((1 << 8 * (order + 1)) - 1))[inside], owners[inside]
        )


def slices(texts: pa.Array) -> Iterator[slice]:
    """Successive ranges of whole texts, each of at most ``SLICE_BYTES`` or of one text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + SLICE_BYTES, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def text_udf(
    function: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column], Column]:
    """A column function that passes texts, none of them null, to ``function`` a slice at a time."""
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def over_slices(texts: pa.Array) -> pa.Array:
        parts = [function(texts[part]).cast(arrow_kind) for part in slices(texts)]
        return pa.chunked_array(parts, arrow_kind).combine_chunks()

    return batch_udf(over_slices, kind)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def group_by_text(values: pa.Array, owners: np.ndarray, n_texts: int) -> pa.ListArray:
    """Group ``values``, whose ``owners`` ascend, into one list for each text."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_texts + 1)).astype(np.int32), values
    )


def count_per_text(
    codes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of an owner and a code below 2**32, in that order, and how often each occurs."""
    pairs, counts = np.unique(owners.astype(np.int64) << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
