"""Smith-Waterman local alignment of word sequences, with a linear-time score upper bound to prune candidate pairs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from pictolex.llm.core.batches import Tokens

MATCH, MISMATCH, GAP = 2, -1, -1
# An alignment with a positive score is shorter than this multiple of the item length.
ALIGNMENT_WINDOW_FACTOR = 3
WORDS_PER_BATCH = 1 << 19


class Alignment(NamedTuple):
    """The best alignment score and its word span in the passage, from ``start`` to ``end`` (exclusive)."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Compute the best local alignment row by row, using memory linear in the passage length.

    Each cell encodes ``score * scale + start``, so taking a maximum also propagates the alignment's start position.
    The gap penalty is linear, so the dependency on the cell to the left reduces to a running maximum.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale, dtype=np.int64)
    gap_offsets = -GAP * scale * initial_row
    row, best = initial_row.copy(), initial_row.copy()
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row[1:] = np.maximum(diagonal, row[1:] + GAP * scale)
        row = (
            np.maximum.accumulate(np.maximum(row, initial_row) + gap_offsets)
            - gap_offsets
        )
        np.maximum(best, row, out=best)
    end = int((best // scale).argmax())
    return Alignment(*divmod(int(best[end]), scale), end)


@dataclass(frozen=True)
class WordSpans:
    """Word sequences stored as possibly overlapping ranges of one array, from ``starts`` to ``ends`` (exclusive)."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> WordSpans:
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), sizes.cumsum() - sizes, sizes.cumsum())

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts

    def __getitem__(self, index: int) -> np.ndarray:
        return self.words[self.starts[index] : self.ends[index]]

    def take(self, indices: np.ndarray) -> WordSpans:
        return WordSpans(self.words, self.starts[indices], self.ends[indices])

    def spelled_out(self) -> Tokens:
        span_ids = np.repeat(np.arange(len(self.starts)), self.sizes)
        return Tokens(
            self.words[
                np.arange(len(span_ids)) + (self.ends - self.sizes.cumsum())[span_ids]
            ],
            span_ids,
        )


def score_upper_bounds(items: WordSpans, passages: WordSpans) -> np.ndarray:
    """Return an upper bound on each pair's alignment score: the best passage span's score, ignoring word order."""
    item_tokens = items.spelled_out()
    passage_tokens = passages.spelled_out()
    # Salt the word hashes with the pair index to keep pairs separate; a collision can only raise a bound.
    is_shared = pd.Index(passage_tokens.keys + passage_tokens.owners).isin(
        item_tokens.keys + item_tokens.owners
    )
    word_scores = np.where(is_shared, MATCH, max(MISMATCH, GAP))
    # Offset each passage far below the previous one, so the running minimum resets at passage boundaries.
    prefix_sums = word_scores.cumsum() - passage_tokens.owners * MATCH * len(
        word_scores
    )
    upper_bounds = np.zeros(len(passages.starts), np.int64)
    np.maximum.at(
        upper_bounds,
        passage_tokens.owners,
        prefix_sums - np.minimum.accumulate(prefix_sums - word_scores),
    )
    return upper_bounds


def align_pairs(
    items: WordSpans, passages: WordSpans, min_scores: np.ndarray
) -> np.ndarray:
    """Align each pair and return the scores, starts and ends as three rows.

    Pairs whose upper bound is below ``min_scores`` are skipped and left as zeros.
    """
    alignments = np.zeros((len(min_scores), 3), np.int64)
    batch_ids = (items.sizes + passages.sizes).cumsum() // WORDS_PER_BATCH
    for pairs in np.split(
        np.arange(len(min_scores)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        for pair in pairs[
            score_upper_bounds(items.take(pairs), passages.take(pairs))
            >= min_scores[pairs]
        ]:
            alignments[pair] = align(items[pair], passages[pair])
    return alignments.T
