"""Tokenize a text of any size in overlapping chunks, with the same result as tokenizing it whole.

Near a chunk boundary, tokens may differ from those of the full text, so chunks are merged at a token that both have
at the same offset. This is safe for BPE: a token sequence is the encoding of its text if and only if every adjacent
pair is the encoding of its own text (Berglund and van der Merwe, 2023), and every adjacent pair in the merged result
was also adjacent in one of the chunks. If no common token is found, the overlap is widened, at worst to the full text.
"""

from __future__ import annotations

import bisect
from array import array
from collections.abc import Sequence
from dataclasses import dataclass

from pictolex.llm.tokens.vocabulary import Encoding, Vocabulary

# Within this many characters of a chunk boundary, tokens may be affected by a dummy prefix, a regex lookahead or a
# truncated special token.
EDGE_MARGIN = 32
OVERLAP_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class ChunkingConfig:
    """Each chunk adds ``size`` new characters and overlaps the previous one by ``overlap``, or more if needed."""

    size: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if self.size < 1 or self.overlap < 1:
            raise ValueError("size and overlap must be positive")

    def encode(self, vocabulary: Vocabulary, text: str) -> array:
        """Encode ``text`` in chunks, returning the same ids as encoding it whole."""
        ids, starts = array("I"), array("q")
        position, overlap = 0, self.overlap
        while position < len(text):
            # Advance by at least the overlap to keep the work linear when the overlap is widened repeatedly.
            chunk_start, chunk_end = max(position - overlap, 0), position + max(
                self.size, overlap
            )
            chunk = vocabulary.encode_with_offsets(text[chunk_start:chunk_end])
            match = (
                _find_common_token(Encoding(ids, starts), chunk, chunk_start, position)
                if chunk_start
                else (0, 0)
            )
            if match is None:
                overlap *= OVERLAP_GROWTH_FACTOR
                continue
            left_index, right_index = match
            del ids[left_index:], starts[left_index:]
            ids.extend(chunk.ids[right_index:])
            starts.extend([chunk_start + start for start in chunk.starts[right_index:]])
            position, overlap = chunk_end, self.overlap
        return ids


def _find_common_token(
    left: Encoding, right: Encoding, overlap_start: int, overlap_end: int
) -> tuple[int, int] | None:
    """Return both indices of the first shared token at least ``EDGE_MARGIN`` inside the overlap, or None."""
    for right_index in range(
        bisect.bisect_left(right.starts, EDGE_MARGIN), len(right.ids) - 1
    ):
        if overlap_start + right.starts[right_index + 1] > overlap_end - EDGE_MARGIN:
            break
        token_start = overlap_start + right.starts[right_index]
        left_index = bisect.bisect_left(left.starts, token_start)
        if (
            _has_unique_offset(left.starts, left_index)
            and _has_unique_offset(right.starts, right_index)
            and (left.starts[left_index], left.ids[left_index])
            == (token_start, right.ids[right_index])
        ):
            return left_index, right_index
    return None


def _has_unique_offset(starts: Sequence[int], index: int) -> bool:
    """Check that an interior token has a unique offset. Byte tokens of one character share an ambiguous offset."""
    return (
        0 < index < len(starts) - 1
        and starts[index - 1] < starts[index] < starts[index + 1]
    )
