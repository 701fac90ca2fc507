"""Turn batches of texts into token ids within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pictolex.llm.tokens.resync import ChunkingConfig
from pictolex.llm.tokens.vocabulary import JsonVocabulary, Vocabulary

TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
TEXTS_PER_CALL = 256
WORDS_PER_LINE = 64
REMEMBERED_BYTES = 24 << 20
SPACE = 0x20
# The bytes in which the UTF-8 of a white space character ends. A space after any other byte follows a word.
IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class TextEncoder:
    """Encodes short texts in one piece and long ones in overlapping chunks."""

    def __init__(self, vocabulary: Vocabulary, chunking: ChunkingConfig):
        self._vocabulary = vocabulary
        self._chunking = chunking

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        calls = range(0, len(texts), TEXTS_PER_CALL)
        parts = [
            self._encode_some(texts[first : first + TEXTS_PER_CALL].to_pylist())
            for first in calls
        ]
        return pa.chunked_array(parts, TOKEN_IDS_TYPE).combine_chunks()

    def _encode_some(self, texts: list[str]) -> pa.Array:
        size = self._chunking.size
        short = iter(
            self._vocabulary.encode([text for text in texts if len(text) <= size])
        )
        ids = [
            (
                next(short)
                if len(text) <= size
                else np.asarray(self._chunking.encode(self._vocabulary, text))
            )
            for text in texts
        ]
        return pa.array(ids, TOKEN_IDS_TYPE)


class WordEncoder:
    """Encodes each distinct word once and remembers it, for a vocabulary that ``splits_at_spaces``.

    Most words of a corpus are repeats, so this is several times faster than passing whole texts to the library.
    """

    def __init__(self, vocabulary: JsonVocabulary, chunking: ChunkingConfig):
        self._encoder = TextEncoder(vocabulary, chunking)
        self._token_sizes = vocabulary.token_sizes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        content, text_starts, is_safe_cut = _concatenate_texts(texts)
        is_safe_cut[text_starts] = True
        word_starts = np.flatnonzero(is_safe_cut)
        encoded = _split_at_offsets(content, word_starts).dictionary_encode()
        ids = self._recall(encoded.dictionary).take(encoded.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_starts, text_starts)), ids.values
        )

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Frequent words are met early, so the older half is the one worth keeping.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._words) // 2],
            )
        asked_as = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[asked_as[asked_as >= 0]] = np.flatnonzero(asked_as >= 0)
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        self._words = pa.concat_arrays([self._words, words.take(new)])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(words.take(new))])
        return self._ids.take(places)

    def _encode_new(self, words: pa.Array) -> pa.LargeListArray:
        """A call per word would cost more than the word, so they go in lines, and token sizes part them again."""
        content, starts, is_safe_cut = _concatenate_texts(words)
        starts_line = ~is_safe_cut[starts] | (
            np.arange(len(starts)) % WORDS_PER_LINE == 0
        )
        ids = self._encoder.encode(
            _split_at_offsets(content, starts[starts_line])
        ).flatten()
        token_ends = self._token_sizes[ids.to_numpy()].cumsum()
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, starts, "right"), ids
        )


def select_encoder(
    vocabulary: Vocabulary, chunking: ChunkingConfig
) -> TextEncoder | WordEncoder:
    return (WordEncoder if vocabulary.splits_at_spaces() else TextEncoder)(
        vocabulary, chunking
    )


def _concatenate_texts(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts' bytes in a row, where each starts, and for every offset whether a space after a word lies there."""
    content = b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    data = np.frombuffer(content, np.uint8)
    is_safe_cut = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(data[1:] == SPACE) + 1
    is_safe_cut[spaces] = ~IS_WHITESPACE_LAST_BYTE[data[spaces - 1]]
    return (
        content,
        np.concatenate(
            [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
        ),
        is_safe_cut,
    )


def _split_at_offsets(content: bytes, starts: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
    )
