"""Common interface for pretrained BPE tokenizers. Files are read once and broadcast, so workers need no local copy."""

from __future__ import annotations

import functools
import os
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession


class Encoding(NamedTuple):
    """Token ids and their starting character offsets."""

    ids: Sequence[int]
    starts: Sequence[int]


class Vocabulary(Protocol):
    """Encodes text without truncating, padding or adding special tokens such as BOS and EOS."""

    def encode(self, texts: list[str]) -> list[list[int]]: ...

    def encode_with_offsets(self, text: str) -> Encoding: ...

    def splits_at_spaces(self) -> bool:
        """Return whether splitting a text before a space that follows a word always preserves its tokens."""


class SentencePieceVocabulary:
    """Vocabulary backed by a SentencePiece ``.model`` file."""

    def __init__(self, content: bytes):
        self._content = content

    @functools.cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._processor.encode(text) for text in texts]

    def encode_with_offsets(self, text: str) -> Encoding:
        encoded = self._processor.encode_as_offset_mapping(text)
        return Encoding(encoded["ids"], [start for start, _ in encoded["offsets"]])

    def splits_at_spaces(self) -> bool:
        return False


class JsonVocabulary:
    """Vocabulary backed by a Hugging Face tokenizers ``.json`` file."""

    def __init__(self, content: bytes):
        self._content = content

    @functools.cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Spark allocates one core per task, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode_with_offsets(self, text: str) -> Encoding:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return Encoding(encoded.ids, [start for start, _ in encoded.offsets])

    @functools.cached_property
    def token_sizes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Assumes a byte-level vocabulary with one character per byte."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode()) for token_id, token in added.items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def splits_at_spaces(self) -> bool:
        """Return True for plain byte-level BPE, whose regex splits at a space after a word and has no lookbehind."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and None not in map(self._tokenizer.token_to_id, pre_tokenizer.alphabet())
            and not any(
                " " in token.content
                or token.lstrip
                or token.rstrip
                or token.single_word
                for token in added
            )
        )


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(path: str) -> Vocabulary:
    classes_by_suffix = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}
    if (suffix := Path(path).suffix) not in classes_by_suffix:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
    return classes_by_suffix[suffix](Path(path).read_bytes())


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[Vocabulary]:
    return spark.sparkContext.broadcast(load_vocabulary(path))
