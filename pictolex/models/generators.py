"""Answer generators: models that map an ``AnswerRequest`` to an ``Answer``."""

from __future__ import annotations

import heapq
import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pictolex.functions.text import SENTENCE_BREAK, tokenize
from pictolex.models.base import Model

# Sentinel token marking the start and end of a sentence.
BOUNDARY = ""


class AnswerRequest(NamedTuple):
    """A generator's input for one question.

    Attributes:
        passages: Context passages as ``(id, text)`` pairs, ranked from best to worst.
        weights: Collection-wide statistics for terms in the question or context, if the generator needs them.
    """

    prompt: str
    question: str
    passages: list[tuple[int, str]]
    weights: dict[str, float]


class Answer(NamedTuple):
    """An answer and its source passage id. Both are None if no answer could be generated from the context."""

    text: str | None = None
    source_id: int | None = None


@dataclass(frozen=True)
class ExtractiveGenerator:
    """Extracts the context sentences containing the question's rarest terms. Request weights are the terms' IDF."""

    n_sentences: int = 2

    def load(self) -> Callable[[Sequence[AnswerRequest]], list[Answer]]:
        return lambda requests: [self._answer(request) for request in requests]

    def _answer(self, request: AnswerRequest) -> Answer:
        def score_sentence(sentence: str) -> float:
            return round(
                sum(
                    request.weights.get(token, 0.0)
                    for token in sorted(set(tokenize(sentence)))
                ),
                9,
            )

        sources = _sentence_sources(request)
        # The sort is stable, so ties are broken by passage rank and then by sentence position.
        top_sentences = sorted(sources, key=score_sentence, reverse=True)[
            : self.n_sentences
        ]
        return (
            Answer(" ".join(top_sentences), sources[top_sentences[0]])
            if top_sentences
            else Answer()
        )


@dataclass(frozen=True)
class BigramGenerator:
    """Generates one sentence by beam search. The request weight for 'a b' is P(b | a) across the collection.

    Only bigrams that occur in the context are allowed, which keeps the answer grounded. The answer always ends
    at a sentence boundary from the context, regardless of the resulting length.
    """

    min_words: int = 6
    beam_width: int = 8
    question_bonus: float = 3.0

    def load(self) -> Callable[[Sequence[AnswerRequest]], list[Answer]]:
        return lambda requests: [self._answer(request) for request in requests]

    def _answer(self, request: AnswerRequest) -> Answer:
        bigram_counts: dict[str, Counter[str]] = defaultdict(Counter)
        bigram_sources: dict[tuple[str, str], int] = {}
        for sentence, passage_id in _sentence_sources(request).items():
            for word, next_word in itertools.pairwise(
                [BOUNDARY, *tokenize(sentence), BOUNDARY]
            ):
                bigram_counts[word][next_word] += 1
                bigram_sources.setdefault((word, next_word), passage_id)
        path = self._likeliest_path(bigram_counts, request)
        if not any(path):
            return Answer()
        source_id = Counter(
            bigram_sources[bigram] for bigram in itertools.pairwise(path)
        ).most_common(1)[0][0]
        return Answer(f"{' '.join(path).strip().capitalize()}.", source_id)

    def _likeliest_path(
        self, bigram_counts: dict[str, Counter[str]], request: AnswerRequest
    ) -> tuple[str, ...]:
        question_terms = set(tokenize(request.question))

        def score_next_word(path: tuple[str, ...], word: str) -> float:
            context_prob = (
                bigram_counts[path[-1]][word] / bigram_counts[path[-1]].total()
            )
            probability = (
                context_prob + request.weights.get(f"{path[-1]} {word}", 0.0)
            ) / 2
            return math.log(probability) + self.question_bonus * (
                word in question_terms and word not in path
            )

        def score_sentence(sentence: str) -> tuple[float, tuple[str, ...]]:
            path = (BOUNDARY, *tokenize(sentence), BOUNDARY)
            return (
                sum(
                    score_next_word(path[:index], path[index])
                    for index in range(1, len(path))
                ),
                path,
            )

        # Seed the results with the context sentences so there is a complete candidate even if no beam finishes.
        beam, finished = [(0.0, (BOUNDARY,))], [
            score_sentence(sentence) for sentence in _sentence_sources(request)
        ]
        for _ in range(max((len(path) for _, path in finished), default=0)):
            candidates = [
                (score + score_next_word(path, word), (*path, word))
                for score, path in beam
                for word in bigram_counts[path[-1]]
                if (path[-1], word) not in itertools.pairwise(path)
            ]
            finished += [entry for entry in candidates if entry[1][-1] == BOUNDARY]
            beam = heapq.nlargest(
                self.beam_width,
                [entry for entry in candidates if entry[1][-1] != BOUNDARY],
            )

        def ranking_key(entry: tuple[float, tuple[str, ...]]) -> tuple[int, float]:
            return min(len(entry[1]) - 2, self.min_words), entry[0] / len(entry[1])

        return max(finished, key=ranking_key, default=(0.0, ()))[1]


@dataclass(frozen=True)
class PromptedGenerator:
    """Answers with a text-to-text model's completion of the prompt, citing the top-ranked passage."""

    language_model: Model

    def load(self) -> Callable[[Sequence[AnswerRequest]], list[Answer]]:
        complete = self.language_model.load()

        def generate_answers(requests: Sequence[AnswerRequest]) -> list[Answer]:
            completions = complete([request.prompt for request in requests])
            source_ids = [
                request.passages[0][0] if request.passages else None
                for request in requests
            ]
            return [Answer(*pair) for pair in zip(completions, source_ids, strict=True)]

        return generate_answers


def _sentence_sources(request: AnswerRequest) -> dict[str, int]:
    """Map each distinct context sentence, in order, to the id of the first passage that contains it."""
    sources: dict[str, int] = {}
    for passage_id, text in request.passages:
        for sentence in re.split(SENTENCE_BREAK, text):
            sources.setdefault(sentence, passage_id)
    return sources
