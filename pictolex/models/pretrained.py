"""Pretrained models. Their dependencies are imported lazily on the workers when a model is first used."""

from __future__ import annotations

import importlib
import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from types import ModuleType

import numpy as np

from pictolex.functions.matrices import sum_by_label, normalise_rows
from pictolex.functions.pixels import normalised_crop
from pictolex.functions.vectors import DIMENSION
from pictolex.models.base import BATCH_SIZE
from pictolex.models.encoders import WIDE_DIMENSION

TRUNCATION_MARKER = " [cut off]"


@dataclass(frozen=True)
class MultimodalEncoder:
    """A sentence-transformers model that maps texts and images into a shared embedding space.

    These models truncate long inputs, so each text is split into windows of ``window_words`` words and the
    normalised window embeddings are averaged, weighted by window length.
    """

    name: str = "clip-ViT-B-32"
    dim: int = DIMENSION
    window_words: int = 24

    def load(self) -> Callable[[Sequence[str] | Sequence[np.ndarray]], np.ndarray]:
        model = _require("sentence_transformers").SentenceTransformer(self.name)
        to_pil_image = _require("PIL.Image").fromarray

        def encode(inputs: Sequence[str] | Sequence[np.ndarray]) -> np.ndarray:
            if not isinstance(inputs[0], str):
                return model.encode([to_pil_image(image) for image in inputs])
            text_indices, windows = zip(
                *[
                    (i, window)
                    for i, text in enumerate(inputs)
                    for window in self._windows(text)
                ]
            )
            weighted = normalise_rows(model.encode(list(windows))) * np.array(
                [[len(window)] for window in windows]
            )
            return normalise_rows(sum_by_label(np.array(text_indices), weighted)[1])

        return encode

    def _windows(self, text: str) -> list[str]:
        return [
            " ".join(window)
            for window in itertools.batched(text.split(), self.window_words)
        ] or [""]


@dataclass(frozen=True)
class OnnxCropEncoder:
    """An ONNX vision model that takes normalised crops, such as a ResNet-50 without its classification head.

    ``path`` must be readable on every worker, for instance after ``spark-submit --files``.
    """

    path: str
    dim: int = WIDE_DIMENSION

    @property
    def name(self) -> str:
        return f"onnx-{self.path.rpartition('/')[2]}"

    def load(self) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
        model = _load_onnx_model(self.path)
        return lambda images: model(
            np.stack([normalised_crop(image) for image in images])
        )


@dataclass(frozen=True)
class OnnxMultimodalEncoder:
    """A joint text-image embedding model, such as CLIP, exported to a ``folder`` that all workers can read.

    ``text.onnx`` takes rows of ``context`` token ids, and an attention mask if it has a second input; ``image.onnx``
    takes crops that are normalised by ``means`` and ``deviations``; ``tokenizer.json`` is for the tokenizers package.
    Texts longer than the context are split into windows, whose normalised embeddings are averaged, weighted by length.
    """

    folder: str
    dim: int = DIMENSION
    context: int = 77
    # The per-channel RGB means and standard deviations that CLIP models were trained with.
    means: tuple[float, ...] = (0.48145466, 0.4578275, 0.40821073)
    deviations: tuple[float, ...] = (0.26862954, 0.26130258, 0.27577711)

    @property
    def name(self) -> str:
        return f"onnx-{self.folder.rstrip('/').rpartition('/')[2]}"

    def load(self) -> Callable[[Sequence[str] | Sequence[np.ndarray]], np.ndarray]:
        encode_texts = self._text_tower()
        encode_images = self._picture_tower()
        return lambda inputs: (
            encode_texts(inputs)
            if isinstance(inputs[0], str)
            else encode_images(inputs)
        )

    def _text_tower(self) -> Callable[[Sequence[str]], np.ndarray]:
        model = _load_onnx_model(f"{self.folder}/text.onnx")
        tokenizer = _require("tokenizers").Tokenizer.from_file(
            f"{self.folder}/tokenizer.json"
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def tokenize_windows(text: str) -> list[list[int]]:
            encoded = tokenizer.encode(text, add_special_tokens=False)
            encoded.truncate(
                self.context - tokenizer.num_special_tokens_to_add(is_pair=False)
            )
            return [
                tokenizer.post_process(window).ids
                for window in (encoded, *encoded.overflowing)
            ]

        def encode(texts: Sequence[str]) -> np.ndarray:
            text_indices, windows = zip(
                *[
                    (i, ids)
                    for i, text in enumerate(texts)
                    for ids in tokenize_windows(text)
                ]
            )
            lengths = np.array([[len(ids)] for ids in windows])
            ids = np.array(
                [[*ids, *[0] * (self.context - len(ids))] for ids in windows], np.int64
            )
            masks = (np.arange(self.context) < lengths).astype(np.int64)
            batches = [
                slice(start, start + BATCH_SIZE)
                for start in range(0, len(ids), BATCH_SIZE)
            ]
            embeddings = normalise_rows(
                np.concatenate([model(ids[batch], masks[batch]) for batch in batches])
            )
            return normalise_rows(
                sum_by_label(np.array(text_indices), embeddings * lengths)[1]
            )

        return encode

    def _picture_tower(self) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
        model = _load_onnx_model(f"{self.folder}/image.onnx")
        channel_stats = np.array([self.means, self.deviations], np.float32)
        return lambda images: model(
            np.stack([normalised_crop(image, *channel_stats) for image in images])
        )


@dataclass(frozen=True)
class LanguageModel:
    """A transformers text-generation model. Decoding is greedy so that a retried task produces the same output.

    Completions truncated at ``max_new_tokens`` end with ``TRUNCATION_MARKER``.
    """

    name: str
    max_new_tokens: int = 512

    def load(self) -> Callable[[Sequence[str]], list[str]]:
        generate = _require("transformers").pipeline("text-generation", model=self.name)
        tokenizer = generate.tokenizer
        generation_kwargs = {
            "max_new_tokens": self.max_new_tokens,
            "do_sample": False,
            "add_special_tokens": True,
        }

        def decode_completion(prompt: str, ids: list[int]) -> str:
            new_ids = ids[len(tokenizer.encode(prompt)) :]
            is_truncated = (
                len(new_ids) >= self.max_new_tokens
                and new_ids[-1] not in tokenizer.all_special_ids
            )
            return (
                tokenizer.decode(new_ids, skip_special_tokens=True).strip()
                + TRUNCATION_MARKER * is_truncated
            )

        def complete(prompts: Sequence[str]) -> list[str]:
            results = generate(list(prompts), return_tensors=True, **generation_kwargs)
            return [
                decode_completion(prompt, result[0]["generated_token_ids"])
                for prompt, result in zip(prompts, results)
            ]

        return complete


def _load_onnx_model(path: str) -> Callable[..., np.ndarray]:
    """Load an ONNX model as a function from its positional inputs to its first output, with one row per example."""
    ort = _require("onnxruntime")
    options = ort.SessionOptions()
    # Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = ort.InferenceSession(path, options)
    input_names = [node.name for node in session.get_inputs()]
    return lambda *inputs: session.run(None, dict(zip(input_names, inputs)))[0].reshape(
        len(inputs[0]), -1
    )


def _require(module: str) -> ModuleType:
    try:
        return importlib.import_module(module)
    except ImportError as exc:
        raise ImportError(
            f"this model needs the package {module!r} on every worker"
        ) from exc
