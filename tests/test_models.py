"""Tests for the model interface and the pretrained model wrappers, using fake models."""

import sys
from types import SimpleNamespace

import numpy as np
import pytest
import tokenizers

from pictolex.functions.pixels import normalised_crop
from pictolex.models.base import predict
from pictolex.models.generators import (
    Answer,
    AnswerRequest,
    BigramGenerator,
    ExtractiveGenerator,
)
from pictolex.models.pretrained import (
    TRUNCATION_MARKER,
    LanguageModel,
    MultimodalEncoder,
    OnnxCropEncoder,
    OnnxMultimodalEncoder,
)
from tests.brute_force import l2_normalize
from tests.fakes import FunctionModel, shout
from tests.pictures import make_random_pixels


def test_predict_isolates_failures_per_input():
    outputs, errors = predict(FunctionModel(shout), ["a", None, "boom", *["b"] * 600])
    assert outputs == ["A", None, None, *["B"] * 600]
    assert {index: error for index, error in enumerate(errors) if error} == {
        2: "RuntimeError: cannot say that"
    }


def test_predict_raises_when_model_fails_to_load(monkeypatch):
    monkeypatch.setitem(sys.modules, "transformers", None)
    with pytest.raises(ImportError, match="'transformers' on every worker"):
        predict(LanguageModel("made-up/absent"), ["a"])


def test_language_model_returns_completion_and_marks_truncation(monkeypatch):
    def generate(prompts, max_new_tokens, **_kwargs):
        completion_ids = [
            [*f" after {prompt}".encode(), 0][:max_new_tokens] for prompt in prompts
        ]
        return [
            [{"generated_token_ids": [*prompt.encode(), *ids]}]
            for prompt, ids in zip(prompts, completion_ids)
        ]

    generate.tokenizer = SimpleNamespace(
        encode=str.encode,
        decode=lambda ids, **_kwargs: bytes(filter(None, ids)).decode(),
        all_special_ids=[0],
    )
    monkeypatch.setitem(
        sys.modules,
        "transformers",
        SimpleNamespace(pipeline=lambda task, model: generate),
    )
    assert LanguageModel("made-up/tiny", 9).load()(["a", "longer"]) == [
        "after a",
        f"after lo{TRUNCATION_MARKER}",
    ]


def test_multimodal_encoder_does_not_truncate_long_text(monkeypatch):
    def fake_encode(inputs):
        return np.array(
            [
                [0.0, 1.0] if "needle" in str(item)[:200] else [1.0, 0.0]
                for item in inputs
            ]
        )

    fake_module = SimpleNamespace(
        SentenceTransformer=lambda name: SimpleNamespace(encode=fake_encode)
    )
    monkeypatch.setitem(sys.modules, "sentence_transformers", fake_module)
    monkeypatch.setitem(
        sys.modules, "PIL.Image", SimpleNamespace(fromarray=lambda pixels: "needle")
    )
    encode = MultimodalEncoder(dim=2).load()
    vectors = encode(["hay " * 500, "hay " * 500 + "needle", " "])
    assert vectors[0].tolist() == [1, 0] and vectors[1, 1] > 0 and not vectors[2].any()
    assert encode([make_random_pixels(0)]).tolist() == [[0, 1]]


def encode_protobuf(*fields):
    """Encode ``(field_number, value)`` pairs as a protobuf message. Integers and lengths must be below 128."""
    return b"".join(
        (
            bytes([field_number << 3, value])
            if isinstance(value, int)
            else bytes([field_number << 3 | 2, len(value)]) + value
        )
        for field_number, value in fields
    )


def make_single_node_onnx_model(op_type, element_type):
    tensor_type = encode_protobuf((1, encode_protobuf((1, element_type))))
    node = encode_protobuf((1, b"x"), (2, b"y"), (4, op_type))
    graph = encode_protobuf(
        (1, node),
        (11, encode_protobuf((1, b"x"), (2, tensor_type))),
        (12, encode_protobuf((1, b"y"), (2, tensor_type))),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_onnx_multimodal_encoder_encodes_all_text_windows(tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"a": 1, "b": 2, "<end>": 4})
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "$A <end>", special_tokens=[("<end>", 4)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "text.onnx").write_bytes(make_single_node_onnx_model(b"Identity", 7))
    (tmp_path / "image.onnx").write_bytes(
        make_single_node_onnx_model(b"GlobalAveragePool", 1)
    )
    encode = OnnxMultimodalEncoder(
        str(tmp_path), dim=3, context=3, means=(0, 0, 0.5), deviations=(1, 2, 1)
    ).load()
    window_vectors = l2_normalize(np.array([[1, 1, 4], [1, 2, 4], [2, 4, 0]]))
    np.testing.assert_allclose(
        encode(["b", "a a a b b"]),
        [window_vectors[2], l2_normalize([3, 3, 2] @ window_vectors)],
    )
    np.testing.assert_allclose(
        encode([np.full((5, 5, 3), 255, np.uint8)]), [[1, 0.5, 0.5]], atol=1e-4
    )


def test_onnx_crop_encoder_passes_normalized_crops_to_model(tmp_path):
    (tmp_path / "pool.onnx").write_bytes(
        make_single_node_onnx_model(b"GlobalAveragePool", 1)
    )
    images = [make_random_pixels(0), make_random_pixels(1, 300, 20)]
    vectors = OnnxCropEncoder(str(tmp_path / "pool.onnx"), dim=3).load()(images)
    np.testing.assert_allclose(
        vectors,
        [normalised_crop(pixels).mean(axis=(1, 2)) for pixels in images],
        atol=1e-4,
    )


def test_extractive_generator_ranks_by_term_rarity_then_passage_rank():
    passages = [
        (7, "Plain one. Common word! Plain two."),
        (8, "Common word! A rare rare word?"),
    ]
    requests = [
        AnswerRequest("", "", passages, {"rare": 2.0, "common": 1.0}),
        AnswerRequest("", "", passages, {}),
    ]
    assert ExtractiveGenerator().load()([*requests, AnswerRequest("", "", [], {})]) == [
        Answer("A rare rare word? Common word!", 8),
        Answer("Plain one. Common word!", 7),
        Answer(),
    ]


def test_bigram_generator_answers_question_from_context():
    passages = [
        (7, "The river floods the valley in spring."),
        (8, "An old bridge crosses the valley near town."),
    ]
    [answer, short_answer, empty_answer] = BigramGenerator().load()(
        [
            AnswerRequest("", "Which old bridge?", context, {})
            for context in (passages, [(9, "Yes")], [(9, "?!")])
        ]
    )
    assert answer.text.startswith("An old bridge crosses the") and answer.source_id == 8
    assert (short_answer, empty_answer) == (Answer("Yes.", 9), Answer())


def test_bigram_generator_does_not_truncate_long_sentences():
    sentence = " ".join(f"w{n % 45}" for n in range(60))
    [answer] = BigramGenerator().load()([AnswerRequest("", "", [(1, sentence)], {})])
    assert answer.text.startswith("W0 w1") and answer.text.endswith("w13 w14.")
    distinct_words = " ".join(f"w{n}" for n in range(40))
    assert BigramGenerator().load()(
        [AnswerRequest("", "", [(1, distinct_words)], {})]
    ) == [Answer(f"W{distinct_words[1:]}.", 1)]
