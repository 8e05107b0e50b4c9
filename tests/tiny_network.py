"""Build a minimal ONNX text classifier for tests, with logits equal to the sum of the token embeddings.

Only ONNX Runtime is installed, so the protobuf messages are encoded manually. Integer dict keys are
field numbers from the public ONNX schema.
"""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

FLOAT, INT64 = 1, 7


def write_tiny_network(model_dir: Path, embeddings: dict[str, list[float]]) -> None:
    embeddings = {"[UNK]": [0, 0, 0], **embeddings}
    vocabulary = {word: index for index, word in enumerate(embeddings)}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    embedding_matrix = np.float32(list(embeddings.values()))
    einsum_attribute = {1: "equation", 4: "bwc->bc", 20: 3}
    graph = {
        1: [
            {1: ["table", "input_ids"], 2: "words", 4: "Gather"},
            {1: "words", 2: "logits", 4: "Einsum", 5: einsum_attribute},
        ],
        2: "tiny",
        5: {
            1: list(embedding_matrix.shape),
            2: FLOAT,
            8: "table",
            9: embedding_matrix.tobytes(),
        },
        11: {1: "input_ids", 2: {1: {1: INT64}}},
        12: {1: "logits", 2: {1: {1: FLOAT}}},
    }
    (model_dir / "model.onnx").write_bytes(
        _encode_message({1: 8, 7: graph, 8: {2: 13}})
    )


def _encode_message(fields: dict) -> bytes:
    return b"".join(
        _encode_field(field_number, item)
        for field_number, value in fields.items()
        for item in (value if isinstance(value, list) else [value])
    )


def _encode_field(field_number: int, value: int | str | bytes | dict) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if not isinstance(value, bytes):
        value = _encode_message(value) if isinstance(value, dict) else value.encode()
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
