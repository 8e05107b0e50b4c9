"""Pretrained transformer classifiers as sentiment models.

Their libraries are optional dependencies and are imported lazily. The class order is read from
the model's own configuration, because a wrong guess would silently swap the three scores.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np

from fundloom.models.scorers import MAX_TOKENS, BatchModel

# The public financial sentiment model that the score columns are named after.
DEFAULT_MODEL = "ProsusAI/finbert"


def load_onnx_model(
    model_dir: str, class_order: Sequence[str] | None = None
) -> BatchModel:
    """A model exported to ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    Every node must see the folder under the same path, through a mount or ``--archives``.
    """
    if class_order is None:
        class_order = _class_order(
            json.loads(Path(model_dir, "config.json").read_text())["id2label"]
        )

    def load() -> Callable[[np.ndarray], np.ndarray]:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        tokenizer.enable_truncation(MAX_TOKENS)
        if tokenizer.padding is None:
            tokenizer.enable_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # Spark already runs one worker per core.
        session = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)

        def predict(texts: np.ndarray) -> np.ndarray:
            encodings = tokenizer.encode_batch(list(texts))
            available_inputs = {
                "input_ids": [encoding.ids for encoding in encodings],
                "attention_mask": [encoding.attention_mask for encoding in encodings],
                "token_type_ids": [encoding.type_ids for encoding in encodings],
            }
            inputs = {
                spec.name: np.int64(available_inputs[spec.name])
                for spec in session.get_inputs()
            }
            return session.run(None, inputs)[0]

        return predict

    return BatchModel(load, class_order)


def load_pretrained_model(
    name_or_path: str = DEFAULT_MODEL, class_order: Sequence[str] | None = None
) -> BatchModel:
    """Load a ``transformers`` model by name or path, to be run with ``torch``."""
    if class_order is None:
        from transformers import AutoConfig

        class_order = _class_order(AutoConfig.from_pretrained(name_or_path).id2label)

    def load() -> Callable[[np.ndarray], np.ndarray]:
        import transformers

        classifier = transformers.pipeline(
            "text-classification", name_or_path, function_to_apply="none"
        )
        labels = _class_order(classifier.model.config.id2label)

        def predict(texts: np.ndarray) -> np.ndarray:
            pipeline_kwargs = {
                "truncation": True,
                "max_length": MAX_TOKENS,
                "batch_size": len(texts),
            }
            results = classifier(list(texts), top_k=None, **pipeline_kwargs)
            logits = [
                {item["label"].lower(): item["score"] for item in items}
                for items in results
            ]
            return np.array(
                [[by_label[label] for label in labels] for by_label in logits]
            )

        return predict

    return BatchModel(load, class_order)


def _class_order(id2label: Mapping[int | str, str]) -> list[str]:
    return [id2label[index].lower() for index in sorted(id2label, key=int)]
