"""Keeping a fitted classifier, so that later batches of a corpus are judged by the same model as the first.

This serves the quality, toxicity, main-text and randomness models, which are named tuples of numbers, arrays and
further tuples. A saved model is plain data, so loading one runs no code from its folder.

    model.json     the model's kind and fields; it is written last, so a folder without it is unfinished
    arrays.arrow   the arrays that those fields refer to, if there are any
"""

from __future__ import annotations

from typing import Any, TypeVar, get_args, get_origin, get_type_hints

import numpy as np

from tallyhouse.llm.support import shared_files

Model = TypeVar("Model", bound=tuple)


def save_model(model: tuple, folder: str) -> None:
    """Write a fitted model to `folder`, which must be empty or absent."""
    arrays: dict[str, np.ndarray] = {}

    def describe(value: Any) -> Any:
        if isinstance(value, np.ndarray):
            name = str(len(arrays))
            arrays[name] = value.ravel()
            return {"array": name, "shape": value.shape}
        if hasattr(value, "_asdict"):
            return {field: describe(part) for field, part in value._asdict().items()}
        return list(map(describe, value)) if isinstance(value, tuple) else value

    shared_files.require_empty_folder(folder)
    description = {
        "kind": type(model).__name__,
        "fields": describe(model),
        "arrays": len(arrays),
    }
    if arrays:
        shared_files.write_arrays(f"{folder}/arrays.arrow", arrays)
    shared_files.write_json(f"{folder}/model.json", description)


def load_model(kind: type[Model], folder: str) -> Model:
    """The model that `save_model` wrote, which scores exactly as it did. A model of another kind is an error."""
    description = shared_files.read_json(f"{folder}/model.json")
    if description.get("kind") != kind.__name__:
        raise ValueError(f"{folder} holds no {kind.__name__}")
    arrays = (
        shared_files.read_arrays(f"{folder}/arrays.arrow")
        if description["arrays"]
        else {}
    )

    def rebuild(hint: Any, value: Any) -> Any:
        if hint is np.ndarray:
            return arrays[value["array"]].reshape(value["shape"])
        if get_origin(hint) is tuple:
            return tuple(rebuild(get_args(hint)[0], part) for part in value)
        if issubclass(hint, tuple):
            return hint(
                **{
                    field: rebuild(part, value[field])
                    for field, part in get_type_hints(hint).items()
                }
            )
        return value

    return rebuild(kind, description["fields"])
