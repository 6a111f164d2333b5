"""Persistence of models (numeric dataclasses) as versioned JSON documents."""

import json
from dataclasses import asdict, fields
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from pulseloom.sources.files import Journal

Model = TypeVar("Model")


def to_json(value: object) -> str:
    """Serialize a model, or a dict of models, to JSON at full precision."""
    return json.dumps(
        value,
        default=lambda obj: (
            obj.tolist() if isinstance(obj, np.ndarray) else asdict(obj)
        ),
    )


def model_from_dict(model_cls: type[Model], data: dict) -> Model:
    """Deserialize a model from its parsed JSON."""
    array_fields = {
        field.name for field in fields(model_cls) if field.type is np.ndarray
    }
    return model_cls(
        **{name: np.array(v) if name in array_fields else v for name, v in data.items()}
    )


def save_model(spark: SparkSession, uri: str, model: object) -> None:
    """Save a model as the latest version in the directory at `uri`."""
    Journal(spark, uri).append(to_json(model))


def load_model(spark: SparkSession, uri: str, model_cls: type[Model]) -> Model:
    """Load the latest model version from the directory at `uri`."""
    text = Journal(spark, uri).latest()
    if text is None:
        raise FileNotFoundError(f"no model has been saved in {uri}")
    return model_from_dict(model_cls, json.loads(text))
