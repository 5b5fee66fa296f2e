"""Save and load fitted models, so they can be trained once and reused to score other corpora."""

from __future__ import annotations

import json
from dataclasses import asdict, is_dataclass
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from glucolake.storage.filesystem import Location
from glucolake.storage.versioned import VersionedFolder

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, location: str) -> None:
    """Serialize a quality, toxicity or extraction model to JSON and commit it as a new version at ``location``."""
    text = json.dumps(
        asdict(model),
        default=lambda array: {"dtype": array.dtype.name, "values": array.tolist()},
    )
    with VersionedFolder(spark, location).new_version() as folder:
        Location(spark, f"{folder}/model.json").publish_text(text)


def load_model(spark: SparkSession, model_class: type[Model], location: str) -> Model:
    """Load the latest model saved at ``location`` as an instance of ``model_class``."""
    text = Location(
        spark, f"{VersionedFolder(spark, location).current()}/model.json"
    ).read_text()
    return _deserialize(model_class, json.loads(text))


def _deserialize(cls: type, data):
    if is_dataclass(cls):
        return cls(
            **{
                name: _deserialize(field_type, data[name])
                for name, field_type in get_type_hints(cls).items()
            }
        )
    return np.array(data["values"], data["dtype"]) if cls is np.ndarray else data
