"""Serialization of fitted models to human-readable JSON for reuse across jobs."""

import dataclasses
import json
from typing import Self

from pyspark.sql import SparkSession

from loanlens.sources import files


class Stored:
    """Base class for dataclasses whose fields are JSON-serializable or ``Persistable``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Serialize this object to a new JSON file. Doubles round-trip exactly."""
        files.write_text(spark, path, json.dumps(self, default=_encode, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an object written by :meth:`save`."""
        loaded = json.loads(files.read_text(spark, path), object_hook=_decode)
        if not isinstance(loaded, cls):
            raise TypeError(f"{path} does not hold a {cls.__name__}")
        return loaded


def _encode(value: Stored) -> dict:
    fields = {
        field.name: getattr(value, field.name) for field in dataclasses.fields(value)
    }
    return {"@type": type(value).__name__, **fields}


def _decode(document: dict):
    if "@type" not in document:
        return document
    classes_by_name = {
        subclass.__name__: subclass for subclass in Stored.__subclasses__()
    }
    return classes_by_name[document.pop("@type")](**document)
