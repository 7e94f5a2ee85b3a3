"""Save and load fitted models, so later runs can score or encode new rows without rescanning the corpus.

Each model is one JSON file in its own directory, on any file system Spark can access. Files are replaced atomically,
contain no executable code, and round-trip numbers exactly. File size is bounded by the model's parameters.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from snapdock.llm.url_filter import Segmenter, UrlModel
from snapdock.storage import resolve_folder

_URL_MODEL = "url_model.json"
_CODEBOOKS = "codebooks.json"


def save_url_model(spark: SparkSession, model: UrlModel, location: str) -> None:
    resolve_folder(spark, location).write_json(_URL_MODEL, asdict(model))


def load_url_model(spark: SparkSession, location: str) -> UrlModel:
    payload = _read(spark, location, _URL_MODEL)
    return UrlModel(**payload | {"segmenter": Segmenter(**payload["segmenter"])})


def save_codebooks(
    spark: SparkSession, codebooks: np.ndarray, scale: int, location: str
) -> None:
    payload = {
        "shape": codebooks.shape,
        "components": codebooks.ravel().tolist(),
        "scale": scale,
    }
    resolve_folder(spark, location).write_json(_CODEBOOKS, payload)


def load_codebooks(spark: SparkSession, location: str) -> tuple[np.ndarray, int]:
    """Load the codebooks and their scale in the format ``apply_codebooks`` expects."""
    payload = _read(spark, location, _CODEBOOKS)
    return (
        np.array(payload["components"], np.int64).reshape(payload["shape"]),
        payload["scale"],
    )


def _read(spark: SparkSession, location: str, filename: str) -> dict[str, Any]:
    return json.loads(resolve_folder(spark, location).read_bytes(filename))
