"""Save and load fitted models as single files of named arrays, so later jobs apply the same model."""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from crewmap.storage.files import Folder


def save_arrays(
    spark: SparkSession, location: str, name: str, **arrays: ArrayLike
) -> None:
    """Atomically write ``<location>/<name>.npz``. Raises ``FileExistsError`` if it already exists."""
    buffer = io.BytesIO()
    folder = Folder(spark, location)
    np.savez(buffer, **arrays)
    folder.create_bytes(f"{name}.npz", buffer.getvalue())


def load_arrays(spark: SparkSession, location: str, name: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``."""
    return dict(np.load(io.BytesIO(Folder(spark, location).read_bytes(f"{name}.npz"))))
