"""Save and load a fitted model's arrays on any file system that Spark supports.

A model is stored as a small Parquet table with one row per array, in NumPy's ``.npy`` format.
Pickling is disabled, so loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from cupel.sources import filesystem


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write the named arrays to the directory ``path``, which must not exist yet."""
    table = pa.table(
        {"name": list(arrays), "content": list(map(_serialize_array, arrays.values()))}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the arrays written by ``write_arrays``, preserving their shapes and dtypes."""
    rows = spark.read.parquet(filesystem.literal(path)).collect()
    return {
        name: np.load(io.BytesIO(content), allow_pickle=False) for name, content in rows
    }


def _serialize_array(array: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
