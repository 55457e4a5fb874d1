"""Checks and conversions shared by the operators on vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers; never NULL."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix(vectors: list | pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as the rows of a double matrix; shorter ones are filled up with zeros."""
    rows = vectors.to_pylist() if isinstance(vectors, pa.Array) else vectors
    width = max([width, *map(len, rows)])
    if all(len(row) == width for row in rows):
        return np.array(rows, dtype=np.float64).reshape(len(rows), width)
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out
