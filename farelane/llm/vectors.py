"""Vectors in Arrow list columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def width_of(rows: DataFrame, vector: str) -> int:
    """Entries of the longest vector; 0 without any."""
    return max(0, rows.agg(F.max(F.size(F.col(f"`{vector}`")))).first()[0] or 0)


def matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values, as doubles, of the vectors with `width` entries, all present and finite."""
    full = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False))
    at = np.flatnonzero(full)
    values = pc.cast(vectors.filter(pa.array(full)).flatten(), pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, max(width, 1))
    finite = np.isfinite(values).all(axis=1)
    return at[finite], values[finite]
