"""Checks and conversions shared by the operators on vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is not null, not empty and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def commonest_size(vectors: DataFrame, column: str) -> tuple[int, int]:
    """(size, rows) of the size that most vectors have, the larger of equally common ones; (0, 0) without rows."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count()
    found = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return (found["size"], found["count"]) if found else (0, 0)


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """An Arrow column of vectors of one size as a matrix of doubles, one row per vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
