"""Embedding columns as numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(embedding: str) -> Column:
    """True for a vector with components, none of them null, NaN or infinite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(embedding) > 0), F.lit(False))


def is_zero(embedding: str) -> Column:
    return F.forall(embedding, lambda x: x == 0)


def usable(vectors: DataFrame, *others: str) -> DataFrame:
    """``vec_id``, ``embedding`` and ``others`` of the rows with an id and a finite vector."""
    return vectors.select("vec_id", "embedding", *others).where(F.col("vec_id").isNotNull() & is_finite("embedding"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
