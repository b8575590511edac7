"""Vectors scaled to whole numbers, so that scores and distances are exact at any order of
summation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Squared lengths stay below this, so that inner products and distances fit a long.
LONGEST = 2.0**60


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``column`` scaled by 256 and rounded down, as array of long.

    Leaves out rows whose vector is NULL or holds NULL or non-finite numbers, and those too
    long for exact arithmetic in longs."""
    usable = F.col(column).isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    squares = F.aggregate(column, F.lit(0.0), lambda total, x: total + x.cast("double") * x * SCALE * SCALE)
    # Spark may test conditions in any order, but takes the second one only where the first holds.
    kept = vectors.where(F.when(usable, squares < LONGEST).otherwise(False))
    return kept.withColumn(column, F.transform(column, lambda x: F.floor(x.cast("double") * SCALE)))


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """An Arrow column of arrays of ``size`` numbers as a matrix, a row for each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
