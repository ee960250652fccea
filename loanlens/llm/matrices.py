"""Vectors as integer levels, and their exchange between Spark arrays and matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def levels_of(vectors: DataFrame, scale: int, limit: int, multiple: int = 1) -> tuple[DataFrame, int]:
    """``vectors`` with ``levels`` in place of ``embedding``, and the number of levels.

    Each component x becomes floor(scale * x), kept within ``limit`` on either
    side.  Vectors that are null or hold a null or non-finite component are
    left out.  Shorter vectors are filled up with zeros to the length of the
    longest, rounded up to a ``multiple``.
    """
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(F.coalesce(usable, F.lit(False)))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // multiple) * multiple

    def level(x: Column) -> Column:
        return F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-limit)), F.lit(limit)).cast("long")

    levels = F.concat(F.transform("embedding", level),
                      F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding")))
    return kept.select(*[F.col(f"`{name}`") for name in vectors.columns if name != "embedding"],
                       levels.alias("levels")), width


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def array_column(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    rows, width = matrix.shape
    values = pa.array(matrix.ravel(), kind)
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), values)


def summed(arrays: DataFrame, exact: bool = True) -> list:
    """The sum of all arrays in the only column of ``arrays``, place by place, as whole numbers if ``exact``."""
    places = arrays.select(F.posexplode(arrays.columns[0]).alias("place", "value"))
    totals = places.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)" if exact else "double")).alias("total")).orderBy("place").collect()
    return [int(row.total) if exact else row.total for row in totals]
