"""Whitening of embeddings: components of equal variance along the leading directions.

Tasks reduce the centred vectors to triangular factors, block by block, and
factors are reduced further until few are left.  The driver then handles one
square matrix, as wide as a vector: its singular values and right singular
vectors are the spread and the directions of all vectors.  No covariance
matrix is formed, which would square the rounding errors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from loanlens.llm.bidiagonal import leading_directions
from loanlens.llm.matrices import array_column, levels_of, matrix_of, summed
from loanlens.llm.storage import ScratchTables

#: Steps per unit of a component, and what is added so that levels are positive.
SCALE, OFFSET = 64, 1_000_000
#: Levels end here.
LIMIT = 1 << 30
#: Triangular factors that the driver, or one task, takes in at once.
FACTORS_AT_ONCE = 32


@dataclass
class Whitening:
    """A fitted whitening.  ``directions`` holds one column per component, already divided by its spread."""

    count: int = 0
    sums: list[int] = field(default_factory=list)
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    explained: list[float] = field(default_factory=list)
    #: Largest difference between the covariance of the whitened vectors and the identity.
    identity_error: float = 0.0

    def deviations(self, levels: np.ndarray) -> np.ndarray:
        """``count`` times the distance of each level from its mean, exactly."""
        return levels * self.count - np.array(self.sums, np.int64)

    def apply(self, levels: np.ndarray) -> np.ndarray:
        return self.deviations(levels) / max(self.count, 1) @ self.directions


def vector_levels(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id`` and whole, positive ``levels`` of every usable vector, and their number."""
    levels, width = levels_of(vectors.select("vec_id", "embedding"), SCALE, LIMIT)
    return levels.withColumn("levels", F.transform("levels", lambda x: x + OFFSET)), width


def _map_arrays(frame: DataFrame, element, columns_of) -> DataFrame:
    """Matrices made of the partitions of ``frame``, as one column of arrays."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in columns_of(batches):
            kind = pa.int64() if matrix.dtype == np.int64 else pa.float64()
            yield pa.RecordBatch.from_arrays([array_column(matrix, kind)], ["row"])

    return frame.mapInArrow(run, StructType([StructField("row", ArrayType(element()))]))


def _triangular(rows: DataFrame, width: int, centred=lambda matrix: matrix) -> DataFrame:
    """The triangular factor of the rows in each partition, taken in block by block."""
    def factor(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held = np.zeros((0, width))
        for batch in batches:
            held = np.linalg.qr(np.vstack([held, centred(matrix_of(batch.column(0), width))]), mode="r")
        if len(held):
            yield held

    return _map_arrays(rows, DoubleType, factor)


def fit_whitening(levels: DataFrame, width: int, components: int = 16) -> Whitening:
    """Directions along which the distinct ``levels`` vary most.

    Every different vector counts once.  Directions without any variance
    cannot be whitened, so there may be fewer than ``components``, or none.
    """
    if not width:
        return Whitening()
    with ScratchTables(levels.sparkSession) as tables:
        distinct = tables.store(levels.select("levels").distinct(), "distinct_vectors")

        def count_and_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                yield np.concatenate([[batch.num_rows], matrix_of(batch.column(0), width).sum(axis=0)])[None]

        count, *sums = summed(_map_arrays(distinct, LongType, count_and_sums)) or [0]
        model = Whitening(count, sums)

        most = FACTORS_AT_ONCE * width
        factors = tables.store(_triangular(distinct, width, lambda matrix: model.deviations(matrix) / count), "vector_factors")
        while (rows := factors.count()) > most:
            factors = tables.store(_triangular(factors.repartition(-(-rows // most)), width), "vector_factors")
        square = np.zeros((width, width))
        top = np.linalg.qr(np.array([row.row for row in factors.collect()]).reshape(-1, width), mode="r")
        square[:len(top)] = top
        values, directions = leading_directions(square, components)
        total = float((square ** 2).sum())
        model.explained = [float(value) / total for value in values]
        model.directions = directions / np.sqrt(values / count)

        def products(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                whitened = model.apply(matrix_of(batch.column(0), width))
                yield np.concatenate([whitened.sum(axis=0), (whitened.T @ whitened).ravel()])[None]

        if len(values):
            totals = np.array(summed(_map_arrays(distinct, DoubleType, products), exact=False)) / count
            means, covariance = totals[:len(values)], totals[len(values):].reshape(len(values), -1)
            model.identity_error = float(np.abs(covariance - np.outer(means, means) - np.eye(len(values))).max())
        return model


def whiten(levels: DataFrame, width: int, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of every row of ``levels``.

    ``deviation`` is the squared distance from the mean times the squared
    number of fitted vectors, an exact whole number; null beyond a long.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = matrix_of(batch.column("levels"), width)
            away = model.deviations(matrix)
            largest = int(np.abs(away).max(initial=0))
            if largest ** 2 * width >= 1 << 63:
                away = away.astype(object)
            squares = [int(x) if x < 1 << 63 else None for x in (away ** 2).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(squares, pa.int64()), array_column(model.apply(matrix), pa.float64())],
                ["vec_id", "deviation", "whitened"])

    schema = StructType([levels.schema["vec_id"], StructField("deviation", LongType()),
                         StructField("whitened", ArrayType(DoubleType()))])
    return levels.select("vec_id", "levels").mapInArrow(run, schema)
