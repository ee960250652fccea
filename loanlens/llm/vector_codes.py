"""Vector compression to short codes by exact k-means, one codebook per part of the vector.

Each part of a vector remembers a lower bound of its distance to all entries
but its own, and the round of that bound.  All earlier codebooks are kept, so
a later round lowers the bound by how far the entries really are from where
they stood then.  That is never more than the sum of their moves since, as an
entry that comes back costs nothing.  Parts closer to their entry than the
bound are settled; only the others are compared with all entries again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanlens.llm.matrices import array_column, levels_of, matrix_of, summed
from loanlens.llm.storage import ScratchTables, stored

#: Levels end here, so that squared distances fit a long.
LIMIT = 1 << 26
#: Roundings of distances stay within this share.
MARGIN = 1e-6

STATE = "codes array<tinyint>, rounds array<tinyint>, bounds array<float>, errors array<bigint>, sums array<bigint>"


@dataclass
class PartState:
    """Entry, round and bound of one part of many vectors."""

    codes: np.ndarray
    rounds: np.ndarray
    bounds: np.ndarray


def reassign(values: np.ndarray, state: PartState, history: list[np.ndarray]) -> tuple[PartState, np.ndarray, np.ndarray]:
    """The nearest entry of ``history[-1]`` for each row of ``values``; of equals the first.

    Returns the new state, squared distances to the entries, and which rows
    had to be compared with all entries.  A bound of minus infinity is none.
    """
    book = history[-1]
    codes, rounds, bounds = state.codes.copy(), state.rounds.copy(), state.bounds.copy()
    errors = ((values - book[codes]) ** 2).sum(axis=1)
    moved = np.sqrt(((np.array(history) - book) ** 2).sum(axis=2).astype(float))
    # The farthest move since each round among all entries but one.
    others = np.stack([np.delete(moved, entry, axis=1).max(axis=1, initial=0) for entry in range(len(book))], axis=1)
    open_rows = np.flatnonzero(np.sqrt(errors.astype(float)) * (1 + MARGIN)
                               >= bounds - others[rounds, codes] * (1 + MARGIN))
    squares = np.stack([((values[open_rows] - entry) ** 2).sum(axis=1) for entry in book], axis=1)
    nearest = squares.argmin(axis=1)
    rows = np.arange(len(open_rows))
    codes[open_rows], errors[open_rows] = nearest, squares[rows, nearest]
    distances = np.sqrt(squares.astype(float))
    distances[rows, nearest] = np.inf
    bounds[open_rows] = distances.min(axis=1, initial=np.inf) * (1 - MARGIN)
    rounds[open_rows] = len(history) - 1
    return PartState(codes, rounds, bounds), errors, open_rows


def first_entries(levels: DataFrame, entries: int) -> np.ndarray:
    """The vectors of the smallest ``vec_id``; of several with one identifier the least vector."""
    found: list = []
    rest = levels.where("vec_id is not null")
    while len(found) < entries:
        later = rest.where(F.col("vec_id") > found[-1].vec_id) if found else rest
        rows = later.select("vec_id", "levels").orderBy("vec_id", "levels").limit(entries - len(found)).collect()
        if not rows:
            break
        found += [row for place, row in enumerate(rows) if not place or row.vec_id != rows[place - 1].vec_id]
    return np.array([row.levels for row in found], np.int64)


def compress_vectors(vectors: DataFrame, keep: Sequence[str] = (), parts: int = 8, entries: int = 16,
                     rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """The codes of all ``vectors`` and the codebooks, by part, entry and position within the part.

    Components become floor(scale * x).  The codebooks start with the vectors
    of the smallest identifiers.  In each round, entries become the floored
    mean of the parts assigned to them, and unused ones stay.  The frame holds
    ``vec_id`` and the columns to ``keep``, and ``codes`` and ``errors``
    (squared distances), one for each part.  Vectors that are null
    or hold a null or non-finite component are left out.  With fewer vectors
    than ``entries``, there are fewer entries.  Vectors without an identifier
    get codes but never start an entry.
    """
    held = vectors.select("vec_id", F.struct("vec_id", *keep).alias("row"), "embedding")
    levels, width = levels_of(held, scale, LIMIT, multiple=parts)
    length = width // parts
    first = first_entries(levels, entries)
    if not first.size:
        none = F.lit(None)
        return levels.limit(0).select("row.*", none.cast("array<tinyint>").alias("codes"),
                                      none.cast("array<bigint>").alias("errors")), np.zeros((parts, 0, length), np.int64)
    history = [first.reshape(-1, parts, length).transpose(1, 0, 2)]
    count = len(first)

    def assigned(state: DataFrame) -> DataFrame:
        """``state`` with new codes, and one more row per task with the sizes and sums of all entries."""
        held = [StructField(name, state.schema[name].dataType) for name in ("row", "levels")]
        schema = StructType([*held, *StructType.fromDDL(STATE).fields])
        books = list(history)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, kinds = np.zeros((parts, count, length + 1), np.int64), []
            for batch in batches:
                matrix = matrix_of(batch.column("levels"), width)
                codes, stamps, bounds = (matrix_of(batch.column(name), parts) for name in ("codes", "rounds", "bounds"))
                found, errors = [], []
                for part in range(parts):
                    values = matrix[:, part * length:(part + 1) * length]
                    state, squares, _ = reassign(values, PartState(codes[:, part], stamps[:, part], bounds[:, part]),
                                                 [book[part] for book in books])
                    found.append(state)
                    errors.append(squares)
                    for entry in range(count):
                        members = values[state.codes == entry]
                        totals[part, entry] += [len(members), *members.sum(axis=0)]
                made = [array_column(np.stack([getattr(state, name) for state in found], axis=1), kind)
                        for name, kind in (("codes", pa.int8()), ("rounds", pa.int8()), ("bounds", pa.float32()))]
                columns = [batch.column("row"), batch.column("levels"), *made,
                           array_column(np.stack(errors, axis=1), pa.int64()),
                           pa.nulls(batch.num_rows, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                kinds = [column.type for column in columns]
            if kinds:
                nothing = [pa.nulls(1, kind) for kind in kinds[:-1]]
                sums = array_column(totals.reshape(1, -1), pa.int64())
                yield pa.RecordBatch.from_arrays([*nothing, sums], schema.names)

        return state.mapInArrow(run, schema)

    def same(value: str, kind: str) -> Column:
        return F.array_repeat(F.expr(value).cast(kind), parts)

    with ScratchTables(vectors.sparkSession) as tables:
        state = levels.select("row", "levels", same("0", "tinyint").alias("codes"), same("0", "tinyint").alias("rounds"),
                              same("'-Infinity'", "float").alias("bounds"))
        before = None
        for _ in range(rounds):
            after = tables.store(assigned(state), "vector_codes")
            tables.drop(before)
            totals = np.array(summed(after.where("sums is not null").select("sums")), object)
            totals = totals.reshape(parts, count, length + 1)
            sizes = np.where(totals[:, :, :1] == 0, 1, totals[:, :, :1])
            means = (totals[:, :, 1:] // sizes).astype(np.int64)
            history.append(np.where(totals[:, :, :1] == 0, history[-1], means))
            state = after.where("sums is null").select("row", "levels", "codes", "rounds", "bounds")
            before = after
        final = assigned(state).where("sums is null").select("row.*", "codes", "errors")
        return stored(final, "vector_codes"), history[-1]
