"""Exact top-k inner-product search, score at a time.

Vectors are quantised to integers.  The index stores, for every dimension, the
posting lists of the vectors whose component has a given bit set, one segment
per bit.  A query takes the segments by descending impact: the highest bit of
all dimensions first, then the next.  After each level a bound on what the
lower bits can still add shows which vectors may belong to the best ``k``.
The rest is dropped on that proof alone, and the possible members are scored
exactly once few are left.

Posting segments are held as dense 0/1 matrices over a block of vectors, so
that a block of queries takes a segment level in one matrix product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per index block and queries per query block.
INDEX_BLOCK = 8_192
QUERY_BLOCK = 512
#: Possible members are rescored exactly when they are at most this share of a block.
RESCORED_SHARE = 0.02


def quantise(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``levels``: each component x as floor(scale * x).

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    usable = (F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("levels"))


class ImpactIndex:
    """Posting segments of one block of vectors, by descending impact."""

    def __init__(self, levels: np.ndarray):
        self.levels = levels
        self.lowest = levels.min(initial=0)
        raised = levels - self.lowest
        self.bits = int(raised.max(initial=0)).bit_length()
        self._raised = raised

    def segment(self, bit: int) -> np.ndarray:
        """Which vectors are in the posting list of each dimension at this bit."""
        return (self._raised >> bit & 1).astype(np.float32)

    def search(self, queries: np.ndarray, k: int, barred: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, positions and exact scores of all possible members of its best ``k``.

        ``barred`` tells per query which vectors take no part.
        """
        scores = np.repeat(queries.sum(axis=1, keepdims=True) * float(self.lowest), len(self.levels), axis=1)
        scores[barred] = -np.inf
        gain = np.maximum(queries, 0).sum(axis=1).astype(float)
        loss = np.minimum(queries, 0).sum(axis=1).astype(float)
        k = min(k, len(self.levels))
        for bit in reversed(range(self.bits)):
            scores += (queries.astype(np.float64) @ self.segment(bit).T.astype(np.float64)) * (1 << bit)
            rest = (1 << bit) - 1
            certain = np.partition(scores, -k, axis=1)[:, -k] + rest * loss
            possible = scores + (rest * gain)[:, None] >= certain[:, None]
            if possible.mean() <= RESCORED_SHARE:
                break
        else:
            possible = scores >= np.partition(scores, -k, axis=1)[:, -k][:, None]
        return [(members, self.levels[members] @ query)
                for query, members in zip(queries, map(np.flatnonzero, possible & ~barred))]


def search_top_k(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of ``index`` with the highest integer inner product, per query.

    Both frames hold ``vec_id`` and ``levels``.  A query never finds its own
    ``vec_id``; ties go to the smaller one.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``.  Vectors shorter than others count as
    padded with zeros; rows repeated in ``index`` count as often as they occur.
    Repeated queries are answered once; different vectors under one
    ``query_id`` are answered apart, each with ranks from 1.
    """
    queries = queries.dropDuplicates(["vec_id", "levels"])
    blocks = _block_count(index, INDEX_BLOCK)
    query_blocks = _block_count(queries, QUERY_BLOCK)
    held = _blocked(index, blocks, "block").withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = _blocked(queries, query_blocks, "query_block").withColumns({
        "query": F.xxhash64("levels"), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})

    def best_of_block(vectors: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        columns = {"query_id": [], "query": [], "vec_id": [], "score": []}
        if len(vectors) and len(asking):
            width = max(vectors["levels"].map(len).max(), asking["levels"].map(len).max())
            ids = vectors["vec_id"].to_numpy()
            own = asking["vec_id"].to_numpy()[:, None] == ids
            found = ImpactIndex(_matrix(vectors["levels"], width)).search(_matrix(asking["levels"], width), k, own)
            for query_id, query, (members, scores) in zip(asking["vec_id"], asking["query"], found):
                members = ids[members]
                best = np.lexsort((members, -scores))[:k]
                columns["query_id"].append(np.full(len(best), query_id))
                columns["query"].append(np.full(len(best), query))
                columns["vec_id"].append(members[best])
                columns["score"].append(scores[best])
        return pd.DataFrame({name: np.concatenate(parts) if parts else np.array([], np.int64)
                             for name, parts in columns.items()})

    candidates = (held.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
                  .applyInPandas(best_of_block, "query_id long, query long, vec_id long, score long"))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _block_count(vectors: DataFrame, size: int) -> int:
    return max(1, -(-vectors.count() // size))


def _blocked(vectors: DataFrame, blocks: int, name: str) -> DataFrame:
    return vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))


def _matrix(levels: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(levels), width), np.int64)
    for row, values in enumerate(levels):
        matrix[row, :len(values)] = values
    return matrix
