"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed per cell of source, language and topic.  The cells' weights
are then raked: scaled in turn so that each marginal meets its target shares,
until all of them hold together.  A document is sampled as often as its cell's
weight calls for within a budget of tokens, so the expected token shares of the
sample are the targets on every marginal.  Documents of a cell that has fewer
tokens than it is to contribute are repeated.
"""

from __future__ import annotations

import warnings
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.draws import uniform
from loanlens.llm.packing import tokenizer
from loanlens.llm.storage import stored
from loanlens.llm.texts import vocabulary_file

DIMENSIONS = ("source", "lang", "topic")
#: Shares are drawn towards equality by this power when no targets are given.
TEMPERATURE = 0.9
#: Tokens of the sample as a part of those present, unless a budget is given.
SAMPLED_PART = 0.6
#: Raking ends when no share is off its target by more than this part of it.
TOLERANCE = 2e-3
MOST_SWEEPS = 12

#: What a document is about, by the first pattern that its text contains; others are prose.
TOPICS = {
    "licensing": r"(?i)\blicen[cs]e\b",
    "contact": r"[\w.]@[\w-]+\.|\+\d+ \(",
    "figures": r"\d{3}",
}


def topic_of(text) -> F.Column:
    """The first of ``TOPICS`` whose pattern occurs in the text, else ``prose``."""
    pairs = list(TOPICS.items())
    choice = F.when(text.rlike(pairs[0][1]), pairs[0][0])
    for name, pattern in pairs[1:]:
        choice = choice.when(text.rlike(pattern), name)
    return choice.otherwise("prose")


def token_count(text) -> F.Column:
    """Tokens of a text as it is packed, and one for its end."""
    path = vocabulary_file("word_bpe_49k.json")

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = tokenizer(path).encode
        return pa.array([len(encode(value.as_py() or "")) // 4 + 1 for value in texts], pa.int64())

    return count(text.cast("string"))


def tempered_targets(cells: DataFrame, dimension: str, temperature: float = TEMPERATURE) -> DataFrame:
    """Target shares that draw the present ones towards equality."""
    shares = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), temperature).alias("power"))
    total = shares.agg(F.sum("power").alias("total"))
    return shares.join(F.broadcast(total)).select(dimension, (F.col("power") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE,
         most_sweeps: int = MOST_SWEEPS) -> DataFrame:
    """Scale ``tokens`` per cell to ``weight`` so that every marginal has its target shares.

    ``targets`` holds a frame of value and ``share`` per dimension.  Values
    without a target get weight 0.  Targets that contradict each other cannot
    all be met: the weights of the last sweep are then returned with a warning.
    """
    weighted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(most_sweeps):
        gaps = []
        for dimension, shares in targets.items():
            present = weighted.groupBy(dimension).agg(F.sum("weight").alias("_present"))
            value = F.col(f"_{dimension}")
            factors = (present.withColumnRenamed(dimension, f"_{dimension}")
                       .join(shares, value.eqNullSafe(F.col(dimension)), "left")
                       .select(value, F.when(F.col("_present") > 0, F.coalesce("share", F.lit(0.0)) / F.col("_present"))
                               .otherwise(0.0).alias("_factor")))
            gap = f"_gap_{dimension}"
            gaps.append(gap)
            weighted = (weighted.join(factors, F.col(dimension).eqNullSafe(value))
                        .withColumn(gap, F.when(F.col("_factor") > 0, F.abs(1 / F.col("_factor") - 1)).otherwise(0.0))
                        .withColumn("weight", F.col("weight") * F.col("_factor"))
                        .drop(f"_{dimension}", "_factor"))
        weighted = stored(weighted, "raked-cells")
        worst = weighted.agg(reduce(F.greatest, [F.max(gap) for gap in gaps])).first()[0]
        weighted = weighted.drop(*gaps)
        if worst is None or worst <= tolerance:
            break
    else:
        warnings.warn(f"shares are up to {worst:.1%} off their targets after {most_sweeps} sweeps", stacklevel=2)
    return weighted


def sampling_probabilities(docs: DataFrame, targets: dict[str, DataFrame] | None = None,
                           budget: int | None = None) -> DataFrame:
    """``docs`` with ``_topic``, ``_tokens``, ``_times`` and ``_probability``.

    ``_times`` is how often a document is expected in a sample of ``budget``
    tokens (``SAMPLED_PART`` of those present by default), ``_probability`` its
    chance to be sampled at all.  A rare cell is kept whole and does not change
    what is sampled of the others.  Without ``targets``, the present shares are
    tempered.  Null sources and languages are values like any other.
    """
    described = docs.withColumns({"_topic": topic_of(F.coalesce("text", F.lit(""))), "_tokens": token_count(F.col("text"))})
    described = stored(described, "described")
    keys = {"source": "source", "lang": "lang", "topic": "_topic"}
    cells = stored(described.groupBy(*[F.col(column).alias(name) for name, column in keys.items()])
                   .agg(F.sum("_tokens").alias("tokens")), "cells")
    weighted = rake(cells, targets or {name: tempered_targets(cells, name) for name in DIMENSIONS})
    density = weighted.select(*[F.col(name).alias(f"_cell_{name}") for name in DIMENSIONS],
                              (F.col("weight") / F.col("tokens")).alias("_density"))
    weight, tokens = weighted.agg(F.sum("weight"), F.sum("tokens")).first()
    scale = (SAMPLED_PART * (tokens or 0) if budget is None else budget) / (weight or 1.0)
    matches = reduce(lambda a, b: a & b, [F.col(column).eqNullSafe(F.col(f"_cell_{name}"))
                                          for name, column in keys.items()])
    times = F.col("_density") * scale
    return (described.join(density, matches).withColumns({"_times": times, "_probability": F.least(times, F.lit(1.0))})
            .drop("_density", *[f"_cell_{name}" for name in DIMENSIONS]))


def sample_mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0,
               budget: int | None = None, repeat: bool = True) -> DataFrame:
    """Sample ``docs`` so that its expected token shares meet the targets.

    The sample has about ``budget`` tokens.  Documents that are needed more
    than once are repeated; without ``repeat`` they are taken once, and their
    cells fall short of their targets by the rest.

    The draw depends on ``doc_id`` and ``seed`` only, so a rerun takes the same
    documents, and rows that repeat a ``doc_id`` are taken or left together.
    Rows without ``doc_id`` are drawn by their text instead.  An empty table
    gives an empty sample.
    """
    draw = uniform(seed, "mix", F.coalesce(F.col("doc_id").cast("string"), F.sha2(F.col("text").cast("string"), 256),
                                           F.lit("")))
    drawn = sampling_probabilities(docs, targets, budget).where(draw < F.col("_probability"))
    if repeat:
        copies = F.sequence(F.lit(1), F.greatest(F.ceil(F.col("_times") - draw), F.lit(1)).cast("int"))
        drawn = drawn.withColumn("_copy", F.explode(copies)).drop("_copy")
    return drawn.drop("_times")
