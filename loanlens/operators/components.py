"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import cut_lineage


def connected_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``group_id``, its least member, for all members linked with another.

    ``links`` has columns ``a`` and ``b`` of one type; nulls and self-links
    count for nothing.  Links are rewired until every member points straight
    to the least of its group: first each member's greater neighbours to its
    least one, then its lesser neighbours.  That takes a number of steps that
    grows with the logarithm of a group's size, however long its chains are, and no step
    gathers a member's links in one task.
    """
    down = _rewired(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .where("a IS NOT NULL AND b IS NOT NULL AND a != b"))
    state = _fingerprint(down)
    while True:
        both = down.unionByName(down.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        least = least.select(F.col("high").alias("hub"), F.least("high", "least").alias("least"))
        # Every link's higher end moves to the least neighbour of its lower end.
        down = _rewired(down.join(least, F.col("low") == F.col("hub")).select("high", F.col("least").alias("low")))
        least = down.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("least"))
        lesser = down.join(least, F.col("high") == F.col("hub")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        down = _rewired(lesser.where("high != low").unionByName(least.select(F.col("hub").alias("high"), F.col("least").alias("low"))))
        before, state = state, _fingerprint(down)
        if state == before:
            break
    members = down.select(F.col("high").alias("member"), F.col("low").alias("group_id"))
    return members.unionByName(down.select(F.col("low").alias("member"), F.col("low").alias("group_id")).distinct())


def _rewired(links: DataFrame) -> DataFrame:
    return cut_lineage(links.distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    digest = F.xxhash64("high", "low").cast("decimal(20,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(digest), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first())
