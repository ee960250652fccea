"""Reproducible random draws as column expressions.

Every draw is a pure function of ``(seed, stream, key)``: the same inputs
give the same value on any executor, whatever the partitioning, which
``rand(seed)`` does not guarantee.  Uniforms come from a 64-bit xxHash;
UUID-shaped ids from an MD5 digest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, stream: str, key: Column) -> Column:
    """A uniform double in ``[0, 1)`` keyed by ``(seed, stream, key)``."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), key.cast("string"))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int, stream: str, key: Column, low: int, high: int) -> Column:
    """A uniform integer in ``[low, high]`` (both inclusive)."""
    return (F.lit(low) + F.floor(uniform(seed, stream, key) * F.lit(high - low + 1))).cast("bigint")


def uuid_like(seed: int, stream: str, key: Column) -> Column:
    """A lower-case UUID-shaped id (8-4-4-4-12 hex digits) keyed by ``(seed, stream, key)``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(stream), key.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def weighted_choice(values: list, weights: list[float], u: Column) -> Column:
    """Categorical draw: ``values[i]`` with probability ``weights[i]``; a value may be None."""
    total = float(sum(weights))
    out = F.lit(values[-1])
    cum = 0.0
    bounds = []
    for w in weights[:-1]:
        cum += w / total
        bounds.append(cum)
    for value, bound in reversed(list(zip(values[:-1], bounds))):
        out = F.when(u < F.lit(bound), F.lit(value)).otherwise(out)
    return out


def pick(values: Column, u: Column) -> Column:
    """Uniform choice from an array column."""
    return F.element_at(values, (F.floor(u * F.size(values)) + 1).cast("int"))
