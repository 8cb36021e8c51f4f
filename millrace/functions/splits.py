"""Deterministic random splits keyed by a row id.

``randomSplit`` draws per partition, so membership changes when the input is
partitioned differently. Hashing ``"<seed>:<key>"`` instead gives every row a fixed
uniform number in [0, 1): the same seed and keys give the same parts on any
cluster layout, and the shares follow the weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: str | Column, seed: int, bits: int = 32) -> Column:
    """A uniform number in [0, 1) from the first ``bits`` (32 or 52) bits of md5("<seed>:<key>")."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    hex_digits = bits // 4
    return F.conv(F.substring(digest, 1, hex_digits), 16, 10).cast("double") / F.lit(float(2 ** bits))


def poisson_copies(key: str | Column, mean: float, seed: int) -> Column:
    """How many copies of a row a with-replacement sample takes: Poisson(``mean``),
    drawn by inverting the Poisson distribution at a 52-bit hash of the row key.

    The thresholds run until a further term no longer changes their sum, which is
    when the remaining tail is below the hash's resolution. The count depends only
    on the seed and the key, not on partitioning. ``mean`` is at most 700, beyond
    which its first term is no longer a number.
    """
    if not 0 <= mean <= 700:
        raise ValueError("mean must be from 0 to 700")
    u = unit_hash(key, seed, bits=52)
    thresholds, p, cdf, j = [], math.exp(-mean), 0.0, 0
    while True:
        cdf += p
        if j >= mean and cdf + p * mean / (j + 1) == cdf:
            break
        thresholds.append(cdf)
        j += 1
        p *= mean / j
    count = F.lit(0)
    for t in thresholds:
        count = count + F.when(u >= F.lit(t), 1).otherwise(0)
    return count


def part_index(key: str | Column, weights: Sequence[float], seed: int) -> Column:
    """0-based index of the part a row falls in, for parts sized by ``weights``."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    u = unit_hash(key, seed)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")
