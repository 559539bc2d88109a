"""Keyed random sampling that does not depend on partitioning.

Each row draws its own uniform number from a 64-bit hash of ``(seed, key)``.
The same seed and keys therefore give the same sample however the table is
split, retried or re-read, and every decision is a column expression (no
Python worker, no shuffle).  Without a seed one is drawn at random.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def _seed(seed: int | None) -> int:
    return random.randrange(1 << 31) if seed is None else int(seed)


def keyed_uniform(seed: int, keys: Sequence[str]) -> Column:
    """A uniform double in [0, 1) drawn from ``xxhash64(seed, *keys)``."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])
    mask = F.lit((1 << _MANTISSA_BITS) - 1).cast("bigint")
    return h.bitwiseAND(mask).cast("double") / float(1 << _MANTISSA_BITS)


def poisson_thresholds(mean: float, tail: float = 1e-17) -> list[float]:
    """Cumulative Poisson(mean) probabilities P(K <= k) for k = 0, 1, ... until the tail is negligible.

    The mean may be 0 to 500; beyond that the first probabilities vanish in a double.
    """
    if not 0 <= mean <= 500:
        raise ValueError("the mean number of copies must lie between 0 and 500")
    out, p, cdf, k = [], math.exp(-mean), 0.0, 0
    while True:
        cdf += p
        out.append(min(cdf, 1.0))
        if k >= mean and p < tail:
            return out
        k += 1
        p *= mean / k


def poisson_copies(u: Column, mean: float) -> Column:
    """Inverse-CDF draw: the number of cumulative thresholds that ``u`` reaches."""
    thresholds = F.array(*[F.lit(t) for t in poisson_thresholds(mean)])
    return F.aggregate(thresholds, F.lit(0), lambda acc, t: acc + F.when(u >= t, 1).otherwise(0))


def sample_with_replacement(df: DataFrame, fraction: float, keys: Sequence[str],
                            seed: int | None = None) -> DataFrame:
    """Each row appears k times, k ~ Poisson(fraction) drawn independently per row."""
    u = keyed_uniform(_seed(seed), keys)
    copies = poisson_copies(u, fraction)
    return (df.withColumn("__copies", copies)
            .where(F.col("__copies") > 0)
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(True), F.col("__copies"))))
            .drop("__copies", "__copy"))


def sample_fraction(df: DataFrame, fraction: float, keys: Sequence[str],
                    seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (a pushed-down filter)."""
    return df.where(keyed_uniform(_seed(seed), keys) < F.lit(float(fraction)))


def sample_exact(df: DataFrame, n: int, keys: Sequence[str], seed: int | None = None) -> DataFrame:
    """Exactly ``min(n, count)`` different rows, every such set equally likely.

    The rows with the ``n`` smallest keyed hashes: Spark plans this as a
    per-partition top-n followed by one small merge, so no task holds more
    than ``n`` candidate rows.  ``keys`` must identify rows.
    """
    u = keyed_uniform(_seed(seed), keys)
    tiebreak = [F.col(k).asc_nulls_first() for k in keys]
    return df.orderBy(u.asc(), *tiebreak).limit(int(n))
