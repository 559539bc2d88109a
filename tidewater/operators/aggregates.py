"""Keyed and whole-table folds.

Every fold here is expressed as built-in aggregates (``sum``, ``count``,
``min``, ``max``), which Spark splits into a partial stage inside each map task
and a final stage after the shuffle.  Sums are widened to ``bigint`` so they
never wrap, an empty sum is 0, and a mean over no values is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_count_columns(value: Column | str, total: str = "total", n: str = "n") -> list[Column]:
    """Aggregate columns of the (sum, count) state: sum of non-null values (0 if none) and count."""
    v = _col(value).cast("bigint")
    return [F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(total),
            F.count(v).alias(n)]


def finish_mean(total: str = "total", n: str = "n") -> Column:
    """Mean from a (sum, count) state: null when the count is 0."""
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


def sum_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Sum of non-null values per key as a bigint; 0 for a key whose values are all null."""
    return df.groupBy(key).agg(
        F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0)).cast("bigint").alias(out))


def mean_by_key(df: DataFrame, key: str, value: str, out: str = "mean") -> DataFrame:
    """Mean of non-null values per key as a double; null when the key has none."""
    return df.groupBy(key).agg(F.avg(F.col(value).cast("double")).alias(out))


def fold_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Fold each key's values into a (total, n) state from the zero (0, 0), then finish the mean.

    The zero is neutral, so it can be applied once per partition (as the
    partial aggregate does) without changing the result.
    """
    return (df.groupBy(key).agg(*sum_count_columns(value))
            .select(key, "total", "n", finish_mean().alias("mean")))


def combine_parts_by_key(df: DataFrame, key: str, value: str,
                         part: Column | None = None) -> DataFrame:
    """Build (total, n) states separately in each part, merge them by adding, finish the mean.

    ``part`` says which part a row belongs to (by default the partition that
    holds it).  Within a part a state starts from the first non-null value;
    merging adds states, so the result does not depend on how rows were cut.
    """
    part = F.spark_partition_id() if part is None else part
    states = (df.withColumn("__part", part)
              .groupBy("__part", key)
              .agg(F.sum(F.col(value).cast("bigint")).alias("__s"),
                   F.count(value).alias("__c")))
    merged = states.groupBy(key).agg(
        F.coalesce(F.sum("__s"), F.lit(0)).cast("bigint").alias("total"),
        F.sum("__c").cast("bigint").alias("n"))
    return merged.select(key, "total", "n", finish_mean().alias("mean"))


def table_total(df: DataFrame, value: str, out: str = "total") -> DataFrame:
    """One row: the sum of all non-null values as a bigint, 0 when there are none."""
    return df.agg(F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0)).cast("bigint").alias(out))


def table_sum_count_mean(df: DataFrame, value: str) -> DataFrame:
    """One row computed in one pass: total, n and mean (null when n is 0)."""
    return df.agg(*sum_count_columns(value)).select("total", "n", finish_mean().alias("mean"))


def approx_quantiles_by_key(df: DataFrame, key: str, value: str,
                            quantiles: Sequence[float], names: Sequence[str],
                            accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of non-null values per non-null key.

    ``percentile_approx`` keeps a mergeable quantile sketch per key in each
    task, so memory stays bounded however hot a key is; its rank error is at
    most ``n / accuracy``.  Each returned quantile is one of the key's values.
    """
    v = F.col(value)
    agg = (df.where(F.col(key).isNotNull() & v.isNotNull())
           .groupBy(key)
           .agg(F.count(v).alias("n"),
                F.percentile_approx(v, list(quantiles), accuracy).alias("__q")))
    return agg.select(key, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])
