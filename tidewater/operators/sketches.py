"""Approximate answers in bounded memory: distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, out: str, lg_config_k: int = 16) -> DataFrame:
    """One row: an estimate of the number of distinct values of ``column``.

    A DataSketches HLL sketch with 2^lg_config_k buckets: every task builds a
    fixed-size sketch and only sketches are merged, so memory and shuffle
    size do not grow with the data.  At ``lg_config_k=16`` the relative
    standard error is about 0.4%, so a 2% bound holds beyond four standard
    deviations.  (``approx_count_distinct`` at the same accuracy is several
    times slower because its dense register array is updated per row.)
    """
    sketch = F.hll_sketch_agg(F.col(column), lg_config_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def heavy_hitters(words: DataFrame, word: str, k: int, capacity: int) -> DataFrame:
    """The ``k`` most frequent values of ``word`` with estimated counts, in one pass and bounded memory.

    Every task fills a frequent-items sketch of ``capacity`` counters and only
    sketches are merged.  The sketch holds M counters, the power of two from
    ``capacity / 0.75`` on; an estimate is off by at most 3.5 / M of all rows.
    Returns (word, est_cnt, rank).
    """
    top = words.agg(F.expr(f"approx_top_k(`{word}`, {int(k)}, {int(capacity)})").alias("top"))
    found = top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("est_cnt"))
    rank = F.row_number().over(Window.orderBy(F.desc("est_cnt"), F.asc("word")))
    return found.where("word is not null").select("word", "est_cnt", rank.alias("rank"))
