"""Joining intervals that lie close together: sessions of activity, runs of numbers.

The intervals of a group are first joined within short stretches of the axis and
then as a whole, so a group with a third of all rows is never sorted row by row
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(rows: DataFrame, by: Sequence[str], first: str, last: str, reach: int, sums: Sequence[str] = (),
                    of_first: Sequence[str] = (), of_last: Sequence[str] = (), stretch: int | None = None) -> DataFrame:
    """Join the intervals of each group that begin less than ``reach`` after all earlier ones have ended.

    ``first`` and ``last`` are whole numbers, both ends included.  A joined
    interval has the sum of the columns ``sums``, the values ``of_first`` of its
    earliest start and ``of_last`` of its latest end.

    ``stretch`` is the length of the stretches joined first; leave it out where
    groups are small.  Any two intervals that start less than ``reach`` apart
    belong together, so a stretch no longer than that needs no sorting at all.
    The result doesn't depend on the order of rows, and joined intervals can be
    joined again with new ones.
    """

    def fold(df: DataFrame, *groups: str | Column) -> DataFrame:
        return df.groupBy(*by, *groups).agg(
            F.min(first).alias(first), F.max(last).alias(last), *[F.sum(c).alias(c) for c in sums],
            *[F.min_by(c, first).alias(c) for c in of_first], *[F.max_by(c, last).alias(c) for c in of_last]).select(
            *by, first, last, *sums, *of_first, *of_last)

    def join(df: DataFrame, *within: Column) -> DataFrame:
        groups = [*by, *within]
        ordered = Window.partitionBy(*groups).orderBy(first, last)
        earlier = F.max(last).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.coalesce((F.col(first) - earlier >= reach).cast("int"), F.lit(1))
        marked = df.withColumn("__opens", opens).withColumn(
            "__run", F.sum("__opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        return fold(marked, *within, "__run")

    if stretch:
        place = F.floor(F.col(first) / stretch)
        rows = fold(rows, place) if stretch <= reach else join(rows, place)
    return join(rows)


def gaps(runs: DataFrame, by: Sequence[str], first: str, last: str, of_first: str, of_last: str) -> DataFrame:
    """What lies between the runs of each group: ``after`` and ``before``, the ends around it, with their values."""
    ordered = Window.partitionBy(*by).orderBy(first)
    nearest = runs.select(*by, F.col(last).alias("after"), F.col(of_last).alias("value_after"),
                          F.lead(first).over(ordered).alias("before"), F.lead(of_first).over(ordered).alias("value_before"))
    return nearest.where("before is not null")
