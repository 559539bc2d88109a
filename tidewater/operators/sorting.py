"""Total orders and 1-based ranks computed without gathering rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpointed

#: ``monotonically_increasing_id`` holds the partition above this bit and the row's place below it.
PLACE_BITS = 33


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order`` (ties get different ranks).

    The rows are sorted over all partitions and numbered within each; the
    numbered rows are checkpointed, because a second sort could cut the
    partitions elsewhere.  A row's rank is its place plus the number of rows in
    earlier partitions; only those counts (one row per partition) are broadcast.
    The result is returned sorted by rank.
    """
    placed = checkpointed(df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", PLACE_BITS)
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
               .select("__pid", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off")))
    place = F.col("__at") - F.shiftleft(part, PLACE_BITS) + 1
    return (placed.join(F.broadcast(offsets), part == F.col("__pid"))
            .withColumn(name, F.col("__off") + place)
            .drop("__at", "__pid", "__off").orderBy(name))


def tied_ranks(df: DataFrame, group: str, value: str, cell: float, name: str = "rank") -> DataFrame:
    """Add ``name``: 1 plus the number of rows of the same ``group`` with a greater ``value``; equal values share a rank.

    Rows are counted per distinct value and then per ``cell``, the width of a
    stretch of values.  Only one cell's distinct values are sorted in a task, so a
    group with a third of all rows is spread over its cells.
    """
    place = F.floor(F.col(value) / cell)
    counts = df.groupBy(group, value).agg(F.count("*").alias("__n")).withColumn("__cell", place)
    above = Window.partitionBy(group).orderBy(F.desc("__cell")).rowsBetween(Window.unboundedPreceding, -1)
    cells = (counts.groupBy(group, "__cell").agg(F.sum("__n").alias("__n"))
             .select(group, "__cell", F.coalesce(F.sum("__n").over(above), F.lit(0)).alias("__above")))
    within = Window.partitionBy(group, "__cell").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counts.withColumn("__before", F.coalesce(F.sum("__n").over(within), F.lit(0))).join(cells, [group, "__cell"])
             .select(group, value, (F.col("__above") + F.col("__before") + 1).alias(name)))
    return df.join(ranks, [group, value])
