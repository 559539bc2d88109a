"""Telling apart rows by a large set of keys without moving the rows.

The keys are hashed into a bitmap of fixed size, which is broadcast however many
keys there are.  It never misses a key but lets a few other rows pass, so only
the rows that pass need an exact join; all others, with their texts, stay where
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap, sent as at most a million numbers of 64 bits; a larger one lets fewer other rows pass.
FILTER_BITS = 1 << 26


def split_by_keys(df: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``column`` may be among ``keys``, and the rows in which it surely isn't.

    ``keys`` has one column; repeated keys count once, and null is a key like any
    other.  Each row of ``df`` is in exactly one of the two results.
    """
    kind = keys.schema[0].dataType
    place = F.pmod(F.xxhash64(F.col(keys.columns[0])), F.lit(FILTER_BITS))
    bitmap = (keys.select(place.alias("place")).groupBy(F.expr("place div 64").alias("block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")))
    own = F.pmod(F.xxhash64(F.col(f"rows.{column}").cast(kind)), F.lit(FILTER_BITS))
    met = ((F.shiftright(own, 6) == F.col("bitmap.block"))
           & (F.getbit(F.col("bitmap.bits"), (own % 64).cast("int")) == 1))
    rows, sent = df.alias("rows"), F.broadcast(bitmap.alias("bitmap"))
    return rows.join(sent, met, "left_semi"), rows.join(sent, met, "left_anti")


def without_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``df`` without the rows whose ``column`` is among ``keys``, a table of one column; null equals nothing."""
    possible, others = split_by_keys(df, column, keys)
    same = F.col(f"rows.{column}") == F.col(f"keys.{keys.columns[0]}")
    return others.unionByName(possible.alias("rows").join(keys.alias("keys"), same, "left_anti"))
