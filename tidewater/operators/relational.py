"""Joins, cogroups and set operations with the keyed-collection semantics.

Keys of keyed collections match by value equality, so a null key matches a
null key: every join here uses the null-safe ``<=>`` comparison, which Spark
still plans as an equi-join (hash or sort-merge on the key), never as a
nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import floor_time


def join_null_safe(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``left_key <=> right_key``; repeated keys give every pair.

    A key that holds a large share of both sides yields its m x n rows by
    definition; AQE's skew-join handling splits such a partition across tasks.
    """
    return left.join(right, left[left_key].eqNullSafe(right[right_key]), how)


def subtract_rows(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows whose key is found on no right row; surviving repeats stay.

    ``[1,1,2,2,3,null]`` minus ``[2,null]`` gives ``[1,1,3]``: a null-safe
    left-anti join against the distinct right keys (not ``subtract``, which
    also removes duplicates, nor ``exceptAll``, which removes one copy each).
    """
    keys = right.select(F.col(right_key).alias("__rk")).distinct()
    return left.join(keys, left[left_key].eqNullSafe(keys["__rk"]), "left_anti")


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Concatenate two frames by column name, keeping every duplicate."""
    return left.unionByName(right)


def _expand_runs(runs: Column, value: str, count: str) -> Column:
    """Turn a sorted array of (value, count) runs back into the full sorted list."""
    return F.flatten(F.transform(runs, lambda r: F.array_repeat(r[value], r[count].cast("int"))))


def sorted_lists(df: DataFrame, key: Column | str, value: str, out: str) -> DataFrame:
    """Per key, every value (repeats and nulls kept) sorted ascending with nulls first.

    Values are first counted per (key, value) with map-side combining, so the
    shuffle moves one row per distinct pair and a hot key arrives as a short
    run-length list; the full list is materialised only in the final
    projection, where it is the result itself.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    runs = (df.groupBy(key_col.alias("__k"), F.col(value).alias("__v"))
            .agg(F.count(F.lit(1)).alias("__n")))
    return (runs.groupBy("__k")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("__v").alias("v"),
                                                      F.col("__n").alias("n")))).alias("__runs"))
            .select(F.col("__k").alias(key if isinstance(key, str) else "key"),
                    _expand_runs(F.col("__runs"), "v", "n").alias(out)))


def cogroup_lists(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_value: str, right_value: str, key_out: str,
                  left_out: str, right_out: str) -> DataFrame:
    """One row per key found on either side, with both sides' values as sorted lists.

    A key missing on one side gets an empty list there; null is a key of its
    own.  The two sides are tagged and unioned, counted per (side, key, value)
    so duplicates travel as counts, and grouped once by key.
    """
    left_type = left.schema[left_value].dataType
    right_type = right.schema[right_value].dataType
    tagged = (
        left.select(F.lit(0).alias("__side"), F.col(left_key).alias("__k"),
                    F.col(left_value).alias("__lv"),
                    F.lit(None).cast(right_type).alias("__rv"))
        .unionByName(
            right.select(F.lit(1).alias("__side"), F.col(right_key).alias("__k"),
                         F.lit(None).cast(left_type).alias("__lv"),
                         F.col(right_value).alias("__rv")))
    )
    runs = tagged.groupBy("__side", "__k", "__lv", "__rv").agg(F.count(F.lit(1)).alias("__n"))
    grouped = runs.groupBy("__k").agg(
        F.sort_array(F.collect_list(F.when(F.col("__side") == 0, F.struct(
            F.col("__lv").alias("v"), F.col("__n").alias("n"))))).alias("__l"),
        F.sort_array(F.collect_list(F.when(F.col("__side") == 1, F.struct(
            F.col("__rv").alias("v"), F.col("__n").alias("n"))))).alias("__r"),
    )
    return grouped.select(
        F.col("__k").alias(key_out),
        _expand_runs(F.col("__l"), "v", "n").alias(left_out),
        _expand_runs(F.col("__r"), "v", "n").alias(right_out),
    )


def self_pairs(values: DataFrame, column: str, left_out: str, right_out: str) -> DataFrame:
    """Every ordered pair (a, b) of the distinct non-null values of ``column``.

    The output is d x d rows by definition; Spark picks the join by the size
    of the distinct list.
    """
    distinct = values.select(F.col(column).alias(left_out)).where(
        F.col(left_out).isNotNull()).distinct()
    return distinct.crossJoin(distinct.withColumnRenamed(left_out, right_out))


def join_as_of(left: DataFrame, right: DataFrame, key: str, at: str, ties: Sequence[str] = (), values: Sequence[str] = (),
               name: str = "latest", chunk_seconds: int = 3600) -> DataFrame:
    """Attach to each left row the latest right row of the same key that is not later than it.

    ``name`` is a struct of the right row's ``at``, ``ties`` and ``values``, or
    null if there is none.  Of right rows with the same time the one with the
    greatest ``ties`` counts.  Null keys and null times match nothing.

    Both sides are sorted together, one stretch of ``chunk_seconds`` of one key at
    a time, and the latest right row is carried forward; a key with a third of
    all rows is spread over its stretches.
    """
    matching = F.col(key).isNotNull() & F.col(at).isNotNull()
    row = F.struct(at, *ties, *values)
    asked = left.where(matching).select(F.col(key).alias("__key"), F.col(at).alias("__at"), F.lit(1).alias("__side"),
                                        F.struct(*left.columns).alias("__left"))
    given = right.where(matching).select(F.col(key).alias("__key"), F.col(at).alias("__at"), F.lit(0).alias("__side"),
                                         row.alias("__right"))
    both = asked.unionByName(given, allowMissingColumns=True).withColumn("__chunk", floor_time("__at", chunk_seconds))
    so_far = Window.partitionBy("__key", "__chunk").orderBy("__at", "__side").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("__key").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("__key", "__chunk").agg(F.max("__right").alias("__last"))
               .select("__key", "__chunk", F.max("__last").over(earlier).alias("__carried")))
    within = both.withColumn("__latest", F.max("__right").over(so_far)).where("__side = 1")
    found = within.join(carried, ["__key", "__chunk"]).select(
        "__left.*", F.coalesce("__latest", "__carried").alias(name))
    return found.unionByName(left.where(~matching), allowMissingColumns=True)
