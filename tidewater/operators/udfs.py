"""User-defined functions callable from SQL.

* A scalar function defined in SQL (``CREATE TEMPORARY FUNCTION ... RETURN``)
  is inlined into the plan and keeps whole-stage code generation.
* The mean aggregate follows the initialize / update / merge / evaluate shape:
  each partition updates a native (total, count) state, and a registered
  pandas aggregate merges the states and evaluates the mean.  Only one state
  row per input partition reaches Python.
* The table function is defined in SQL and inlined as a generator, so
  splitting names never leaves the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tidewater.session import ship_package


def register_utf16_length(spark: SparkSession, name: str = "utf16_len") -> str:
    """Register ``name(s)``: string length in UTF-16 code units (null for null)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
        "RETURN CAST(octet_length(encode(s, 'UTF-16BE')) / 2 AS INT)"
    )
    return name


@pandas_udf(DoubleType())
def merge_mean_states(total: pd.Series, count: pd.Series) -> float:
    """Merge partial (total, count) states and evaluate the mean; null when the count is 0."""
    n = count.fillna(0).sum()
    return float(total.fillna(0).sum()) / float(n) if n else None


def register_mean_merge(spark: SparkSession, name: str = "merge_mean") -> str:
    """Register the state-merging mean aggregate under ``name`` for SQL."""
    ship_package(spark)
    spark.udf.register(name, merge_mean_states)
    return name


@pandas_udf(DoubleType())
def mean_of(values: pd.Series) -> float:
    """Mean of the non-null values; null without any."""
    return float(values.mean()) if values.notna().any() else None


def register_mean(spark: SparkSession, name: str = "mean_of") -> str:
    """Register an aggregate for SQL that is called on a column: ``SELECT mean_of(age) FROM t GROUP BY class``.

    All values of a group reach one task; for groups too large for that use
    :func:`mean_via_udaf`, which sends one partial state per partition.
    """
    ship_package(spark)
    spark.udf.register(name, mean_of)
    return name


def mean_via_udaf(spark: SparkSession, view: str, column: str, name: str = "merge_mean",
                  out: str = "mean") -> DataFrame:
    """Mean of the non-null values of ``view.column`` through the registered aggregate.

    Partial states are built per partition with native ``sum`` / ``count``
    (skipping nulls) and merged by the registered function.
    """
    register_mean_merge(spark, name)
    return spark.sql(
        f"SELECT CAST({name}(part_total, part_count) AS DOUBLE) AS {out} FROM ("
        f" SELECT spark_partition_id() AS part,"
        f"        SUM(CAST({column} AS DOUBLE)) AS part_total,"
        f"        COUNT({column}) AS part_count"
        f" FROM {view} GROUP BY spark_partition_id())"
    )


def register_space_parts(spark: SparkSession, name: str = "space_parts") -> str:
    """Register the table function ``name(text)`` returning (pos, part) for SQL ``LATERAL`` calls.

    Each single-space-separated part of the text becomes a row with its
    0-based position: leading and doubled spaces give empty parts, trailing
    ones are dropped, an empty text gives one empty part, an all-space text
    and null give none.  The function is defined in SQL, so Spark inlines it
    into one generator inside whole-stage code generation.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) "
        "RETURNS TABLE(pos INT, part STRING) RETURN "
        "SELECT pos, col AS part FROM (SELECT posexplode("
        "CASE WHEN text = '' THEN array('') "
        "WHEN rtrim(text) = '' THEN array() "
        "ELSE split(rtrim(text), ' ', -1) END))"
    )
    return name


def name_parts(spark: SparkSession, view: str, key: str, text: str,
               name: str = "space_parts") -> DataFrame:
    """One row per space-separated part of ``view.text``: (key, pos, part), via the table function."""
    register_space_parts(spark, name)
    return spark.sql(
        f"SELECT t.{key} AS {key}, p.pos AS pos, p.part AS part "
        f"FROM {view} t JOIN LATERAL {name}(t.{text}) p"
    )


def utf16_lengths(spark: SparkSession, table: str, column: str,
                  name: str = "utf16_len", out: str = "length") -> DataFrame:
    """``column`` with its UTF-16 length from the registered SQL function, read by table name."""
    register_utf16_length(spark, name)
    return spark.sql(f"SELECT {column}, {name}({column}) AS {out} FROM {table}")
