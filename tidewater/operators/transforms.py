"""Row-wise projections and filters over whole tables.

Each function is a single ``select`` or ``where`` of built-in expressions, so
it fuses into the neighbouring whole-stage-codegen span and pushes down to the
scan where the predicate allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arithmetic_columns(df: DataFrame, value: str) -> DataFrame:
    """``value`` with plus one, minus one, double, half, remainder by 7, square and cube.

    Integer results are computed in bigint so they never wrap; a square or
    cube beyond the bigint range is null rather than a wrapped or failing
    value.  The remainder takes the sign of the value (``%``), and ``half``
    is an exact double.  A null value gives nulls.
    """
    v = F.col(value).cast("bigint")
    return df.select(
        F.col(value),
        (v + 1).alias("plus1"),
        (v - 1).alias("minus1"),
        (v * 2).alias("times2"),
        (F.col(value).cast("double") / 2).alias("half"),
        (v % 7).alias("mod7"),
        F.try_multiply(v, v).alias("square"),
        F.try_multiply(F.try_multiply(v, v), v).alias("cube"),
    )


def keep_even(df: DataFrame, value: str) -> DataFrame:
    """Rows whose value is not null and divisible by 2."""
    return df.where(F.col(value) % 2 == 0)


def default_zero(value: Column | str, default: int = 0) -> Column:
    """The value, or ``default`` where it is null."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(col, F.lit(default))


def attach_scalar(df: DataFrame, scalar_df: DataFrame, name: str) -> DataFrame:
    """Attach the single value of a one-row, one-column frame to every row.

    Planned as a scalar subquery: Spark runs ``scalar_df`` once, then inlines
    its value into the projection, so nothing is joined or broadcast per row.
    """
    return df.withColumn(name, scalar_df.scalar())


def attach_max(df: DataFrame, value: str, name: str) -> DataFrame:
    """Attach the greatest non-null ``value`` of the whole table to every row."""
    return attach_scalar(df, df.select(F.max(value)), name)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*names)


def nest_and_flatten(df: DataFrame, fields: Sequence[str], record: str) -> DataFrame:
    """Nest the fields into a (never null) record, then read each field back out."""
    nested = df.select(F.struct(*fields).alias(record))
    return nested.select(record, *[F.col(record).getField(f).alias(f) for f in fields])
