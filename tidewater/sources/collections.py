"""Small local collections in, positional records out.

Only for data with a known small size (lookup tables, parameters, test
rows): a local collection is serialised by the driver into the plan.  Large
inputs belong in files or tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


def from_records(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str,
                 num_partitions: int | None = None) -> DataFrame:
    """Distribute a local collection of records, optionally into ``num_partitions`` slices."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(num_partitions) if num_partitions else df


def number_range(spark: SparkSession, start: int, end: int, num_partitions: int | None = None,
                 name: str = "id") -> DataFrame:
    """The integers ``start <= x < end`` generated on the executors (no driver-side list)."""
    return spark.range(start, end, 1, num_partitions).withColumnRenamed("id", name)


def export_rows(df: DataFrame) -> Iterator[Row]:
    """Hand rows back to the caller one partition at a time, as positional records.

    ``toLocalIterator`` fetches a partition only when the previous one is
    consumed, so the driver never holds more than one partition.
    """
    return df.toLocalIterator(prefetchPartitions=False)
