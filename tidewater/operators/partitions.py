"""Whole-partition transforms on Arrow batches.

``mapInArrow`` hands each task an iterator over the record batches of its
partition: a setup step runs once per partition, then every batch is
transformed with vectorised Arrow compute.  Rows never pass through Python one
at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewater.session import ship_package


def map_partitions(df: DataFrame, setup: Callable[[int], Callable[[pa.RecordBatch], pa.RecordBatch]],
                   schema: str) -> DataFrame:
    """Run ``setup(partition_id)`` once per partition, then apply its result to each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        step = setup(ctx.partitionId() if ctx is not None else 0)
        for batch in batches:
            yield step(batch)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def _power(values: pa.Array, exponent: int) -> pa.Array:
    """Integer power in int64; null where it does not fit."""
    near = pc.power(pc.cast(values, pa.float64(), safe=False), exponent)
    fits = pc.and_(pc.greater_equal(near, -(2.0**63)), pc.less(near, 2.0**63))
    return pc.if_else(fits, pc.power(pc.cast(values, pa.int64()), exponent), None)


def squares(df: DataFrame, keep: Sequence[str], value: str, out: str = "square") -> DataFrame:
    """``keep`` columns and the square of ``value`` as a bigint (null for null), per partition."""
    fields = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in keep)
    schema = f"{fields}, {out} bigint"
    keep = list(keep)

    def setup(_partition: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        names = keep + [out]

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            sq = _power(batch.column(batch.schema.get_field_index(value)), 2)
            return pa.RecordBatch.from_arrays(cols + [sq], names=names)

        return step

    return map_partitions(df.select(*dict.fromkeys(keep + [value])), setup, schema)


def cubes_with_partition(df: DataFrame, keep: Sequence[str], value: str,
                         out: str = "cube", part: str = "part") -> DataFrame:
    """``keep`` columns, the cube of ``value`` and the number of the partition that made the row."""
    fields = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in keep)
    schema = f"{fields}, {out} bigint, {part} int"
    keep = list(keep)

    def setup(partition: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        names = keep + [out, part]

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            cube = _power(batch.column(batch.schema.get_field_index(value)), 3)
            ids = pa.array([partition] * batch.num_rows, type=pa.int32())
            return pa.RecordBatch.from_arrays(cols + [cube, ids], names=names)

        return step

    return map_partitions(df.select(*dict.fromkeys(keep + [value])), setup, schema)
