"""Tables that a stream keeps up to date, one micro-batch at a time.

Each micro-batch is an ordinary DataFrame, so any DataFrame function can change
a table: it gets the batch's rows and the stored rows with the same keys, and
returns what shall be stored instead.  A table is split by a hash of its keys
and only the parts that a batch touches are written again.

A batch starts from the table as the batch before left it.  So a batch that is
repeated after a failure gives the same table, and a stream that is started
again from its checkpoint goes on where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.intervals import merge_intervals
from tidewater.session import ship_package
from tidewater.sources import small_files
from tidewater.streaming.jobs import Trigger, start_batches

PART = "__part"
Merge = Callable[[DataFrame, DataFrame], DataFrame]


def run_steps(df: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, trigger: Trigger | None = None,
              partitions: int | None = None) -> StreamingQuery:
    """Call ``step(rows, batch_id)`` for every micro-batch of ``df``, in order; its shuffles have ``partitions`` tasks."""
    return start_batches(df, step, checkpoint, "append", trigger, partitions)


class KeptTable:
    """A table in the folder ``path`` with the columns of ``schema``, split by ``keys`` into ``parts`` parts.

    ``rows/N`` holds the parts that batch N wrote; the small file ``index/N``
    names the batch that last wrote each part, as of batch N.
    """

    def __init__(self, path: str, schema: str, keys: Sequence[str], parts: int = 32) -> None:
        self.path, self.schema, self.keys, self.parts = path, schema, list(keys), parts
        self.indexes: dict[int, dict[int, int]] = {-1: {}}
        self.made: set[int] = set()

    def _folder(self, kind: str, batch_id: int) -> str:
        return os.path.join(self.path, kind, f"{batch_id:012d}")

    def _writers(self, spark: SparkSession, batch_id: int) -> dict[int, int]:
        if batch_id not in self.indexes:
            pairs = small_files.read(spark, self._folder("index", batch_id)).split()
            self.indexes[batch_id] = {int(p): int(w) for p, w in (pair.split(":") for pair in pairs)}
        return self.indexes[batch_id]

    def _rows(self, spark: SparkSession, writers: dict[int, int]) -> DataFrame:
        found = [spark.read.schema(f"{self.schema}, {PART} int").parquet(self._folder("rows", writer))
                 .where(F.col(PART).isin([part for part, own in writers.items() if own == writer]))
                 for writer in sorted(set(writers.values()))]
        empty = spark.createDataFrame([], f"{self.schema}, {PART} int")
        return (reduce(DataFrame.union, found) if found else empty).drop(PART)

    def update(self, changes: DataFrame, batch_id: int, merge: Merge) -> None:
        """Store ``merge(changes, stored)``; ``stored`` holds at least all rows that share keys with ``changes``.

        Rows that ``merge`` leaves out are deleted.
        """
        spark = changes.sparkSession
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        before = self._writers(spark, batch_id - 1)
        changes = changes.persist()
        try:
            touched = changes.agg(F.collect_set(part)).first()[0]
            stored = self._rows(spark, {p: before[p] for p in touched if p in before})
            rows = merge(changes, stored).withColumn(PART, part).repartition(PART)
            rows.write.mode("overwrite").partitionBy(PART).parquet(self._folder("rows", batch_id))
        finally:
            changes.unpersist()
        now = before | dict.fromkeys(touched, batch_id)
        small_files.write(spark, self._folder("index", batch_id), " ".join(f"{p}:{w}" for p, w in now.items()))
        self.indexes = {batch_id - 1: before, batch_id: now}
        self.made.add(batch_id)
        old = self.made - {*before.values(), *now.values(), batch_id, batch_id - 1}
        for gone in old:
            for kind in ("rows", "index"):
                small_files.remove(spark, self._folder(kind, gone))
        self.made -= old

    def read(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """The table after ``batch_id``, by default the latest; older tables than the last two may be gone."""
        if batch_id is None:
            batch_id = max(int(name) for name in small_files.names(spark, os.path.join(self.path, "index")))
        return self._rows(spark, self._writers(spark, batch_id))


def added_up(keys: Sequence[str], sums: Sequence[str]) -> Merge:
    """Merge by adding the columns ``sums`` of rows with the same keys."""

    def merge(changes: DataFrame, stored: DataFrame) -> DataFrame:
        both = stored.unionByName(changes.select(*stored.columns))
        return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).select(*stored.columns)

    return merge


def replaced_groups(group: Sequence[str]) -> Merge:
    """Merge by replacing all stored rows of every group that the changes name.

    A change whose other columns are all null only deletes its group.
    """

    def merge(changes: DataFrame, stored: DataFrame) -> DataFrame:
        kept = stored.join(changes.select(*group).distinct(), list(group), "left_anti").select(*stored.columns)
        others = [c for c in stored.columns if c not in group]
        return kept.unionByName(changes.select(*stored.columns).dropna("all", subset=others))

    return merge


def folded_by(keys: Sequence[str], order: Sequence[str], update: Callable[[Iterator[dict], dict | None], dict | None]) -> Merge:
    """Merge by a function that folds a key's new rows into its stored row.

    ``update(values, state)`` is called once for each key that has new rows.
    ``values`` gives them in the given order, without the keys; ``state`` is the
    stored row or None.  It returns the row to store or None to delete the key,
    which then starts afresh.  Rows are sorted by Spark and read one after
    another, so a key may have more new rows than fit in memory.
    """

    def merge(changes: DataFrame, stored: DataFrame) -> DataFrame:
        ship_package(changes.sparkSession)
        value, state = (F.struct(*[c for c in df.columns if c not in keys]) for df in (changes, stored))
        new = changes.select(*keys, F.lit(True).alias("is_new"), value.alias("value"))
        old = stored.select(*keys, F.lit(False).alias("is_new"), state.alias("state"))
        rows = new.unionByName(old, allowMissingColumns=True).repartition(*keys).sortWithinPartitions(
            *keys, "is_new", *[f"value.{c}" for c in order])
        fold = partial(fold_sorted, keys=list(keys), update=update, schema=to_arrow_schema(stored.schema))
        return rows.select(*keys, "is_new", "value", "state").mapInArrow(fold, stored.schema)

    return merge


def fold_sorted(batches: Iterator[pa.RecordBatch], keys: list[str], update: Callable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Apply ``update`` to each key of rows (keys, is_new, value, state) sorted by key, the stored row first."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
    width, out = len(keys), []
    for key, own in groupby(rows, key=lambda row: row[:width]):
        head = next(own)
        state = None if head[width] else head[width + 2]
        first = head if head[width] else next(own, None)
        if first is not None:
            state = update((row[width + 1] for row in chain([first], own)), state)
        if state is not None:
            out.append(dict(zip(keys, key, strict=True)) | state)
        if len(out) == 10_000:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out = []
    yield pa.RecordBatch.from_pylist(out, schema=schema)


class FirstArrivals:
    """Tells new rows from copies by the numbers seen so far in each group, without forgetting any.

    ``group`` lists the group's columns with their types, ``number`` is a
    whole-number column; rows with the same values of all are copies.  Numbers
    are kept as runs of consecutive ones, so a group whose numbers arrive
    without gaps costs one run for each ``chunk`` numbers.
    """

    def __init__(self, path: str, group: str, number: str, parts: int = 32, chunk: int = 1 << 12) -> None:
        self.group, self.number, self.chunk = [c.split()[0] for c in group.split(",")], number, chunk
        self.keys = [*self.group, "chunk"]
        self.seen = KeptTable(path, f"{group}, chunk long, runs array<struct<first: long, last: long>>", self.keys, parts)

    def new_rows(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows of this batch that no earlier batch had, each once; from now on they count as seen."""
        number = F.col(self.number).cast("long")
        marked = rows.withColumn("chunk", F.floor(number / self.chunk))
        one = F.struct(number.alias("first"), number.alias("last"))
        self.seen.update(marked.select(*self.keys, F.array(one).alias("runs")).distinct(), batch_id, self._joined)
        before = self.seen.read(rows.sparkSession, batch_id - 1)
        known = F.exists("runs", lambda run: number.between(run.first, run.last))
        fresh = marked.join(before, self.keys, "left").where(~F.coalesce(known, F.lit(False)))
        return fresh.dropDuplicates([*self.group, self.number]).select(*rows.columns)

    def _joined(self, changes: DataFrame, stored: DataFrame) -> DataFrame:
        single = stored.unionByName(changes).select(*self.keys, F.inline("runs"))
        runs = merge_intervals(single, self.keys, "first", "last", reach=2)
        return runs.groupBy(*self.keys).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
