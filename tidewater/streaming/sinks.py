"""Idempotent streaming sinks.

A micro-batch can be delivered twice (a failure after writing but before the
commit); every sink here is keyed by the batch id so that a replay overwrites
what the first delivery wrote instead of adding to it.

* Snapshot sink: each batch of a ``complete``-mode query replaces nothing
  but its own ``batch_id=N`` folder; the latest folder is the current table.
* Change-log sink: each batch of an ``update``-mode query writes its changed
  rows to ``batch_id=N``; the table is, per key, the row of the latest batch.
* Keyed-table sink: each batch is merged into a table with one row per key.
* Keyed-store sink: each partition of each batch opens one connection (or
  borrows one from a per-executor pool) and upserts its rows.
"""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ship_package
from tidewater.sources import small_files
from tidewater.sources.collections import from_records

BATCH_COL = "batch_id"


def _batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH_COL}={batch_id:012d}")


LATEST_MARKER = "_latest"


def _mark_latest(spark: SparkSession, path: str, batch_id: int) -> None:
    marker = from_records(spark, [(batch_id,)], f"{BATCH_COL} long", num_partitions=1)
    marker.write.mode("overwrite").parquet(os.path.join(path, LATEST_MARKER))


def batch_folder_writer(path: str, fmt: str = "parquet", mark_latest: bool = False,
                        keep: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder, overwriting on replay.

    With ``mark_latest`` a one-row marker table ``_latest`` records the id of
    the newest complete batch; it is written after the batch's data, so it
    never points at a partial snapshot.  With ``keep`` only that many of the
    folders written by this function stay.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(_batch_folder(path, batch_id))
        if mark_latest:
            _mark_latest(batch.sparkSession, path, batch_id)
        if keep and batch_id not in written:
            written.append(batch_id)
            while len(written) > keep:
                small_files.remove(batch.sparkSession, _batch_folder(path, written.pop(0)))

    return write


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest complete snapshot under ``path``.

    Reads the one-row marker and then only that batch's folder, so the cost
    does not grow with the number of snapshots kept.
    """
    newest = spark.read.parquet(os.path.join(path, LATEST_MARKER)).first()[BATCH_COL]
    return spark.read.parquet(_batch_folder(path, newest))


BASE_MARKER = "_base_marker"


def _base(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest compacted base of a change log and the last batch it covers (-1 if none)."""
    try:
        covered = spark.read.parquet(os.path.join(path, BASE_MARKER)).first()[BATCH_COL]
    except AnalysisException:
        return None, -1
    return spark.read.parquet(os.path.join(path, f"_base-{covered:012d}")), covered


def _merge(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values, F.col(BATCH_COL)), F.col(BATCH_COL)).alias("__row"))
    return latest.select(*keys, *[F.col("__row")[c].alias(c) for c in values + [BATCH_COL]])


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch (a merge of the change log).

    Only batches newer than the last compaction are read (a partition filter
    on ``batch_id``), merged with the compacted base.  ``max_by`` aggregates
    partially, so a key updated in many batches costs one row per key and
    task before the shuffle.
    """
    base, covered = _base(spark, path)
    log = spark.read.parquet(path).where(F.col(BATCH_COL) > covered)
    if base is not None:
        log = base.unionByName(log)
    return _merge(log, keys).drop(BATCH_COL)


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> int:
    """Write the merged change log as a new base covering every batch so far; return that batch id.

    Later reads start from the base and only scan newer batches.  Nothing is
    deleted: older batch folders and bases stay until the owner removes them.
    Run it between batches or from the stream's own batch function.
    """
    base, covered = _base(spark, path)
    log = spark.read.parquet(path).where(F.col(BATCH_COL) > covered)
    newest = log.agg(F.max(BATCH_COL)).first()[0]
    if newest is None:
        return covered
    if base is not None:
        log = base.unionByName(log)
    _merge(log, keys).write.parquet(os.path.join(path, f"_base-{newest:012d}"))
    marker = spark.createDataFrame([(int(newest),)], f"{BATCH_COL} long")
    marker.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, BASE_MARKER))
    return newest


def _slot(path: str, batch_id: int) -> str:
    return os.path.join(path, f"slot={batch_id % 2}")


def keyed_table_writer(path: str, keys: Sequence[str], keep: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each batch into a table that holds one row per key.

    A batch's row replaces the stored row of its key; a key whose new row
    fails the SQL condition ``keep`` is deleted.  The merged table is written
    beside the one it came from, the two folders taking turns, so a replayed
    batch starts from the same rows and gives the same table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("__new", F.lit(1))
        if batch_id > 0:
            stored = spark.read.schema(batch.schema).parquet(_slot(path, batch_id - 1))
            rows = rows.unionByName(stored.withColumn("__new", F.lit(0)))
        values = [c for c in batch.columns if c not in keys]
        merged = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "__new").alias("__row"))
        table = merged.select(*[F.col(c) if c in keys else F.col("__row")[c].alias(c) for c in batch.columns])
        table.where(keep).write.mode("overwrite").parquet(_slot(path, batch_id))
        _mark_latest(spark, path, batch_id)

    return write


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as the newest complete batch left it; read it before two more batches have ended."""
    return spark.read.parquet(_slot(path, spark.read.parquet(os.path.join(path, LATEST_MARKER)).first()[BATCH_COL]))


class ConnectionPool:
    """Connections kept per Python worker process and reused across tasks and batches.

    Pools are keyed by a name, and each pool opens connections with the
    factory it was first asked with.
    """

    _lock = threading.Lock()
    _idle: dict[str, list] = {}
    created = 0

    @classmethod
    def get(cls, name: str, connect: Callable[[], object]):
        with cls._lock:
            idle = cls._idle.setdefault(name, [])
            if idle:
                return idle.pop()
            cls.created += 1
        return connect()

    @classmethod
    def put(cls, name: str, conn) -> None:
        with cls._lock:
            cls._idle.setdefault(name, []).append(conn)


def deliver(rows: Iterable[dict], batch_id: int, connect: Callable[[], object], pool: str | None = None) -> None:
    """Upsert ``rows`` through one connection, new or from ``pool``; a connection that failed is closed."""
    conn = ConnectionPool.get(pool, connect) if pool else connect()
    try:
        conn.upsert(batch_id, rows)
    except BaseException:
        conn.close()
        raise
    if pool:
        ConnectionPool.put(pool, conn)
    else:
        conn.close()


def keyed_store_writer(connect: Callable[[], object], pooled: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function upserting each partition's rows into a keyed store.

    ``connect`` is a picklable factory returning a client with
    ``upsert(batch_id, rows)`` and ``close()``.  Connections are opened on the
    executors, once per partition (or borrowed from the per-worker pool when
    ``pooled``), never once per record.  The client must store one row per key
    and keep what a later batch wrote, so that a replayed batch changes nothing.
    """
    pool = uuid.uuid4().hex if pooled else None

    def write(batch: DataFrame, batch_id: int) -> None:
        ship_package(batch.sparkSession)
        batch.foreachPartition(lambda rows: deliver((r.asDict() for r in rows), batch_id, connect, pool))

    return write
