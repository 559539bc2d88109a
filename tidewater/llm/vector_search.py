"""Nearest neighbours by inner product along shifted space-filling curves.

Each vector gets a key on several Hilbert curves through differently projected
and shifted copies of the space.  Spark range-partitions the table by key, and
each window of neighbouring keys is compared with the windows next to it.  The
best scores found so far then bound the search: a window whose centre and
radius show that it may still hold a better match is compared as well, so the
result is complete however badly the curves fit the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.session import ship_package

CURVE_DIMS, CURVE_BITS = 8, 7
MATCH_SCHEMA = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer cell coordinates below ``2 ** bits``."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in x:
            turned = (axis & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of the vectors' directions on one curve; the curve's number fixes projection and shift."""
    rng = np.random.default_rng(curve)
    dims = vectors.shape[1]
    axes = np.linalg.qr(rng.standard_normal((dims, min(dims, CURVE_DIMS))))[0]
    shift = rng.random(axes.shape[1])
    spread = vectors @ axes * np.sqrt(dims) / np.linalg.norm(vectors, axis=1, keepdims=True)
    place = (1 / (1 + np.exp(-1.7 * spread)) + shift) / 2
    return hilbert_keys((place * (1 << CURVE_BITS)).astype(np.int64))


def best_matches(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, k: int, rows: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` best vectors scoring at least its floor: (query id, vector id, score).

    Ties go to the smaller id.  A matrix product preselects; final scores are
    summed in one fixed order, so equal vectors always score the same.
    """
    found = [(np.array([], np.int64), np.array([], np.int64), np.array([], np.float64))]
    for at in range(0, len(queries), rows):
        own, own_ids = queries[at:at + rows], query_ids[at:at + rows]
        scores = own @ vectors.T
        slack = 1e-9 * (1 + np.abs(scores).max(initial=0))
        scores[own_ids[:, None] == ids[None, :]] = -np.inf
        least = floors[at:at + rows] - slack
        if len(ids) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k] - slack)
        q, v = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        exact = np.concatenate([np.zeros(0), *[(own[q[i:i + 50_000]] * vectors[v[i:i + 50_000]]).sum(axis=1)
                                               for i in range(0, len(q), 50_000)]])
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        first = np.searchsorted(q, np.arange(len(own)))
        top = np.arange(len(q)) - first[q] < k
        found.append((own_ids[q[top]], ids[v[top]], exact[top]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _matches(parts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(p) for p in parts], names=["query_id", "vec_id", "score"])


def usable_vectors(table: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``embedding`` (array of double) of all rows that take part in a search."""
    vector = F.col(embedding).cast("array<double>")
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), vector.alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where("vec_id is not null and embedding is not null").where(finite)
            .where(F.exists("embedding", lambda x: x != 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def nearest(table: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
            curves: int = 3, window: int = 512, block: int = 8192, query_block: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row of ``table``.

    ``is_query`` is a condition on the column ``vec_id``.  Columns: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score`` (in double precision).  A query's own
    row is no candidate; ties go to the smaller id; with fewer candidates all are
    returned.  Vectors that are null, zero, or hold null or non-finite components
    take no part, nor do those of another length than most.  Of rows sharing an
    id the smallest vector counts.  An empty table gives no rows.
    """
    spark = table.sparkSession
    ship_package(spark)
    usable = stored(usable_vectors(table, vec_id, embedding), "usable-vectors")
    common = usable.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = common.dims

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), dims)
            keys = [pa.array(curve_keys(vectors, c)) for c in range(curves)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *keys],
                                             names=["vec_id", "embedding", *[f"key{c}" for c in range(curves)]])

    keyed = stored(usable.where(F.size("embedding") == dims).mapInArrow(
        key, "vec_id long, embedding array<double>, " + ", ".join(f"key{c} long" for c in range(curves))), "curve-keys")
    keyed = keyed.withColumn("is_query", is_query)

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for at in range(0, batch.num_rows, window):
                part = batch.slice(at, window)
                now = (part.column(0).to_numpy(), _matrix(part.column(1), dims),
                       part.column(2).to_numpy(zero_copy_only=False))
                for a, b in [(now, now)] + ([(now, before), (before, now)] if before else []):
                    asks = a[2]
                    yield _matches(best_matches(a[0][asks], a[1][asks], np.full(asks.sum(), -np.inf), b[0], b[1], k))
                before = now

    def curve(c: int) -> DataFrame:
        return keyed.repartitionByRange(f"key{c}", "vec_id").sortWithinPartitions(f"key{c}", "vec_id")

    found = curve(0).select("vec_id", "embedding", "is_query").mapInArrow(along, MATCH_SCHEMA)
    for c in range(1, curves):
        found = found.union(curve(c).select("vec_id", "embedding", "is_query").mapInArrow(along, MATCH_SCHEMA))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = stored(found.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k), "near-on-curves")
    floors = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.full(batch.num_rows, TaskContext.get().partitionId(), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(parts), *batch.columns], names=["part", "vec_id", "embedding"])

    parts = stored(
        keyed.repartitionByRange(-(-keyed.count() // block), "key0", "vec_id").select("vec_id", "embedding")
        .mapInArrow(number, "part long, vec_id long, embedding array<double>"), "vector-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    merged = parts.groupBy("part").count().select(
        "part", F.floor(F.coalesce(F.sum("count").over(before), F.lit(0)) / block).alias("block"))
    blocks = stored(parts.join(merged, "part").select("block", "vec_id", "embedding"), "vector-blocks")
    last_block = blocks.agg(F.max("block")).first()[0]
    queries = stored(keyed.where("is_query").select("vec_id", "embedding").join(floors, "vec_id", "left"), "query-vectors")
    last_group = queries.count() // query_block

    def numbers(last: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))

    spread = blocks.withColumn("query_group", numbers(last_group))
    asked = (queries.withColumn("query_group", F.pmod(F.xxhash64("vec_id"), F.lit(last_group + 1)))
             .withColumn("block", numbers(last_block)))

    def complete(vectors: pa.Table, asks: pa.Table) -> pa.Table:
        empty = _matches((np.array([], np.int64), np.array([], np.int64), np.array([], np.float64)))
        if not vectors.num_rows or not asks.num_rows:
            return pa.Table.from_batches([empty])
        body, own = _matrix(vectors["embedding"], dims), _matrix(asks["embedding"], dims)
        floor = np.nan_to_num(asks["floor"].to_numpy().astype(np.float64), nan=-np.inf)
        centre = body.mean(axis=0)
        radius = np.linalg.norm(body - centre, axis=1).max()
        open_ = own @ centre + np.linalg.norm(own, axis=1) * radius * (1 + 1e-9) + 1e-9 >= floor
        return pa.Table.from_batches([_matches(best_matches(
            asks["vec_id"].to_numpy()[open_], own[open_], floor[open_], vectors["vec_id"].to_numpy(), body, k))])

    rest = (spread.groupBy("block", "query_group").cogroup(asked.groupBy("block", "query_group"))
            .applyInArrow(complete, MATCH_SCHEMA))
    every = near.select("query_id", "vec_id", "score").union(rest).distinct()
    return (every.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
