"""Exact top-k search by inner product over KD-trees, one for each shard of the vectors.

A shard's tree splits its vectors at the median of their widest dimension and
keeps the tight bounding box of every node.  A box gives the best score that
any vector inside can reach with a query.  Each query opens the most promising
node first and stops when no box left can beat its kth score.  The first shard
that a query visits gives it a kth score; the other shards start from that.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.session import ship_package

MATCH_SCHEMA = "query_id long, vec_id long, score long"
LEAF_ROWS = 256
#: Integers below this are exact in double precision.
EXACT = 2.0 ** 53
NO_FLOOR = np.iinfo(np.int64).min


@dataclass
class Tree:
    """Nodes in the order they were split: box corners, smallest id, rows and first child (-1: a leaf)."""

    low: np.ndarray
    high: np.ndarray
    least_id: np.ndarray
    rows: list[np.ndarray | None]
    child: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Tree:
    """Split rows at the median of their widest dimension until at most ``leaf_rows`` are left.

    ``ids`` are in ascending order.  Equal vectors are never split: their box is a point.
    """
    low, high, least, rows, child = [], [], [], [np.arange(len(ids))], []
    at = 0
    while at < len(rows):
        own = rows[at]
        inside = vectors[own]
        low.append(inside.min(axis=0))
        high.append(inside.max(axis=0))
        least.append(ids[own[0]])
        widths = high[-1] - low[-1]
        axis, half = int(widths.argmax()), len(own) // 2
        if len(own) <= leaf_rows or not widths[axis]:
            child.append(-1)
        else:
            order = np.argpartition(inside[:, axis], half)
            child.append(len(rows))
            rows += [np.sort(own[order[:half]]), np.sort(own[order[half:]])]
            rows[at] = None
        at += 1
    return Tree(np.array(low), np.array(high), np.array(least), rows, np.array(child))


def tree_matches(ids: np.ndarray, vectors: np.ndarray, tree: Tree, query_ids: np.ndarray, queries: np.ndarray,
                 floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``k`` rows that reach its floor: (query id, vector id, score); ties go to the smaller id."""
    reach = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    if reach >= EXACT:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    found = []
    for at in range(0, len(queries), 1024):
        own = queries[at:at + 1024]
        bounds = np.maximum(own, 0) @ tree.high.T.astype(own.dtype) + np.minimum(own, 0) @ tree.low.T.astype(own.dtype)
        for query_id, query, bound, floor in zip(query_ids[at:at + 1024], own, bounds, floors[at:at + 1024], strict=True):
            best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
            worst = (floor, np.iinfo(np.int64).max)
            nodes = [(-bound[0], 0)]
            while nodes:
                most, node = heapq.heappop(nodes)
                if -most < worst[0]:
                    break
                if -most == worst[0] and tree.least_id[node] > worst[1]:
                    continue
                child = tree.child[node]
                if child >= 0:
                    heapq.heappush(nodes, (-bound[child], child))
                    heapq.heappush(nodes, (-bound[child + 1], child + 1))
                    continue
                rows = tree.rows[node]
                if (tree.low[node] == tree.high[node]).all():
                    rows = rows[:k + 1]  # equal vectors score alike, so only the smallest ids can win
                scores = (vectors[rows] @ query).astype(np.int64)
                good = (scores >= worst[0]) & (ids[rows] != query_id)
                if good.any():
                    best_ids, best = np.append(best_ids, ids[rows[good]]), np.append(best, scores[good])
                    top = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[top], best[top]
                    if len(best) == k:
                        worst = (best[-1], best_ids[-1])
            found.append((np.full(len(best), query_id), best_ids, best))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def whole_vectors(table: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``vector`` (array of double) of the rows whose components are all finite numbers."""
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("vec_id is not null and vector is not null").where(finite)


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def exact_top_k(table: DataFrame, is_query: Column, k: int = 20, scale: int = 64, vec_id: str = "vec_id",
                embedding: str = "embedding", least_shards: int = 8, shard_rows: int = 65_536,
                query_block: int = 8192) -> DataFrame:
    """The ``k`` rows of ``table`` with the highest integer inner product for each query row.

    Every component x counts as ``floor(scale * x)``.  ``is_query`` is a condition
    on the column ``vec_id``.  Columns: ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``; a score must fit in a long.  A query's own row is no
    candidate; ties go to the smaller id; with fewer candidates all are returned.

    Vectors that are null or hold null or non-finite components take no part,
    nor do those of another length than most.  Of rows sharing an id the
    smallest vector counts.  An empty table gives no rows.
    """
    spark = table.sparkSession
    ship_package(spark)
    whole = whole_vectors(table, vec_id, embedding).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = stored(whole.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
                                  .alias("vector")), "whole-vectors")
    common = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dims, shards = common.dims, max(least_shards, -(-common["count"] // shard_rows))
    rows = vectors.where(F.size("vector") == dims)
    sharded = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    queries = stored(rows.where(is_query), "query-vectors")
    groups = -(-queries.count() // query_block)
    home = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards))

    def search(own: pa.Table, asks: pa.Table) -> pa.Table:
        parts = (np.zeros(0, np.int64),) * 3
        if own.num_rows and asks.num_rows:
            own = own.sort_by("vec_id")
            ids, body = own["vec_id"].to_numpy(), _matrix(own["vector"], dims)
            parts = tree_matches(ids, body, build_tree(ids, body), asks["vec_id"].to_numpy(), _matrix(asks["vector"], dims),
                                 asks["least"].to_numpy(), k)
        return pa.table([pa.array(p, pa.int64()) for p in parts], names=["query_id", "vec_id", "score"])

    def visit(asks: DataFrame) -> DataFrame:
        """Matches of every row of ``asks`` (shard, vec_id, vector, least) in its shard."""
        group = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(max(1, groups)))
        spread = sharded.withColumn("query_group", F.explode(F.sequence(F.lit(0), F.lit(max(1, groups) - 1)).cast("array<long>")))
        return (spread.groupBy("shard", "query_group")
                .cogroup(asks.withColumn("query_group", group).groupBy("shard", "query_group"))
                .applyInArrow(search, MATCH_SCHEMA))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = stored(visit(queries.select(home.alias("shard"), "vec_id", "vector", F.lit(NO_FLOOR).alias("least"))), "home-matches")
    floors = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n")).where(F.col("n") == k)
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))
    asks = (queries.join(floors, queries.vec_id == floors.query_id, "left")
            .select(every.alias("shard"), home.alias("home"), "vec_id", "vector", F.coalesce("kth", F.lit(NO_FLOOR)).alias("least"))
            .where("shard != home").drop("home"))
    return (first.union(visit(asks)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
