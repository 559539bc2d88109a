"""Exact vector search against brute force in Python integers."""

import math

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import queries
from tidewater.llm.tree_search import build_tree, exact_top_k, tree_matches


def brute_force(rows, is_query, k):
    ids = np.array([i for i, _ in rows])
    whole = np.array([[math.floor(64 * x) for x in v] for _, v in rows], dtype=np.int64)
    out = {}
    for at, (i, _) in enumerate(rows):
        if is_query(i):
            scores = whole @ whole[at]
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[i] = [(n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(order)]
    return out


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((900, 6)).astype(np.float32)
    base[100:600] = base[100]
    good = [(i, v.tolist()) for i, v in enumerate(base)] + [(2000, [0.0] * 6)]
    odd = [(1000, None), (1002, [float("nan")] * 6), (1003, [float("inf")] + [1.0] * 5), (1004, [None] + [1.0] * 5),
           (1005, [1.0, 2.0]), (1006, []), (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, v, 0) for i, v in [*good, *good[:30], *odd]], "vec_id long, embedding array<float>, rank int")
    for sizes in ({}, {"least_shards": 3, "query_block": 50}):
        assert found(exact_top_k(table, F.col("vec_id") % 5 == 0, k=7, **sizes)) == brute_force(good, lambda i: i % 5 == 0, 7)
    few = found(exact_top_k(table.where("vec_id < 4"), F.col("vec_id") == 0, k=7))
    assert few == brute_force(good[:4], lambda i: i == 0, 7)
    assert exact_top_k(table.where("false"), F.lit(True)).count() == 0


def test_a_tree_skips_boxes_that_cannot_win():
    rng = np.random.default_rng(1)
    centres = rng.integers(-50, 50, (40, 8))
    vectors = (centres[np.arange(20_000) % 40] + rng.integers(-2, 3, (20_000, 8))).astype(np.float64)
    ids = np.arange(20_000)
    tree = build_tree(ids, vectors)
    assert all(len(r) <= 256 for r in tree.rows if r is not None)
    opened = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            opened.append(at)
            return np.asarray(super().__getitem__(at))

    query = vectors[7:8]
    got = tree_matches(ids, vectors.view(Counted), tree, np.array([7]), query, np.array([-2**62]), 10)
    scores = (vectors @ query[0]).astype(int)
    assert got[1].tolist() == [i for i in np.lexsort((ids, -scores)) if i != 7][:10]
    assert len(opened) < 20


def test_every_embedding_is_searched(spark, sf_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()]
    assert found(queries.best_embeddings(spark, sf_dir)) == brute_force(rows, lambda i: i % 20 == 0, 20)
