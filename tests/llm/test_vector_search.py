"""Vector search against brute force on small made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import queries
from tidewater.llm.vector_search import hilbert_keys, nearest


def brute_force(rows, is_query, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], dtype=np.float64)
    out = {}
    for i, v in rows:
        if is_query(i):
            scores = (vectors * np.array(v, dtype=np.float64)).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[i] = [(n + 1, int(ids[j]), float(scores[j])) for n, j in enumerate(order)]
    return out


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def test_a_curve_visits_every_cell_in_unit_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((400, 12)).astype(np.float32)
    base[100:250] = base[100]
    good = [(i, v.tolist()) for i, v in enumerate(base)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [float("inf")] + [1.0] * 11),
           (1004, [None] + [1.0] * 11), (1005, [1.0, 2.0]), (1006, []), (None, [1.0] * 12)]
    table = spark.createDataFrame([(i, v, 0) for i, v in [*good, *good[:30], *odd]],
                                  "vec_id long, embedding array<float>, rank int")
    got = found(nearest(table, F.col("vec_id") % 5 == 0, k=7, window=32, block=64, query_block=20))
    assert got == brute_force(good, lambda i: i % 5 == 0, 7)
    few = found(nearest(table.where("vec_id < 4"), F.col("vec_id") == 0, k=7))
    assert [v for _, v, _ in few[0]] == [v for _, v, _ in brute_force(good[:4], lambda i: i == 0, 7)[0]]
    assert nearest(table.where("false"), F.lit(True)).count() == 0


def test_every_embedding_is_searched(spark, sf_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()]
    assert found(queries.nearest_embeddings(spark, sf_dir)) == brute_force(rows, lambda i: i % 20 == 0, 20)
