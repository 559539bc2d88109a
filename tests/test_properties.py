"""Property tests: tokenizing and folds against plain Python, whatever the partitioning."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.functions import split_tokens
from tidewater.operators import aggregates, udfs

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

line_text = st.text(alphabet=st.sampled_from(["a", "B", " ", " ", "\t", "é", " ", ",", "😀"]),
                    max_size=12)


def python_split(line: str) -> list[str]:
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=40))
def test_tokens_match_a_python_splitter(spark, lines):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    got = {r.i: r.toks for r in df.select("i", split_tokens("t").alias("toks")).collect()}
    assert [got[i] for i in range(len(lines))] == [python_split(t) for t in lines]


keyed_values = st.lists(st.tuples(st.sampled_from(["x", "y", "z", None]),
                                  st.one_of(st.none(), st.integers(-1000, 1000))),
                        min_size=1, max_size=60)


@SETTINGS
@given(keyed_values, st.integers(1, 6))
def test_mean_folds_agree_and_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    expected = {}
    for k, v in rows:
        expected.setdefault(k, [])
        if v is not None:
            expected[k].append(v)
    want = {k: (sum(vs), len(vs), sum(vs) / len(vs) if vs else None) for k, vs in expected.items()}
    for frame in (aggregates.fold_by_key(df, "k", "v"), aggregates.combine_parts_by_key(df, "k", "v")):
        got = {r.k: (r.total, r.n, r.mean) for r in frame.collect()}
        assert got.keys() == want.keys()
        for k, (total, n, mean) in want.items():
            assert got[k][:2] == (total, n)
            assert (got[k][2] is None) == (mean is None)
            if mean is not None:
                assert math.isclose(got[k][2], mean, rel_tol=1e-12, abs_tol=1e-12)
    means = {r.k: r.mean for r in aggregates.mean_by_key(df, "k", "v").collect()}
    assert means.keys() == want.keys()
    for k, (_, _, mean) in want.items():
        assert (means[k] is None) == (mean is None)
        if mean is not None:
            assert math.isclose(means[k], mean, rel_tol=1e-12, abs_tol=1e-12)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 200)), min_size=1, max_size=50), st.integers(1, 5))
def test_registered_mean_aggregate_merges_partitions(spark, ages, parts):
    df = spark.createDataFrame([(a,) for a in ages], "age int").repartition(parts)
    df.createOrReplaceTempView("ages_under_test")
    got = udfs.mean_via_udaf(spark, "ages_under_test", "age").first()[0]
    present = [a for a in ages if a is not None]
    if not present:
        assert got is None
    else:
        assert math.isclose(got, sum(present) / len(present))


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_text, min_size=1, max_size=30), st.lists(st.integers(0, 30), max_size=3))
def test_stream_counts_equal_batch_counts_however_cut(spark, tmp_path_factory, lines, cuts):
    import os
    import time

    from tidewater.operators import wordcount
    from tidewater.streaming import jobs
    from tidewater.streaming.sources import watch_folder

    root = tmp_path_factory.mktemp("cut")
    bounds = sorted({0, len(lines), *[min(c, len(lines)) for c in cuts]})
    base = time.time() - 100
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        path = os.path.join(root, "src", f"b{i:03d}")
        spark.createDataFrame([(t,) for t in lines[lo:hi]], "text string").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (base + i, base + i))
    stream = watch_folder(spark, os.path.join(root, "src"), "text string")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    jobs.await_all(jobs.run_snapshots(jobs.running_word_count(stream), out, ckpt,
                                      state_partitions=2))
    streamed = sorted(tuple(r) for r in jobs.read_snapshot(spark, out).collect())
    batch = spark.createDataFrame([(t,) for t in lines], "text string")
    assert streamed == sorted(tuple(r) for r in wordcount.count_words(batch).collect())
