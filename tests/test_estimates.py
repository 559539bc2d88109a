"""Approximate, random and Python-checked jobs against exact answers on the sf0.01 tables."""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from tidewater.operators import topics as topic_ops
from tidewater.plans import corpus, scores, students, topics


def _split(line: str) -> list[str]:
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def _corpus_texts(duck) -> list[tuple[int, str]]:
    return duck.execute("SELECT line_id, text FROM corpus_lines").fetchall()


def test_distinct_words_estimate_within_two_percent(spark, sf_dir, duck):
    exact = len({t for _, line in _corpus_texts(duck) for t in _split(line)})
    est = corpus.distinct_words_approx(spark, sf_dir).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_quantiles_within_rank_error(spark, sf_dir, duck):
    rows = duck.execute("SELECT subject, list(score ORDER BY score) FROM subject_scores "
                        "WHERE subject IS NOT NULL AND score IS NOT NULL GROUP BY subject").fetchall()
    truth = dict(rows)
    got = scores.subject_quantiles_approx(spark, sf_dir).collect()
    assert {r.subject for r in got} == set(truth)
    for r in got:
        vals = truth[r.subject]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            assert positions and any(abs(p - target) <= slack for p in positions)


def test_top_words_estimates_are_close_and_complete(spark, sf_dir):
    exact = {r.word: r.cnt for r in topics.topic_word_count(spark, sf_dir).collect()}
    total = sum(exact.values())
    got = topics.top_words_approx(spark, sf_dir).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.est_cnt - exact[r.word]) <= 0.001 * total
    hundredth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    must = {w for w, c in exact.items() if c > hundredth + 0.002 * total}
    assert must <= {r.word for r in got}


def test_small_capacity_summary_keeps_its_error_bound(spark, sf_dir):
    exact = {r.word: r.cnt for r in topics.topic_word_count(spark, sf_dir).collect()}
    total = sum(exact.values())
    got = topics.top_words_approx(spark, sf_dir, k=20, capacity=100).collect()
    for r in got:
        assert abs(exact[r.word] - r.est_cnt) <= total / 51


def test_sampled_frequencies(spark, sf_dir, duck):
    occurrences: Counter = Counter()
    squares: Counter = Counter()
    for _, line in _corpus_texts(duck):
        per_line = Counter(_split(line))
        occurrences.update(per_line)
        squares.update({w: c * c for w, c in per_line.items()})
    got = corpus.word_frequency_sampled(spark, sf_dir, seed=11).collect()
    assert {r.word for r in got} <= set(occurrences)
    est = {r.word: r.est_cnt for r in got}
    checked = 0
    for w, c in occurrences.items():
        if c >= 500:
            checked += 1
            assert abs(est.get(w, 0.0) - c) <= 15 * math.sqrt(squares[w])
    assert checked > 0


def test_sample_with_replacement_bounds(spark, sf_dir, duck):
    texts = dict(_corpus_texts(duck))
    n = len(texts)
    got = corpus.sample_with_replacement(spark, sf_dir, seed=3).collect()
    assert all(texts[r.line_id] == r.text for r in got)
    assert abs(len(got) - 0.5 * n) <= 5 * math.sqrt(0.5 * n)
    share = len({r.line_id for r in got}) / n
    assert abs(share - 0.3935) <= 5 * math.sqrt(0.24 / n)


def test_sample_exact(spark, sf_dir, duck):
    texts = dict(_corpus_texts(duck))
    got = corpus.sample_exact(spark, sf_dir).collect()
    assert len(got) == 3 and len({r.line_id for r in got}) == 3
    assert all(texts[r.line_id] == r.text for r in got)


def test_person_records_match_a_json_parser(spark, sf_dir, duck):
    expected = []
    for line_no, line in duck.execute("SELECT line_no, line FROM person_lines").fetchall():
        try:
            obj = json.loads(line)
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict):
            continue

        def text(v):
            if v is None or isinstance(v, str):
                return v
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

        expected.append((line_no, text(obj.get("name")), text(obj.get("id"))))
    assert_same_bag(students.person_records(spark, sf_dir).collect(), expected)
    quarantined = students.person_quarantine(spark, sf_dir).count()
    assert quarantined + len(expected) == duck.execute("SELECT count(*) FROM person_lines").fetchall()[0][0]


def test_late_records_agree_across_chunk_sizes(spark, sf_dir, duck):
    recs = topics.records(spark, sf_dir)
    whole = topic_ops.late_records(recs).collect()
    chunked = topic_ops.late_records(recs, chunk=7).collect()
    assert_same_bag(whole, chunked)
    assert len(whole) > 0


def test_cubes_and_partition_numbers(spark, sf_dir):
    df = scores.score_cubes_with_partition(spark, sf_dir)
    n_parts = df.rdd.getNumPartitions()
    bad = df.where((F.col("cube") != F.col("score").cast("bigint") * F.col("score") * F.col("score"))
                   | (F.col("score").isNull() != F.col("cube").isNull())
                   | (F.col("part") < 0) | (F.col("part") >= n_parts))
    assert bad.count() == 0
    assert df.count() == scores.scores(spark, sf_dir).count()


def test_nest_flatten_round_trip(spark, sf_dir):
    df = students.nest_flatten(spark, sf_dir)
    assert df.where(F.col("person").isNull()).count() == 0
    back = df.select("id", "name", "age").collect()
    assert_same_bag(back, students.students(spark, sf_dir).select("id", "name", "age").collect())
