"""Jobs with side tables, ranks with ties and as-of joins, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from tidewater.operators.relational import join_as_of
from tidewater.operators.sorting import tied_ranks
from tidewater.plans import corpus, scores, students, topics

DAY = dt.datetime(2026, 3, 2)


def test_as_of_join_equals_a_nested_loop(spark):
    rng = random.Random(8)

    def rows(n):
        return [(i, rng.choice(["a", "a", "b", None]), rng.choice([None, *range(0, 9000, 50)])) for i in range(n)]

    left, right = rows(80), rows(120)
    want = []
    for i, key, at in left:
        fits = [(t, j) for j, k, t in right if k == key and None not in (k, t, at) and t <= at]
        want.append((i, *(max(fits)[::-1] if fits else (None, None))))
    frames = [spark.createDataFrame(r, "id int, key string, s long").withColumn("at", F.timestamp_seconds("s")) for r in (left, right)]
    got = join_as_of(*frames, "key", "at", ties=["id"], values=["s"], chunk_seconds=600)
    assert_same_bag(got.select("id", "latest.id", "latest.s").collect(), want)


def test_audit_records_get_the_newest_line_of_their_key(spark, sf_dir):
    rows = {(r.topic, r.partition, r.offset): r for r in topics.records(spark, sf_dir).collect()}.values()
    lines = {}
    for r in rows:
        if r.topic == "feed.lines" and r.key is not None:
            lines.setdefault(bytes(r.key), []).append(r)
    want = []
    for r in (r for r in rows if r.topic == "feed.audit"):
        sent = [s for s in lines.get(r.key and bytes(r.key), []) if s.timestamp <= r.timestamp]
        s = max(sent, key=lambda s: (s.timestamp, s.partition, s.offset), default=None)
        text = None if s is None or s.value is None else s.value.decode("utf-8", "replace")
        want.append((r.partition, r.offset, r.timestamp, r.key, *((s.partition, s.offset, s.timestamp) if s else (None,) * 3), text))
    assert_same_bag(topics.audit_context(spark, sf_dir).collect(), want)


def test_equal_values_share_a_rank(spark):
    rng = random.Random(1)
    rows = [(g, i, rng.choice([-2.5, 0.0, 1.25, 1.5, 7.0, 7.01])) for g in ("x", "y") for i in range(60)]
    want = [(g, i, v, 1 + sum(1 for h, _, w in rows if h == g and w > v)) for g, i, v in rows]
    got = tied_ranks(spark.createDataFrame(rows, "g string, id int, v double"), "g", "v", cell=1.0)
    assert_same_bag(got.select("g", "id", "v", "rank").collect(), want)


def test_ranking_and_quarantine_hold_every_score_row(spark, sf_dir, duck, tmp_path):
    aside = str(tmp_path / "aside")
    ranking = scores.subject_ranking(spark, sf_dir, aside).collect()
    assert_same_bag(ranking, duck.execute(scores.SUBJECT_RANKING_SQL).fetchall())
    assert sum(r.n for r in ranking) + spark.read.parquet(aside).count() == scores.scores(spark, sf_dir).count()


def test_register_and_rows_set_aside_hold_every_student_row(spark, sf_dir, duck, tmp_path):
    aside = str(tmp_path / "aside")
    register = students.merge_register(spark, sf_dir, aside).collect()
    assert_same_bag(register, duck.execute(students.REGISTER_SQL).fetchall())
    assert sum(r.merged for r in register) + spark.read.parquet(aside).count() == students.students(spark, sf_dir).count()


def test_an_archived_day_replaces_only_itself(spark, tmp_path):
    archive = str(tmp_path / "archive")
    lines = spark.createDataFrame([(i, DAY + dt.timedelta(hours=9 * i), f" {i}") for i in range(8)],
                                  "line_id long, file_time timestamp, text string")
    corpus.archive_by_day(lines, archive)
    corpus.archive_by_day(lines.where("line_id in (3, 4, 5)").withColumn("text", F.lit("new")), archive)
    got = corpus.read_archive(spark, archive)
    assert got.columns[0] == "day"
    assert_same_bag(got.select("line_id", "text").collect(), [(i, "new" if i in (3, 4, 5) else f" {i}") for i in range(8)])
