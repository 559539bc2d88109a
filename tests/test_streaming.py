"""Streaming jobs on small batches delivered one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from tidewater.operators import topics
from tidewater.streaming import jobs, live, sinks
from tidewater.streaming.sources import KAFKA_SCHEMA, kafka_options, watch_folder

LINE_SCHEMA = "seq bigint, ts timestamp, text string"
EPOCH = dt.datetime(1970, 1, 1)


def _deliver(spark, folder, batches, schema):
    """Write each batch as its own file, with increasing modification times."""
    base = time.time() - 1000
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"b{i:03d}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (base + i, base + i))


def _lines(batches):
    out, seq = [], 0
    for i, texts in enumerate(batches):
        rows = []
        for t in texts:
            rows.append((seq, EPOCH + dt.timedelta(seconds=3 * i), t))
            seq += 1
        out.append(rows)
    return out


BATCHES = _lines([["a b a"], ["b ! c"], ["a"]])


@pytest.fixture()
def folders(tmp_path):
    return {k: str(tmp_path / k) for k in ("src", "out", "ckpt")}


def test_running_count_emits_all_words(spark, folders):
    _deliver(spark, folders["src"], BATCHES, LINE_SCHEMA)
    stream = watch_folder(spark, folders["src"], LINE_SCHEMA, max_files_per_trigger=1)
    jobs.await_all(jobs.run_snapshots(jobs.running_word_count(stream), folders["out"], folders["ckpt"]))
    snaps = spark.read.parquet(folders["out"]).collect()
    by_batch = {}
    for r in snaps:
        by_batch.setdefault(r.batch_id, []).append((r.word, r.cnt))
    assert sorted(by_batch[0]) == [("a", 2), ("b", 1)]
    assert sorted(by_batch[1]) == [("!", 1), ("a", 2), ("b", 2), ("c", 1)]
    assert sorted(by_batch[2]) == [("!", 1), ("a", 3), ("b", 2), ("c", 1)]


def test_per_batch_and_changed_counts(spark, folders):
    _deliver(spark, folders["src"], BATCHES, LINE_SCHEMA)
    stream = watch_folder(spark, folders["src"], LINE_SCHEMA, max_files_per_trigger=1)
    counts = jobs.interval_word_count(stream, "ts", 3)
    jobs.await_all(jobs.run_changes(counts, folders["out"], folders["ckpt"]))
    per_batch = jobs.read_changes(spark, folders["out"], ["batch_start", "word"])
    t = [EPOCH + dt.timedelta(seconds=s) for s in (0, 3, 6)]
    assert_same_bag(per_batch.collect(), [(t[0], "a", 2), (t[0], "b", 1), (t[1], "!", 1),
                                          (t[1], "b", 1), (t[1], "c", 1), (t[2], "a", 1)])


def test_changed_totals_are_kept_in_the_stream(spark, folders):
    # The last batch brings a late line of the first interval.
    late = [(9, EPOCH, "c")]
    _deliver(spark, folders["src"], [*BATCHES, late], LINE_SCHEMA)
    stream = watch_folder(spark, folders["src"], LINE_SCHEMA, max_files_per_trigger=1)
    jobs.await_all(jobs.run_changes(jobs.changed_word_counts(stream, "ts", 3), folders["out"], folders["ckpt"]))
    t = [EPOCH + dt.timedelta(seconds=s) for s in (0, 3, 6)]
    sink = [(r.batch_id, r.batch_start, r.word, r.cnt) for r in spark.read.parquet(folders["out"]).collect()]
    assert_same_bag(sink, [(0, t[0], "a", 2), (0, t[0], "b", 1), (1, t[1], "!", 1), (1, t[1], "b", 2), (1, t[1], "c", 1),
                           (2, t[2], "a", 3), (3, t[0], "c", 1), (3, t[1], "c", 2)])


class _State:
    """The part of a group state that a fold uses."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_settled_intervals_leave_the_state_but_not_the_totals():
    state, seen = _State(), []
    for second, count in ((0, 1), (3, 2), (60, 4), (0, 8)):
        rows = pd.DataFrame({"start": [second * 1_000_000], "word": ["w"], "cnt": [count]})
        for out in jobs.fold_totals(("w",), iter([rows]), state, settle_after=10):
            seen += list(zip(out["start"] // 1_000_000, out["cnt"]))
    assert seen == [(0, 1), (3, 3), (60, 7), (3, 11), (60, 15)]
    assert len(state.get[1]) == 2


def test_blocklist_drops_only_exact_entries(spark, folders):
    _deliver(spark, folders["src"], BATCHES, LINE_SCHEMA)
    blocklist = spark.createDataFrame([(t,) for t in [",", ".", "!", "?", "#", "@", "%", "&", " ,"]],
                                      "token string")
    stream = watch_folder(spark, folders["src"], LINE_SCHEMA, max_files_per_trigger=1)
    counts = jobs.blocklist_word_count(stream, blocklist)
    jobs.await_all(jobs.run_snapshots(counts, folders["out"], folders["ckpt"]))
    assert_same_bag(jobs.read_snapshot(spark, folders["out"]).collect(),
                    [("a", 3), ("b", 2), ("c", 1)])


def test_sliding_windows_end_on_multiples_of_the_slide(spark, folders):
    rows = [(i, EPOCH + dt.timedelta(seconds=i), "w") for i in range(12)]
    _deliver(spark, folders["src"], [rows[:6], rows[6:]], LINE_SCHEMA)
    stream = watch_folder(spark, folders["src"], LINE_SCHEMA, max_files_per_trigger=1)
    counts = jobs.sliding_word_count(stream, "ts", 6, 4)
    jobs.await_all(jobs.run_changes(counts, folders["out"], folders["ckpt"]))
    got = jobs.read_changes(spark, folders["out"], ["window_start", "window_end", "word"])
    secs = sorted(((r.window_start - EPOCH).total_seconds(), r.cnt) for r in got.collect())
    assert secs == [(-2, 4), (2, 6), (6, 6), (10, 2)]


def test_restart_resumes_from_the_checkpoint(spark, folders):
    more = _lines([["x y"], ["y"]])
    _deliver(spark, folders["src"], BATCHES[:2], LINE_SCHEMA)
    stream = watch_folder(spark, folders["src"], LINE_SCHEMA, max_files_per_trigger=1)
    jobs.await_all(jobs.run_snapshots(jobs.running_word_count(stream), folders["out"], folders["ckpt"]))
    _deliver(spark, os.path.join(folders["src"], "later"), [BATCHES[2]] + more, LINE_SCHEMA)
    stream = watch_folder(spark, folders["src"], LINE_SCHEMA, max_files_per_trigger=1)
    jobs.await_all(jobs.run_snapshots(jobs.running_word_count(stream), folders["out"], folders["ckpt"]))
    assert_same_bag(jobs.read_snapshot(spark, folders["out"]).collect(),
                    [("!", 1), ("a", 3), ("b", 2), ("c", 1), ("x", 1), ("y", 2)])


class _Client:
    """A client that records its calls and fails on rows of an unknown shape."""

    def __init__(self):
        self.stored, self.closed = {}, False

    def upsert(self, batch_id, rows):
        self.stored.update((r["word"], (batch_id, r["cnt"])) for r in rows)

    def close(self):
        self.closed = True


def test_pooled_connections_are_reused_unless_they_failed():
    opened = []

    def connect():
        opened.append(_Client())
        return opened[-1]

    for batch_id in (0, 1):
        sinks.deliver([{"word": "a", "cnt": batch_id}], batch_id, connect, "test-pool")
    assert len(opened) == 1 and opened[0].stored == {"a": (1, 1)} and not opened[0].closed
    with pytest.raises(KeyError):
        sinks.deliver([{"cnt": 1}], 2, connect, "test-pool")
    sinks.deliver([{"word": "b", "cnt": 1}], 2, connect, "test-pool")
    assert len(opened) == 2 and opened[0].closed
    sinks.deliver([{"word": "b", "cnt": 1}], 3, connect)
    assert len(opened) == 3 and opened[2].closed


def test_keyed_table_inserts_updates_deletes_and_replays(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "key string, value int"
    write = sinks.keyed_table_writer(path, ["key"], "value is not null")
    steps = [([("a", 1), ("b", 1)], [("a", 1), ("b", 1)]), ([("a", 2), ("c", 1)], [("a", 2), ("b", 1), ("c", 1)]),
             ([("a", None), ("b", 3)], [("b", 3), ("c", 1)])]
    for batch_id, (rows, table) in enumerate(steps):
        for _ in range(2):
            write(spark.createDataFrame(rows, schema), batch_id)
            assert_same_bag(sinks.read_keyed_table(spark, path).collect(), table)


def _record(key, value, part, offset, second):
    return (key, value, "feed.lines", part, offset, EPOCH + dt.timedelta(seconds=second), 0)


def test_topic_jobs_count_each_record_once(spark, folders):
    # Made-up topic records; the second batch redelivers one record of the first
    # and brings another days late.
    first = [_record(b"k1", b"a b", 0, 1, 10), _record(b"k2", b"b", 1, 1, 20),
             _record(None, b"c", 1, 2, 5)]
    second = [_record(b"k1", b"a b", 0, 1, 10), _record(b"k1", None, 0, 2, 30),
              _record(b"k2", b"\xffz", 1, 3, 8)]
    _deliver(spark, folders["src"], [first, second], KAFKA_SCHEMA)
    stream = watch_folder(spark, folders["src"], KAFKA_SCHEMA, max_files_per_trigger=1)
    counts = jobs.topic_running_word_count(stream, "feed.lines")
    jobs.await_all(jobs.run_snapshots(counts, folders["out"], folders["ckpt"]))
    assert_same_bag(jobs.read_snapshot(spark, folders["out"]).collect(),
                    [("a", 1), ("b", 2), ("c", 1), ("\ufffdz", 1)])


def test_key_state_and_latest_value(spark, tmp_path):
    first = [_record(b"k1", b"abc", 0, 1, 10), _record(b"k2", b"b", 1, 1, 20)]
    second = [_record(b"k1", b"abc", 0, 1, 10), _record(b"k1", b"de", 0, 2, 5),
              _record(b"k2", None, 1, 2, 25)]
    src = str(tmp_path / "src")
    _deliver(spark, src, [first, second], KAFKA_SCHEMA)
    records = watch_folder(spark, src, KAFKA_SCHEMA, max_files_per_trigger=1)
    jobs.await_all(live.run_key_states(records, "feed.lines", str(tmp_path / "s"), str(tmp_path / "sc"), ["key"], [],
                                       live.key_total_values, live.add_key_totals, live.KEY_TOTALS, parts=2))
    rows = live.read_key_states(spark, str(tmp_path / "s"), live.KEY_TOTALS).collect()
    got = {bytes(r.key): (r.records, r.value_bytes, r.first_ts, r.last_ts) for r in rows}
    at = [EPOCH + dt.timedelta(seconds=s) for s in (5, 10, 20, 25)]
    assert got == {b"k1": (2, 5, at[0], at[1]), b"k2": (2, 1, at[2], at[3])}
    latest = jobs.topic_latest_by_key(watch_folder(spark, src, KAFKA_SCHEMA, max_files_per_trigger=1), "feed.lines")
    jobs.await_all(jobs.run_latest_table(latest, str(tmp_path / "l"), str(tmp_path / "lc")))
    assert [bytes(r.key) for r in sinks.read_keyed_table(spark, str(tmp_path / "l")).collect()] == [b"k1"]
    table = topics.latest_rows(sinks.read_keyed_table(spark, str(tmp_path / "l"))).collect()
    assert [(bytes(r.key), r.line, r.offset) for r in table] == [(b"k1", "abc", 1)]


def test_kafka_options():
    opts = kafka_options("b1:9092,b2:9092", "feed.lines", group_id="counters", consumer_threads=2)
    assert opts["subscribe"] == "feed.lines" and opts["kafka.group.id"] == "counters"
    assert opts["minPartitions"] == "2" and opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"


def test_stream_tokens_equal_batch_tokens(spark, folders):
    _deliver(spark, folders["src"], BATCHES, LINE_SCHEMA)
    stream = watch_folder(spark, folders["src"], LINE_SCHEMA, max_files_per_trigger=1)
    toks = jobs.line_tokens(stream, "seq")
    jobs.await_all(jobs.run_append(toks, folders["out"], folders["ckpt"]))
    batch = spark.createDataFrame([r for b in BATCHES for r in b], LINE_SCHEMA)
    assert_same_bag(spark.read.parquet(folders["out"]).collect(),
                    jobs.line_tokens(batch, "seq").collect())
    assert spark.read.parquet(folders["out"]).where(F.col("token") == "!").count() == 1


def test_preview_prints_the_top_rows_of_each_batch(spark, folders, capsys):
    _deliver(spark, folders["src"], BATCHES, LINE_SCHEMA)
    stream = watch_folder(spark, folders["src"], LINE_SCHEMA, max_files_per_trigger=1)
    counts = jobs.interval_word_count(stream, "ts", 3)
    query = jobs.run_preview(counts, [F.desc("cnt"), F.asc("word")], num_rows=2,
                             trigger={"availableNow": True})
    jobs.await_all(query)
    out = capsys.readouterr().out
    assert out.count("-- batch") == 3
    assert "only showing top 2 rows" in out


def test_ingest_keeps_a_redelivered_record_once_across_a_restart(spark, tmp_path):
    # Made-up topic records; the batch after the restart redelivers one of the first.
    src, out, ckpt = (str(tmp_path / k) for k in ("src", "out", "ckpt"))
    first = [_record(b"k1", b"a", 0, 1, 10), _record(b"k2", b"\xc0b", 1, 1, 11)]
    _deliver(spark, src, [first], KAFKA_SCHEMA)
    jobs.await_all(jobs.run_append(jobs.topic_ingest(watch_folder(spark, src, KAFKA_SCHEMA, max_files_per_trigger=1)), out, ckpt))
    _deliver(spark, os.path.join(src, "later"), [[_record(b"k1", b"a", 0, 1, 10),
                                                  _record(b"k1", None, 0, 2, 12)]], KAFKA_SCHEMA)
    jobs.await_all(jobs.run_append(jobs.topic_ingest(watch_folder(spark, src, KAFKA_SCHEMA, max_files_per_trigger=1)), out, ckpt))
    got = sorted((r.partition, r.offset, r.key, r.line, r.valid_utf8) for r in spark.read.parquet(out).collect())
    assert got == [(0, 1, "k1", "a", True), (0, 2, "k1", None, None), (1, 1, "k2", "\ufffdb", False)]


def test_watermarked_dedupe_gives_the_same_counts(spark, folders):
    # Made-up topic records; the second batch redelivers one record of the first
    # and brings another days late.
    first = [_record(b"k1", b"a b", 0, 1, 10), _record(b"k2", b"b", 1, 1, 20)]
    late = (*_record(b"k3", b"late", 1, 3, 0)[:5], dt.datetime(2026, 2, 27), 0)
    second = [_record(b"k1", b"a b", 0, 1, 10), _record(b"k2", b"c", 1, 2, 30), late]
    _deliver(spark, folders["src"], [first, second], KAFKA_SCHEMA)
    stream = watch_folder(spark, folders["src"], KAFKA_SCHEMA, max_files_per_trigger=1)
    counts = jobs.topic_running_word_count(stream, "feed.lines", dedupe_watermark="1 hour")
    jobs.await_all(jobs.run_snapshots(counts, folders["out"], folders["ckpt"]))
    assert_same_bag(jobs.read_snapshot(spark, folders["out"]).collect(),
                    [("a", 1), ("b", 2), ("c", 1), ("late", 1)])


def test_compacted_change_log_reads_the_same(spark, tmp_path):
    path = str(tmp_path / "log")
    write = sinks.batch_folder_writer(path)
    schema = "word string, cnt bigint"
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 3)], schema), 1)
    assert sinks.compact_changelog(spark, path, ["word"]) == 1
    write(spark.createDataFrame([("b", 4), ("c", 1)], schema), 2)
    expected = [("a", 3), ("b", 4), ("c", 1)]
    assert_same_bag(sinks.read_changelog(spark, path, ["word"]).collect(), expected)
    assert sinks.compact_changelog(spark, path, ["word"]) == 2
    write(spark.createDataFrame([("c", 2)], schema), 2)
    assert_same_bag(sinks.read_changelog(spark, path, ["word"]).collect(), expected)
    write(spark.createDataFrame([("c", 5)], schema), 3)
    assert_same_bag(sinks.read_changelog(spark, path, ["word"]).collect(),
                    [("a", 3), ("b", 4), ("c", 5)])


def test_closed_intervals_are_emitted_once(spark, folders):
    # Made-up topic records; the last one moves the clock past the first two intervals.
    records = [[_record(b"k", b"a a", 0, 1, 0), _record(b"k", b"b", 0, 2, 4)], [_record(b"k", b"c", 0, 3, 60)],
               [_record(b"k", b"d", 0, 4, 61)]]
    _deliver(spark, folders["src"], records, KAFKA_SCHEMA)
    stream = watch_folder(spark, folders["src"], KAFKA_SCHEMA, max_files_per_trigger=1)
    lines = stream.selectExpr("timestamp", "cast(value as string) as text")
    counts = jobs.interval_word_count(lines, "timestamp", 3, watermark="5 seconds")
    jobs.await_all(jobs.run_append(counts, folders["out"], folders["ckpt"]))
    got = spark.read.parquet(folders["out"]).collect()
    assert_same_bag([(r.batch_start, r.word, r.cnt) for r in got],
                    [(EPOCH, "a", 2), (EPOCH + dt.timedelta(seconds=3), "b", 1)])


def test_only_the_last_snapshots_stay(spark, tmp_path):
    write = sinks.batch_folder_writer(str(tmp_path), mark_latest=True, keep=2)
    for batch_id in (0, 1, 1, 2, 3):
        write(spark.createDataFrame([("a", batch_id)], "word string, cnt int"), batch_id)
    assert sorted(p.name[-1] for p in tmp_path.glob("batch_id=*")) == ["2", "3"]
    assert_same_bag(sinks.read_latest_snapshot(spark, str(tmp_path)).collect(), [("a", 3)])
