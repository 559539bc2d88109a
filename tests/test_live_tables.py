"""Tables kept by streams: the same result for any arrival order, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from tests.test_streaming import _deliver
from tidewater.operators.intervals import merge_intervals
from tidewater.streaming import jobs, live
from tidewater.streaming.sources import KAFKA_SCHEMA, watch_folder
from tidewater.streaming.tables import KeptTable, added_up, folded_by

DAY = dt.datetime(2026, 3, 2)
RELAY_SCHEMA = "sender string, sender_seq long, sent_at timestamp, text string"


def stream(spark, folder, batches, schema):
    _deliver(spark, folder, batches, schema)
    return watch_folder(spark, folder, schema, max_files_per_trigger=1)


@pytest.fixture()
def run(tmp_path):
    """Source, out and checkpoint folders for one order of arrival after another."""
    numbers = iter(range(100))

    def new():
        root = tmp_path / str(next(numbers))
        return str(root / "source"), str(root / "out"), str(root / "checkpoint")

    return new


def shuffled(rows, seed, batches=3):
    """The rows in another order, some of them a second time, cut into batches."""
    rng = random.Random(seed)
    rows = rows + rng.sample(rows, len(rows) // 4)
    rng.shuffle(rows)
    return [rows[i::batches] for i in range(batches)]


def record(offset, minute, key=b"k", value=b"a b a", partition=0):
    return (key, value, "lines", partition, offset, DAY + dt.timedelta(minutes=minute), 0)


def test_sessions_do_not_depend_on_arrival(spark, run):
    minutes = [0, 29, 59, 59, 88, 200, 229.99, 259.99, 300, 1500]
    records = [record(i, m) for i, m in enumerate(minutes)] + [record(50, 5, None), record(51, 7, b"other")]
    for seed in (1, 2):
        source, out, checkpoint = run()
        jobs.await_all(live.run_key_sessions(stream(spark, source, shuffled(records, seed), KAFKA_SCHEMA), "lines", out, checkpoint, parts=2))
        at = [DAY + dt.timedelta(minutes=m) for m in (0, 29, 59, 88, 200, 229.99, 259.99, 300, 1500, 7)]
        assert_same_bag(live.read_key_sessions(spark, out).collect(), [
            (b"k", at[0], at[1], 2), (b"k", at[2], at[3], 3), (b"k", at[4], at[5], 2), (b"k", at[6], at[6], 1),
            (b"k", at[7], at[7], 1), (b"k", at[8], at[8], 1), (b"other", at[9], at[9], 1)])


def test_a_late_record_joins_two_sessions(spark, run):
    source, out, checkpoint = run()
    batches = [[record(0, 0), record(1, 50)], [record(2, 25)]]
    jobs.await_all(live.run_key_sessions(stream(spark, source, batches, KAFKA_SCHEMA), "lines", out, checkpoint, parts=2))
    assert [(r.session_end - r.session_start, r.records) for r in live.read_key_sessions(spark, out).collect()] == [
        (dt.timedelta(minutes=50), 3)]


def test_merged_intervals_equal_a_plain_scan(spark):
    rng = random.Random(3)
    rows = [(g, s, s + rng.randrange(40), 1, f"{s}") for g in "ab" for s in rng.sample(range(-3000, 3000), 250)]
    want = []
    for group in "ab":
        runs = []
        for _, first, last, n, name in sorted(r for r in rows if r[0] == group):
            if runs and first - runs[-1][2] < 15:
                runs[-1][2], runs[-1][3] = max(runs[-1][2], last), runs[-1][3] + n
            else:
                runs.append([group, first, last, n, name])
        want += [tuple(r) for r in runs]
    frame = spark.createDataFrame(rows, "g string, first long, last long, n long, name string")
    for stretch in (None, 15, 70):
        got = merge_intervals(frame, ["g"], "first", "last", 15, sums=["n"], of_first=["name"], stretch=stretch)
        assert_same_bag(got.collect(), want)


def relay_lines():
    sent = [(s, n, DAY + dt.timedelta(seconds=n), f"{s} line {n % 3}") for s, numbers in
            (("r1", [*range(5, 20), 23, 24, 30]), ("r2", [1, 2, 4])) for n in numbers]
    return [*sent, ("r3", 7, DAY, " x  ")]


def test_sent_lines_count_once_also_after_a_restart(spark, run):
    lines = relay_lines()
    want = Counter(w for *_, text in lines for w in text.rstrip(" ").split(" "))
    source, out, checkpoint = run()
    for batches in (shuffled(lines[:12], 1, 2), shuffled(lines, 2, 2)):
        _deliver(spark, f"{source}/{len(batches[0])}", batches, RELAY_SCHEMA)
        files = watch_folder(spark, source, RELAY_SCHEMA, max_files_per_trigger=1)
        jobs.await_all(live.run_sent_word_count(files, out, checkpoint, parts=2))
    assert_same_bag(live.read_sent_word_count(spark, out).collect(), want.items())


def test_missing_lines_close_when_they_arrive_late(spark, run):
    at = {n: DAY + dt.timedelta(seconds=n) for n in range(40)}
    for seed in (1, 2):
        source, out, checkpoint = run()
        jobs.await_all(live.run_missing_lines(stream(spark, source, shuffled(relay_lines(), seed), RELAY_SCHEMA), out, checkpoint, parts=2))
        assert_same_bag(live.read_missing_lines(spark, out).collect(), [
            ("r1", 20, 22, 3, at[19], at[23]), ("r1", 25, 29, 5, at[24], at[30]), ("r2", 3, 3, 1, at[2], at[4])])


def keep_largest(values, state):
    return max([*values, *([state] if state else [])], key=lambda v: v["size"])


def sizes(records):
    return records.select("key", F.octet_length("value").cast("long").alias("size"))


def test_any_function_folds_the_state_of_a_key(spark, run):
    records = [record(i, i, bytes([97 + i % 3]), b"x" * (i * 7 % 11)) for i in range(20)]
    source, out, checkpoint = run()
    jobs.await_all(live.run_key_states(stream(spark, source, shuffled(records, 4), KAFKA_SCHEMA), "lines", out, checkpoint,
                                       ["key"], [], sizes, keep_largest, "key binary, size long", parts=2))
    want = {bytes([97 + k]): max(i * 7 % 11 for i in range(k, 20, 3)) for k in range(3)}
    assert_same_bag(live.read_key_states(spark, out, "key binary, size long").collect(), want.items())


def test_a_deleted_key_starts_afresh(spark, run):
    values = [b"a", b"b c", None, b"d", b"e f g", None, None, b"h  i "]
    records = [record(i, i, value=v) for i, v in enumerate(values)] + [record(20, 0, b"gone", b"x"), record(21, 0, b"gone", None)]
    for cut in (1, 3, 5, 7):
        source, out, checkpoint = run()
        batches = [records[:cut], records[cut:] + records[:4]]
        jobs.await_all(live.run_key_states(
            stream(spark, source, batches, KAFKA_SCHEMA), "lines", out, checkpoint, ["partition", "key"], ["offset"],
            live.since_deletion_values, live.add_since_deletion, live.SINCE_DELETION, parts=2))
        assert_same_bag(live.read_key_states(spark, out, live.SINCE_DELETION).collect(), [(0, b"k", 7, 7, 1, 3)])


def test_windows_are_ranked_while_the_stream_runs(spark, run):
    lines = [(DAY + dt.timedelta(seconds=s), text) for s, text in ((0, "a b"), (1, "b"), (5, "c c a"), (9, "d"), (3, "a a a"))]
    source, out, checkpoint = run()
    jobs.await_all(live.run_window_top_words(stream(spark, source, [lines[:3], lines[3:4], lines[4:]], "ts timestamp, text string"),
                                             "ts", 6, 4, 2, out, checkpoint, parts=2))
    start = {s: DAY + dt.timedelta(seconds=s) for s in range(-6, 12)}
    assert_same_bag(live.read_window_top_words(spark, out).collect(), [
        (start[-2], 1, "a", 4), (start[-2], 2, "b", 2), (start[2], 1, "a", 4), (start[2], 2, "c", 2), (start[6], 1, "d", 1)])


def test_late_records_change_the_trends_of_two_hours(spark, run):
    rng = random.Random(6)
    records = [record(i, rng.choice([0, 10, 70, 130, 135, 300]), value=rng.choice([b"a b", b"b c c", b"a", None, b""])) for i in range(60)]
    counts = defaultdict(Counter)
    for _, value, _, _, _, ts, _ in records:
        if value is not None:
            counts[ts.replace(minute=0)].update(value.decode().split(" "))
    want = []
    for hour, words in counts.items():
        before = counts.get(hour - dt.timedelta(hours=1), {})
        rises = sorted((before.get(w, 0) - n, w, n) for w, n in words.items())
        want += [(hour, i + 1, w, n, -fall) for i, (fall, w, n) in enumerate(rises[:2]) if fall < 0]
    for seed in (1, 2):
        source, out, checkpoint = run()
        jobs.await_all(live.run_trending_words(stream(spark, source, shuffled(records, seed, 4), KAFKA_SCHEMA), "lines", out, checkpoint,
                                               k=2, parts=2))
        assert_same_bag(live.read_trending_words(spark, out).collect(), want)


def test_a_repeated_batch_changes_nothing_and_old_folders_go(spark, tmp_path):
    table = KeptTable(str(tmp_path), "word string, cnt long", ["word"], parts=4)
    for batch_id, words in enumerate(["ab", "a", "a", "a", "ac"]):
        changes = spark.createDataFrame([(w, 1) for w in words], "word string, cnt long")
        for _ in range(2):
            table.update(changes, batch_id, added_up(["word"], ["cnt"]))
    assert_same_bag(table.read(spark).collect(), [("a", 5), ("b", 1), ("c", 1)])
    assert len(list((tmp_path / "rows").iterdir())) < 5


def test_a_function_sees_values_in_order_and_may_stop_early(spark):
    changes = spark.createDataFrame([(k % 3, k) for k in range(9, -1, -1)], "id int, at long")
    stored = spark.createDataFrame([(1, 100), (7, 70)], "id int, at long")

    def first(values, state):
        return state or next(values)

    assert_same_bag(folded_by(["id"], ["at"], first)(changes, stored).collect(), [(0, 0), (1, 100), (2, 2), (7, 70)])
