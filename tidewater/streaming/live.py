"""Stream jobs that keep their result as a table, corrected whenever a late row changes it.

Each ``run_*`` function starts a job that writes under the folder ``out``, and
the ``read_*`` function of the same name reads the table as the newest batch
left it.  ``parts`` is the number of parts of each table; take about as many as
there are task slots, and the same number for every start.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import decode_utf8
from tidewater.functions.time import floor_time
from tidewater.functions.tokens import split_tokens
from tidewater.operators import topics, wordcount
from tidewater.operators.intervals import gaps, merge_intervals
from tidewater.streaming.jobs import Trigger, sliding_word_count, top_per_group
from tidewater.streaming.tables import FirstArrivals, KeptTable, added_up, folded_by, replaced_groups, run_steps

RECORD_GROUP = "topic string, partition int"
HOUR_US = 3_600_000_000


def _records(out: str, parts: int) -> FirstArrivals:
    return FirstArrivals(os.path.join(out, "seen"), RECORD_GROUP, "offset", parts)


# ---- a state per key, folded by a function ----------------------------------


def run_key_states(records: DataFrame, topic: str, out: str, checkpoint: str, keys: Sequence[str], order: Sequence[str],
                   values: Callable[[DataFrame], DataFrame], update: Callable[[Iterator[dict], dict | None], dict | None],
                   state: str, trigger: Trigger | None = None, parts: int = 32) -> StreamingQuery:
    """Keep a state for each key of a topic, folded by ``update`` (see :func:`folded_by`); records with a null key are skipped.

    ``values`` turns new records, copies removed, into rows of ``keys`` and what
    ``update`` needs.  It may group them, so that a frequent key brings few rows.
    ``state`` lists the columns of a state with their types, the keys first.
    """
    seen, states = _records(out, parts), KeptTable(os.path.join(out, "states"), state, keys, parts)

    def step(batch: DataFrame, batch_id: int) -> None:
        new = seen.new_rows(topics.of_topic(batch, topic), batch_id).where("key is not null")
        states.update(values(new), batch_id, folded_by(keys, order, update))

    return run_steps(records, step, checkpoint, trigger, parts)


def read_key_states(spark: SparkSession, out: str, state: str) -> DataFrame:
    return KeptTable(os.path.join(out, "states"), state, []).read(spark)


KEY_TOTALS = "key binary, records long, value_bytes long, first_ts timestamp, last_ts timestamp"


def key_total_values(records: DataFrame) -> DataFrame:
    """Number, bytes and time span of each key's new records."""
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    return records.groupBy("key").agg(F.count("*").alias("records"), F.sum(size).alias("value_bytes"),
                                      F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def add_key_totals(values: Iterator[dict], state: dict | None) -> dict:
    """Add new totals of a key to those it has."""
    for new in values:
        state = new if state is None else {
            "records": state["records"] + new["records"], "value_bytes": state["value_bytes"] + new["value_bytes"],
            "first_ts": min(state["first_ts"], new["first_ts"]), "last_ts": max(state["last_ts"], new["last_ts"])}
    return state


SINCE_DELETION = "partition int, key binary, first_offset long, last_offset long, records long, tokens long"


def since_deletion_values(records: DataFrame) -> DataFrame:
    """Each record's offset and number of tokens, null for a record without a value."""
    return records.select("partition", "key", "offset", F.when(F.col("value").isNotNull(), F.size(
        split_tokens(decode_utf8("value"))).cast("long")).alias("tokens"))


def add_since_deletion(values: Iterator[dict], state: dict | None) -> dict | None:
    """Totals of the records since the last one without a value, which deletes the state."""
    for new in values:
        if new["tokens"] is None:
            state = None
        elif state is None:
            state = {"first_offset": new["offset"], "last_offset": new["offset"], "records": 1, "tokens": new["tokens"]}
        else:
            state = state | {"last_offset": new["offset"], "records": state["records"] + 1,
                             "tokens": state["tokens"] + new["tokens"]}
    return state


# ---- sessions and numbered lines --------------------------------------------


def _sessions(out: str, parts: int = 32) -> KeptTable:
    return KeptTable(os.path.join(out, "sessions"), "key binary, first long, last long, records long", ["key"], parts)


def run_key_sessions(records: DataFrame, topic: str, out: str, checkpoint: str, silence: int = 1800,
                     trigger: Trigger | None = None, parts: int = 32) -> StreamingQuery:
    """Cut each key's records into sessions that end with ``silence`` seconds without a record.

    A late record counts at its own time and may join two sessions into one.
    """
    seen, sessions = _records(out, parts), _sessions(out, parts)

    def merge(changes: DataFrame, stored: DataFrame) -> DataFrame:
        reach = silence * 1_000_000
        return merge_intervals(stored.unionByName(changes), ["key"], "first", "last", reach, sums=["records"], stretch=reach)

    def step(batch: DataFrame, batch_id: int) -> None:
        new = seen.new_rows(topics.of_topic(batch, topic), batch_id).where("key is not null")
        at = F.unix_micros("timestamp")
        sessions.update(new.select("key", at.alias("first"), at.alias("last"), F.lit(1).cast("long").alias("records")), batch_id, merge)

    return run_steps(records, step, checkpoint, trigger, parts)


def read_key_sessions(spark: SparkSession, out: str) -> DataFrame:
    """(key, session_start, session_end, records) of every session so far."""
    return _sessions(out).read(spark).select("key", F.timestamp_micros("first").alias("session_start"),
                                             F.timestamp_micros("last").alias("session_end"), "records")


def _runs(out: str, parts: int = 32) -> KeptTable:
    return KeptTable(os.path.join(out, "runs"), "sender string, first long, last long, sent_first timestamp, sent_last timestamp",
                     ["sender"], parts)


def run_missing_lines(lines: DataFrame, out: str, checkpoint: str, trigger: Trigger | None = None,
                      parts: int = 32) -> StreamingQuery:
    """Keep the runs of consecutive line numbers that arrived from each sender; copies change nothing."""
    runs = _runs(out, parts)

    def merge(changes: DataFrame, stored: DataFrame) -> DataFrame:
        return merge_intervals(stored.unionByName(changes), ["sender"], "first", "last", reach=2, of_first=["sent_first"],
                               of_last=["sent_last"], stretch=1 << 16)

    def step(batch: DataFrame, batch_id: int) -> None:
        runs.update(batch.select("sender", F.col("sender_seq").alias("first"), F.col("sender_seq").alias("last"),
                                 F.col("sent_at").alias("sent_first"), F.col("sent_at").alias("sent_last")), batch_id, merge)

    return run_steps(lines, step, checkpoint, trigger, parts)


def read_missing_lines(spark: SparkSession, out: str) -> DataFrame:
    """Each unbroken range of numbers between a sender's lines that has not arrived, with the times around it."""
    between = gaps(_runs(out).read(spark), ["sender"], "first", "last", "sent_first", "sent_last")
    return between.select("sender", (F.col("after") + 1).alias("first_missing"), (F.col("before") - 1).alias("last_missing"),
                          (F.col("before") - F.col("after") - 1).alias("missing"), F.col("value_after").alias("sent_after"),
                          F.col("value_before").alias("sent_before"))


# ---- word counts --------------------------------------------------------------


def _words(out: str, parts: int = 32) -> KeptTable:
    return KeptTable(os.path.join(out, "words"), "word string, cnt long", ["word"], parts)


def run_sent_word_count(lines: DataFrame, out: str, checkpoint: str, trigger: Trigger | None = None,
                        parts: int = 32) -> StreamingQuery:
    """Running word counts over lines numbered by their senders; a line that is sent again never counts again."""
    seen, words = FirstArrivals(os.path.join(out, "seen"), "sender string", "sender_seq", parts), _words(out, parts)

    def step(batch: DataFrame, batch_id: int) -> None:
        words.update(wordcount.count_words(seen.new_rows(batch, batch_id)), batch_id, added_up(["word"], ["cnt"]))

    return run_steps(lines, step, checkpoint, trigger, parts)


def read_sent_word_count(spark: SparkSession, out: str) -> DataFrame:
    """(word, cnt) of every word so far."""
    return _words(out).read(spark)


def run_topic_counts(records: DataFrame, topic: str, out: str, checkpoint: str, count: Callable[[DataFrame], DataFrame],
                     schema: str, keys: Sequence[str], trigger: Trigger | None = None, parts: int = 32) -> StreamingQuery:
    """Running counts over one topic, each record counted once however late a copy of it comes.

    ``count`` turns new records into rows of ``schema``, whose columns besides
    ``keys`` are added to the stored ones.
    """
    seen, counts = _records(out, parts), KeptTable(os.path.join(out, "counts"), schema, keys, parts)
    sums = [c.split()[0] for c in schema.split(", ") if c.split()[0] not in keys]

    def step(batch: DataFrame, batch_id: int) -> None:
        counts.update(count(seen.new_rows(topics.of_topic(batch, topic), batch_id)), batch_id, added_up(keys, sums))

    return run_steps(records, step, checkpoint, trigger, parts)


def read_topic_counts(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return KeptTable(os.path.join(out, "counts"), schema, []).read(spark)


WORD_COUNTS = "word string, cnt long"
HOURLY_WORD_COUNTS = "hour_start timestamp, word string, cnt long"
INTERVAL_COUNTS = "batch_start timestamp, records long"


def record_words(records: DataFrame) -> DataFrame:
    """(word, cnt) over the decoded values."""
    return wordcount.count_words(topics.value_lines(records))


def hourly_record_words(records: DataFrame) -> DataFrame:
    """(hour_start, word, cnt) by the hour of record time."""
    hour = records.withColumn("hour_start", floor_time("timestamp", 3600))
    return wordcount.count_words(topics.value_lines(hour, keep=("hour_start",)), by=("hour_start",))


def interval_records(records: DataFrame, seconds: int = 4) -> DataFrame:
    """(batch_start, records) per interval of record time."""
    return records.groupBy(floor_time("timestamp", seconds).alias("batch_start")).agg(F.count("*").alias("records"))


def _counts(out: str, group: str, parts: int) -> KeptTable:
    return KeptTable(os.path.join(out, "counts"), f"{group} timestamp, word string, cnt long", [group], parts)


def _top(out: str, parts: int = 32) -> KeptTable:
    return KeptTable(os.path.join(out, "top"), "window_start timestamp, rank int, word string, cnt long", ["window_start"], parts)


def run_window_top_words(lines: DataFrame, ts: str, length: int, slide: int, k: int, out: str, checkpoint: str,
                         trigger: Trigger | None = None, parts: int = 32) -> StreamingQuery:
    """Keep the ``k`` most frequent words of every sliding window; a late line ranks its windows again."""
    counts, top = _counts(out, "window_start", parts), _top(out, parts)

    def step(batch: DataFrame, batch_id: int) -> None:
        new = sliding_word_count(batch, ts, length, slide).select("window_start", "word", "cnt")
        counts.update(new, batch_id, added_up(["window_start", "word"], ["cnt"]))
        touched = counts.read(batch.sparkSession, batch_id).join(new.select("window_start").distinct(), "window_start", "left_semi")
        top.update(top_per_group(touched, "window_start", k), batch_id, replaced_groups(["window_start"]))

    return run_steps(lines, step, checkpoint, trigger, parts)


def read_window_top_words(spark: SparkSession, out: str) -> DataFrame:
    """(window_start, rank, word, cnt) of every window so far."""
    return _top(out).read(spark)


def _trends(out: str, parts: int = 32) -> KeptTable:
    return KeptTable(os.path.join(out, "trends"), "hour_start timestamp, rank int, word string, cnt long, rise long",
                     ["hour_start"], parts)


def run_trending_words(records: DataFrame, topic: str, out: str, checkpoint: str, k: int = 10, trigger: Trigger | None = None,
                       parts: int = 32) -> StreamingQuery:
    """Keep, for every hour of message time, the ``k`` words whose count rose most against the hour before.

    A late record changes its own hour and the one after it; both are ranked again.
    """
    seen, counts, trends = _records(out, parts), _counts(out, "hour_start", parts), _trends(out, parts)
    next_hour = F.timestamp_micros(F.unix_micros("hour_start") + HOUR_US).alias("hour_start")

    def step(batch: DataFrame, batch_id: int) -> None:
        new = seen.new_rows(topics.of_topic(batch, topic), batch_id)
        counts.update(hourly_record_words(new), batch_id, added_up(["hour_start", "word"], ["cnt"]))
        hours = batch.select(floor_time("timestamp", 3600).alias("hour_start")).distinct()
        hours = hours.union(hours.select(next_hour)).distinct()
        now = counts.read(batch.sparkSession, batch_id)
        both = now.select("*", F.col("cnt").alias("rise")).union(now.select(next_hour, "word", F.lit(0), -F.col("cnt")))
        rises = (both.join(hours, "hour_start", "left_semi").groupBy("hour_start", "word")
                 .agg(F.sum("cnt").alias("cnt"), F.sum("rise").alias("rise")).where("rise > 0"))
        ranked = top_per_group(rises, "hour_start", k, count="rise", keep=("cnt",))
        trends.update(ranked.unionByName(hours, allowMissingColumns=True), batch_id, replaced_groups(["hour_start"]))

    return run_steps(records, step, checkpoint, trigger, parts)


def read_trending_words(spark: SparkSession, out: str) -> DataFrame:
    """(hour_start, rank, word, cnt, rise) of every hour so far."""
    return _trends(out).read(spark)
