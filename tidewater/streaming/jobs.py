"""Structured Streaming jobs over lines and message records.

Each job is two parts: a function that turns a streaming DataFrame into the
result stream (the same operators as the batch jobs), and a ``run_*``
function that starts it with an idempotent sink, a checkpoint folder and a
trigger.  ``trigger`` is a ``DataStreamWriter.trigger`` keyword dict, for
example ``{"processingTime": "3 seconds"}`` for a long-running job or
``{"availableNow": True}`` to process what is there and stop.

Batches in these jobs are *event-time* intervals of a timestamp column (the
arrival time of a line, the time of a message), not micro-batches: the
answer then does not depend on how the input was cut into micro-batches or
on how late a row arrives.  Without a watermark the state of time-keyed
aggregates grows with the number of intervals; pass ``watermark`` to bound
it, at the price of dropping rows that arrive later than that delay.
"""

from __future__ import annotations

import threading
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.time import floor_time
from tidewater.functions.tokens import split_tokens
from tidewater.operators import topics, wordcount
from tidewater.session import ship_package
from tidewater.streaming import sinks

Trigger = dict
_STARTING = threading.Lock()


def _start_with(writer, df: DataFrame, state_partitions: int | None, path: str | None = None):
    """Start ``writer``; with ``state_partitions`` the query's state is split that many ways.

    A stateful query fixes its partition count when its checkpoint is first
    created, from ``spark.sql.shuffle.partitions`` at start time; the stream
    runs on a copy of the session taken at start, so the setting is applied
    only while starting and then restored; queries start one after another.
    """
    conf = df.sparkSession.conf
    key = "spark.sql.shuffle.partitions"
    with _STARTING:
        previous = conf.get(key)
        if state_partitions:
            conf.set(key, str(int(state_partitions)))
        try:
            return writer.start(path) if path else writer.start()
        finally:
            conf.set(key, previous)


def start_batches(df: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str, trigger: Trigger | None, state_partitions: int | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``write_batch(rows, batch_id)``."""
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return _start_with(writer, df, state_partitions)


def run_snapshots(df: DataFrame, out: str, checkpoint: str, trigger: Trigger | None = None,
                  state_partitions: int | None = None, keep: int = 10) -> StreamingQuery:
    """Run a ``complete``-mode aggregate, writing the full table after every batch; the last ``keep`` tables stay."""
    return start_batches(df, sinks.batch_folder_writer(out, mark_latest=True, keep=keep), checkpoint, "complete",
                         trigger, state_partitions)


def run_changes(df: DataFrame, out: str, checkpoint: str, trigger: Trigger | None = None,
                mode: str = "update", state_partitions: int | None = None) -> StreamingQuery:
    """Run an ``update``-mode aggregate, writing only the rows each batch changed."""
    return start_batches(df, sinks.batch_folder_writer(out), checkpoint, mode, trigger, state_partitions)


def run_append(df: DataFrame, out: str, checkpoint: str, fmt: str = "parquet",
               trigger: Trigger | None = None,
               state_partitions: int | None = None) -> StreamingQuery:
    """Append rows to a file table; the file sink's log makes each batch land exactly once."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return _start_with(writer, df, state_partitions, out)


def run_to_store(df: DataFrame, connect: Callable[[], object], checkpoint: str, pooled: bool = False,
                 trigger: Trigger | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Deliver changed rows of an ``update``-mode aggregate to a keyed store after each batch.

    See :func:`tidewater.streaming.sinks.keyed_store_writer` for the client that ``connect`` opens.
    """
    return start_batches(df, sinks.keyed_store_writer(connect, pooled), checkpoint, "update", trigger,
                  state_partitions)


def run_keyed_table(df: DataFrame, out: str, checkpoint: str, keys: Sequence[str], keep: str,
                    trigger: Trigger | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Merge changed rows into a table with one row per key; rows that fail ``keep`` delete their key."""
    return start_batches(df, sinks.keyed_table_writer(out, keys, keep), checkpoint, "update", trigger, state_partitions)


def run_preview(df: DataFrame, order: Sequence, num_rows: int = 10,
                trigger: Trigger | None = None) -> StreamingQuery:
    """Print the first ``num_rows`` rows of each batch's result, in ``order``, on the console."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        batch.orderBy(*order).show(num_rows, truncate=False)

    writer = df.writeStream.outputMode("update").foreachBatch(show)
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()


# ---- stream transformations ------------------------------------------------


def running_word_count(lines: DataFrame, text: str = "text") -> DataFrame:
    """Running (word, cnt) over every line seen so far."""
    return wordcount.count_words(lines.select(text), text)


def blocklist_word_count(lines: DataFrame, blocklist: DataFrame, text: str = "text",
                         block_col: str = "token") -> DataFrame:
    """Running (word, cnt) of the tokens that aren't on a static blocklist."""
    return wordcount.count_words_not_blocked(lines.select(text), blocklist, text, block_col)


def interval_word_count(lines: DataFrame, ts: str, seconds: int, text: str = "text",
                        out: str = "batch_start", watermark: str | None = None) -> DataFrame:
    """(interval start, word, cnt) per epoch-aligned interval of ``ts``; nothing carries over.

    With a ``watermark`` an interval closes once later lines have passed it by
    that delay: append mode then emits it once, and its state is freed.  Lines
    that come later still are dropped.  Without one no line is dropped.
    """
    if watermark:
        lines = lines.withWatermark(ts, watermark)
    toks = lines.select(F.window(ts, f"{seconds} seconds").alias("w"), F.explode(split_tokens(text)).alias("word"))
    counts = toks.groupBy("w", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.col("w.start").alias(out), "word", "cnt")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["start", "word"]).aggregate([([], "count_all")])
        yield from counts.select(["start", "word", "count_all"]).rename_columns(["start", "word", "cnt"]).to_batches()


def fold_totals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState,
                settle_after: int | None) -> Iterator[pd.DataFrame]:
    """Add a word's new counts to its counts per interval; give the totals of every interval they change."""
    settled, starts, counts = state.get if state.exists else (-(2**63), [], [])
    known, touched = dict(zip(starts, counts)), []
    for pdf in batches:
        for start, count in zip(pdf["start"].tolist(), pdf["cnt"].tolist()):
            touched.append(max(start, settled))
            known[touched[-1]] = known.get(touched[-1], 0) + count
    starts = sorted(known)
    counts = [known[start] for start in starts]
    totals = list(accumulate(counts))
    first = bisect_left(starts, min(touched))
    changed = pd.DataFrame({"word": key[0], "start": starts[first:], "cnt": totals[first:]})
    if settle_after is not None:
        old = bisect_right(starts, starts[-1] - settle_after * 1_000_000)
        if old:
            settled = starts[old - 1]
            starts, counts = starts[old - 1:], [totals[old - 1], *counts[old:]]
    state.update((settled, starts, counts))
    yield changed


def changed_word_counts(lines: DataFrame, ts: str, seconds: int, text: str = "text", out: str = "batch_start",
                        settle_after: int | None = None) -> DataFrame:
    """(interval start, word, cnt): a word's running total as of each interval that holds it.

    Only words of the current batch are emitted.  The totals live in the
    stream's state, as one count per word and interval; a late line corrects
    its interval and all later ones.  With ``settle_after`` the state keeps
    only that many seconds of single intervals per word, and a still later line
    counts from the oldest of them on.  Words are counted within each task
    before the shuffle, so a frequent word reaches its state as a few rows.
    """
    ship_package(lines.sparkSession)
    toks = lines.select(F.unix_micros(floor_time(ts, seconds)).alias("start"), F.explode(split_tokens(text)).alias("word"))
    totals = toks.mapInArrow(_count_pairs, "start long, word string, cnt long").groupBy("word").applyInPandasWithState(
        partial(fold_totals, settle_after=settle_after), "word string, start long, cnt long",
        "settled long, starts array<long>, counts array<long>", "update", GroupStateTimeout.NoTimeout)
    return totals.select(F.timestamp_micros("start").alias(out), "word", "cnt")


def sliding_word_count(lines: DataFrame, ts: str, length: int, slide: int, text: str = "text",
                       watermark: str | None = None) -> DataFrame:
    """(window_start, window_end, word, cnt) for windows [e - length, e) with e a multiple of slide.

    ``window`` aligns window starts to the epoch plus ``startTime``; a start
    offset of ``(-length) mod slide`` makes the window ends land on multiples
    of the slide, so each row falls in ``length / slide`` windows.
    """
    if watermark:
        lines = lines.withWatermark(ts, watermark)
    start = f"{(-length) % slide} seconds"
    win = F.window(F.col(ts), f"{length} seconds", f"{slide} seconds", start)
    toks = lines.select(win.alias("w"), F.explode(split_tokens(text)).alias("word"))
    counts = toks.groupBy("w", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "word", "cnt")


def line_tokens(lines: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Stateless: one row per token of each line, (key, pos, token)."""
    return wordcount.tokens(lines, text, keep=(key,), pos="pos")


def topic_running_word_count(records: DataFrame, topic: str,
                             dedupe_watermark: str | None = None) -> DataFrame:
    """Running (word, cnt) over one topic's decoded values, each record counted once.

    Record identities are kept in the state store to drop redelivered copies;
    ``dedupe_watermark`` bounds that state: a record's id is forgotten that long
    after its first arrival, by the clock.  A late record still counts.
    :func:`tidewater.streaming.live.run_topic_counts` forgets none and stays small.
    """
    recs = _distinct(topics.of_topic(records, topic), dedupe_watermark, ("value",))
    return wordcount.count_words(topics.value_lines(recs), "text")


def _distinct(records: DataFrame, dedupe_watermark: str | None,
              columns: tuple[str, ...] | None = None) -> DataFrame:
    """Records seen for the first time; only ``columns`` (plus the identity) travel on."""
    if columns is not None:
        records = records.select(*dict.fromkeys(topics.RECORD_ID + list(columns)))
    if dedupe_watermark:
        return (records.withColumn("__arrived", F.current_timestamp())
                .withWatermark("__arrived", dedupe_watermark)
                .dropDuplicatesWithinWatermark(topics.RECORD_ID).drop("__arrived"))
    return topics.distinct_records(records)


def topic_ingest(records: DataFrame, dedupe_watermark: str | None = None) -> DataFrame:
    """Distinct records with key and value decoded and invalid text flagged."""
    return topics.decoded(_distinct(records, dedupe_watermark))


def topic_latest_by_key(records: DataFrame, topic: str) -> DataFrame:
    """(key, __m): each key's latest record so far, as a max over (time, partition, offset, value).

    Copies and late records cannot move the maximum backwards, so no
    deduplication is needed.  :func:`run_latest_table` keeps the result as a table.
    """
    recs = topics.of_topic(records, topic).where(F.col("key").isNotNull())
    return recs.groupBy("key").agg(
        F.max(F.struct("timestamp", "partition", "offset", "value")).alias("__m"))


def run_latest_table(latest: DataFrame, out: str, checkpoint: str, trigger: Trigger | None = None,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Keep :func:`topic_latest_by_key` as a table; a key whose latest value is null is deleted from it."""
    return run_keyed_table(latest, out, checkpoint, ["key"], "__m.value is not null", trigger, state_partitions)


# ---- reading results back ------------------------------------------------------


def top_per_group(counts: DataFrame, group: str, k: int, count: str = "cnt",
                  word: str = "word", keep: Sequence[str] = ()) -> DataFrame:
    """Per group, the ``k`` rows with the largest count (ties by word, code-point order), ranked."""
    w = Window.partitionBy(group).orderBy(F.desc(count), F.asc(word))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(group, "rank", word, count, *keep)


def read_snapshot(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_latest_snapshot(spark, out)


def read_changes(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    return sinks.read_changelog(spark, out, keys)


def await_all(query: StreamingQuery) -> None:
    """Block until a bounded (``availableNow``) run has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def drain(query: StreamingQuery) -> None:
    """Let a running query (any trigger) process everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
